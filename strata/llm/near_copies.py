"""Near copies of documents by Order MinHash, checked by a banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before, so all elements are distinct. A sketch takes the few
shingles with the smallest hashes and keeps them in text order. Two texts agree
in a sketch if they share those shingles in the same order, which happens the
more often the closer they are as edited copies.

Texts that agree in a sketch form a bucket, and each is compared with the
bucket's most central text: the one that agrees with most others over all
sketches. Copies of one original are each closer to it, or to the least edited
copy, than to one another, so these comparisons find the links of a group
without listing its pairs. Texts left apart are then compared with the text next
to them in the order of further sketches. A comparison aligns the shingles in order within the
band that the required similarity allows, and counts those shared against all,
each once.

Defined results: equal texts are copies, null and empty ones among them. Texts
of fewer than five words have one shingle. Rows with one id are told apart by
their texts; a class is named by its smallest id.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.graph import connected_components
from strata.session import run_dir

SHINGLE = 5
#: Sketches per text and shingles per sketch: at similarity 0.8, one pair in 10,000 shares no sketch.
SKETCHES, MINIMA = 16, 4
#: Distinct words whose hashes a worker remembers.
KNOWN = 200_000


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        found = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return found


_hashes = WordHashes()
_seeds = np.random.default_rng(23).integers(1, 2 ** 63, (2, SKETCHES, 1), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def labelled_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash for each shingle of ``words`` and its occurrence, in text order."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(codes) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(codes))):
        out = _mixed(out + codes[i:i + n] + np.uint64(i + 1))
    order = np.argsort(out, kind="stable")
    same = np.concatenate([[False], out[order][1:] == out[order][:-1]])
    if same.any():
        at = np.arange(n)
        label = np.empty(n, np.uint64)
        label[order] = at - np.maximum.accumulate(np.where(same, 0, at))
        out = np.where(label > 0, _mixed(out + label), out)
    return out


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One key for each sketch: its smallest hashes in text order, as one hash."""
    if not len(hashes):
        return np.zeros(SKETCHES, np.int64)
    ranks = _mixed((hashes ^ _seeds[0]) * _seeds[1])
    k = min(MINIMA, len(hashes))
    places = np.sort(np.argpartition(ranks, k - 1, axis=1)[:, :k], axis=1)
    key = np.full(SKETCHES, k, np.uint64)
    for column in np.take_along_axis(ranks, places, axis=1).T:
        key = _mixed(key + column)
    return key.view(np.int64)


def shingle_places(words: list[str]) -> dict[tuple, int]:
    """The distinct shingles of ``words`` with their first places, in text order."""
    out: dict[tuple, int] = {}
    for i in range(max(1, len(words) - SHINGLE + 1) if words else 0):
        out.setdefault(tuple(words[i:i + SHINGLE]), len(out))
    return out


def aligned_similarity(a: list[str], b: list[str], at_least: float = 0.0) -> float:
    """Shingles that ``a`` and ``b`` share in order, as a part of all their shingles; 0 if under ``at_least``.

    A repeated shingle counts once. All elements being distinct, the best alignment is the longest
    increasing chain of shared places. No alignment of the required similarity leaves the band: it
    has too few gaps for that.
    """
    x, y = shingle_places(a), shingle_places(b)
    if not x or not y:
        return float(len(x) == len(y))
    total = len(x) + len(y)
    band = total * (1 - at_least) / (1 + at_least)
    if abs(len(x) - len(y)) > band:
        return 0.0
    chain: list[int] = []
    for s, i in x.items():
        j = y.get(s)
        if j is not None and abs(i - j) <= band:
            k = bisect_left(chain, j)
            chain[k:k + 1] = [j]
    found = len(chain) / (total - len(chain))
    return found if found >= at_least else 0.0


def _sketch_table(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, node, keys`` of every document, stored; ``node`` is the digest of its text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sketches(labelled_hashes(text.split())) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["doc_id", "node", "keys"])

    docs.select("doc_id", F.md5("text").alias("node"), "text").mapInArrow(
        sketch, "doc_id bigint, node string, keys array<bigint>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _buckets(texts: DataFrame) -> DataFrame:
    """``node, band, key, reach`` and the next two keys: texts by the sketches that they share with others.

    ``reach`` adds up the sizes of a text's buckets, so the most central text of a group has most.
    """
    after = lambda i: F.get("keys", (F.col("band") + i) % SKETCHES)
    keyed = texts.select("node", "keys", F.posexplode("keys").alias("band", "key")).select(
        "node", "band", "key", after(1).alias("key2"), after(2).alias("key3"))
    shared = keyed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(shared, ["band", "key"])
    return members.join(members.groupBy("node").agg(F.sum("n").alias("reach")), "node").drop("n")


def _centers(members: DataFrame) -> DataFrame:
    """``node, other``: each text with the most central text of every bucket it is in."""
    centers = members.groupBy("band", "key").agg(F.max(F.struct("reach", "node")).alias("top")).select(
        "band", "key", F.col("top.node").alias("other"))
    return members.join(centers, ["band", "key"]).where(F.col("node") != F.col("other")).select("node", "other").distinct()


def _neighbours(members: DataFrame, links: DataFrame) -> DataFrame:
    """``node, other``: texts that agree in two sketches running and follow each other in the order of the third.

    Copies of copies can be closer to each other than to their group's center. Pairs that ``links``
    has already brought to one center are left out.
    """
    rooted = members.join(links.groupBy("node").agg(F.min("other").alias("root")), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    order = Window.partitionBy("band", "key", "key2").orderBy("key3", "node")
    return rooted.select("node", "root", F.lag("node").over(order).alias("other"), F.lag("root").over(order).alias("other_root")).where(
        F.col("root") != F.col("other_root")).select("node", "other").distinct()


def _alike(pairs: DataFrame, bodies: DataFrame, similarity: float, path: str) -> DataFrame:
    """Those ``pairs`` whose texts, by ``node`` in ``bodies``, reach ``similarity``, stored."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([aligned_similarity(x.split(), y.split(), similarity) >= similarity for x, y in zip(a, b)], dtype=bool)

    both = pairs.join(bodies.withColumnRenamed("text", "a"), "node").join(
        bodies.select(F.col("node").alias("other"), F.col("text").alias("b")), "other")
    both.where(alike("a", "b")).select("node", "other").write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def near_copy_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id, n_links`` for each row of ``docs`` (``doc_id``, ``text``), with its text's digest, ``node``.

    ``class_id`` is the smallest id among all documents linked to this one, directly or through
    others. ``n_links`` counts the links found between its text and other texts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_copies")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = _sketch_table(docs, f"{folder}/sketches")
    texts = sketched.groupBy("node").agg(F.first("keys").alias("keys"))
    _buckets(texts).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    docs.select(F.md5("text").alias("node"), "text").join(members.select("node").distinct(), "node", "left_semi").groupBy(
        "node").agg(F.first("text").alias("text")).write.parquet(f"{folder}/texts")
    bodies = spark.read.parquet(f"{folder}/texts")
    links = _alike(_centers(members), bodies, similarity, f"{folder}/center_links")
    links = links.unionByName(_alike(_neighbours(members, links), bodies, similarity, f"{folder}/neighbour_links")).select(
        F.col("node").alias("src"), F.col("other").alias("dst"))

    ends = links.select(F.col("src").alias("node")).unionAll(links.select(F.col("dst").alias("node"))).groupBy("node").agg(
        F.count("*").alias("n_links"))
    groups = connected_components(ends.select("node", F.col("node").alias("label")), links).join(ends, "node")
    first = sketched.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(groups, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    named = first.join(first.groupBy("label").agg(F.min("first_id").alias("class_id")), "label").select(
        "node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketched.select("doc_id", "node").join(named, "node").select("doc_id", "class_id", "n_links", "node")


def one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one whose id names the class, once if its row is repeated."""
    chosen = near_copy_classes(docs, similarity).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy(
        F.col("class_id").alias("_class")).agg(F.min("node").alias("_node"))
    same = F.col("doc_id").eqNullSafe(F.col("_class")) & (F.md5(F.coalesce("text", F.lit(""))) == F.col("_node"))
    return docs.join(chosen, same).dropDuplicates(["_class"]).drop("_class", "_node")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies to which each document belongs."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_copy_classes(docs).select("doc_id", "class_id", "n_links")
