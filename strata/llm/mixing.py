"""Mix sources to target weights by hash thresholds: no sort, no sample, the same documents on every run.

Every document has a fixed hash of its id. A source that gives a part of its
words gives the documents below a threshold, so a smaller target always takes a
subset of a larger one's documents. The threshold comes from histograms: sizes
are summed by source and hash bucket, the bucket in which the budget runs out is
found, and only that bucket is divided further, at last into single hashes.

Defined results: null and empty texts have size 0. A null source is a source of
its own, ordered last. Rows with equal or null ids share a hash and are taken
together. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.text import words
from strata.session import run_dir

#: Hashes have 60 bits; each histogram divides what the one before left into 4,096 buckets.
HASH_BITS, BUCKET_BITS = 60, 12


def source_targets(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized`` (``source, size``).

    Sources in code point order, null last, take the repeating ``weights``. They share ``share``
    times all sizes by weight; a target stops at ``most`` times its source's size and the excess
    is shared again among the others. With sources ordered by the level at which they are full,
    the level that uses up the budget follows from running sums. The windows see one row per
    source, never documents.
    """
    filling = Window.orderBy("full_at", "k")
    full = F.coalesce(F.sum("top").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("k") % len(weights) + 1)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("k", (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1).cast("int"))
        .withColumn("weight", weight)
        .withColumn("top", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("top") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - full) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least("top", F.coalesce(F.col("level") * F.col("weight"), F.col("top"))).alias("target"))
    )


def _boundary(sized: DataFrame, found: DataFrame, done: int, bits: int) -> DataFrame:
    """Narrow each source's boundary from ``done`` leading hash bits to ``done + bits``.

    ``found`` has one row per source: the hash prefix in which its budget runs out and what is
    ``left`` to take there. Only documents with that prefix are summed.
    """
    rows = sized.select("source", "size", F.shiftright("hash", HASH_BITS - done - bits).alias("bucket"),
                        F.shiftright("hash", HASH_BITS - done).alias("at"))
    if not done:  # all documents count: sum them before the join, so a large source is a few thousand rows
        rows = rows.groupBy("source", "at", "bucket").agg(F.sum("size").alias("size"))
    histogram = rows.alias("s").join(
        found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")) & (F.col("s.at") == F.col("f.prefix"))
    ).groupBy("f.source", "copies", "left", "bucket").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return histogram.withColumn("before", before).where(
        (F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("size"))
    ).select("source", "copies", F.col("bucket").alias("prefix"), (F.col("left") - F.col("before")).alias("left"),
             F.col("size").alias("bucket_size"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, threshold`` for ``sized`` (``source, size, hash``): hashes below it are taken once more.

    The document at the boundary is taken if that brings the sum nearer to the target.
    Sources whose target is a whole number of passes have no row.
    """
    copies = F.floor(F.col("target") / F.col("source_size")).cast("long")
    found = targets.where("source_size > 0").select(
        "source", copies.alias("copies"), F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - copies * F.col("source_size")).alias("left")).where("left > 0")
    done = 0
    for bits in (BUCKET_BITS, BUCKET_BITS, HASH_BITS - 2 * BUCKET_BITS):
        found = _boundary(sized, found.select("source", "copies", "prefix", "left"), done, bits)
        done += bits
    nearer = (2 * F.col("left") >= F.col("bucket_size")).cast("long")
    return found.select("source", (F.col("prefix") + nearer).alias("threshold"))


def mix_plan(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target, threshold`` for ``sized`` (``source, size, hash``, see :func:`hashed`), stored.

    ``sized`` is read several times: pass a stored table. The plan has one row per source. Being stored, it
    has a size that Spark knows, so a small one is broadcast and no large source is gathered in one task.
    """
    spark = sized.sparkSession
    folder = run_dir(spark, "mix_plan")
    source_targets(sized, weights, share, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    targets.alias("t").join(thresholds(sized, targets).alias("b"),
                            F.col("t.source").eqNullSafe(F.col("b.source")), "left").select(
        "t.source", "source_size", "target", "threshold").write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def apply_mix(rows: DataFrame, plan: DataFrame, key: Column) -> DataFrame:
    """``rows`` with their source's ``source_size`` and ``target``, and ``copies``, how often the mix takes each.

    No row is taken more often than its source's target holds the source, rounded up.
    """
    plan = plan.withColumnsRenamed({"source": "_source", "threshold": "_threshold"})
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    once_more = F.coalesce(hashed(key) < F.col("_threshold"), F.lit(False))
    return (rows.drop("source_size", "target", "copies").join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (passes + once_more.cast("long")).cast("long"))
            .drop("_source", "_threshold"))


def hashed(key: Column) -> Column:
    """The fixed 60-bit hash that decides the order in which documents enter a mix."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def store_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, hash`` of ``docs``, stored: the texts are read once, the sizes several times."""
    path = run_dir(spark, "source_mix")
    docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                hashed(F.col("doc_id")).alias("hash")).write.parquet(path)
    return spark.read.parquet(path)


def mix_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0) -> DataFrame:
    """The mix itself: each of ``docs`` as often as its source's target takes it, in its own columns."""
    plan = mix_plan(store_sizes(spark, docs), weights, share, most)
    taken = apply_mix(docs, plan, F.col("doc_id")).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a 3:1:2 mix of all sources takes, at one and a half times the corpus."""
    sized = store_sizes(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return apply_mix(sized, mix_plan(sized), F.col("doc_id")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
