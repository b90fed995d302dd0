"""Groups spelling variants: each word's more frequent neighbour at one letter's distance, and the end of that chain.

Words are counted over all documents. Two words are near if they differ by exactly
one inserted, deleted or replaced code point. Near words share the front or the back
half of the shorter one, so words meet in buckets of equal halves. In a bucket, a
bit-sliced index holds one set of words, as bits, per position and letter. A word is
looked up letter by letter: the sets of words that agree so far, with no error and
with one, advance together, 64 words at a time. The letter before and the letter after
stand for a deleted and an inserted one.

Large buckets are cut into tiles of bounded size, and every pair of tiles meets.

Defined results: null and empty texts hold no words, and repeated rows count each time.
An empty table, or one without frequent words, gives no rows. Other columns are not
read. Words of any length are compared whole.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

#: Words that meet in one task, as indexed words and as words looked up.
TILE = 16_000
#: Bytes of the largest index that is built at once; longer words go into smaller ones.
INDEX_BYTES = 1 << 27


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z in lower case, counted over all documents."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]{%d,}" % min_length), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class LetterIndex:
    """For each position and letter the set of words that have it there, one bit per word."""

    def __init__(self, words: list[str]):
        self.count, lengths = len(words), np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        position = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.places, row = np.unique(position << 32 | letters, return_inverse=True)
        self.sets = self._sets(row, np.repeat(np.arange(self.count), lengths), len(self.places) + 1)
        self.lengths, row = np.unique(lengths, return_inverse=True)
        self.of_length = self._sets(row, np.arange(self.count), len(self.lengths) + 1)

    def _sets(self, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        """Bits ``word`` set in the rows given; the last row stays empty."""
        sets = np.zeros((rows, (self.count + 63) // 64), np.uint64)
        np.bitwise_or.at(sets, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        return sets

    @staticmethod
    def _row(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, at, len(known))

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked, indexed) at a distance of one; the asked words are of one length."""
        size = len(asked[0])
        letters = np.frombuffer("".join(asked).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(len(asked), size)
        having = lambda i, shift: self.sets[self._row(self.places, (i + shift << 32) | letters[:, i])]
        exact = np.full((len(asked), self.sets.shape[1]), ~np.uint64(0))
        replaced, shorter, longer = (np.zeros_like(exact) for _ in range(3))
        for i in range(size):
            here = having(i, 0)
            replaced = (replaced & here) | (exact & ~here)
            shorter = (shorter & having(i, -1)) | exact if i else exact
            longer = (longer | exact) & having(i, 1)
            exact = exact & here
        whole = lambda length: self.of_length[self._row(self.lengths, np.array(length))]
        found = (replaced & whole(size)) | (shorter & whole(size - 1)) | ((longer | exact) & whole(size + 1))
        rows, parts = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[rows, parts].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return rows[hit], parts[hit] * 64 + bit


def near_pairs(asked: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``asked``, in ``words``) of the words that differ by one letter."""
    by_length = lambda items: np.argsort([len(w) for w in items], kind="stable")
    ask, order = by_length(asked), by_length(words)
    groups = np.split(ask, np.flatnonzero(np.diff([len(asked[i]) for i in ask])) + 1)
    end = len(order)
    while end:
        longest = max(1, len(words[order[end - 1]]))
        start = max(0, end - max(1, math.isqrt(8 * INDEX_BYTES // longest)))
        part = order[start:end]
        index, shortest = LetterIndex([words[i] for i in part]), len(words[part[0]])
        for group in groups:
            if shortest - 1 <= len(asked[group[0]]) <= longest + 1:
                for i in range(0, len(group), 256):
                    rows, found = index.near([asked[j] for j in group[i:i + 256]])
                    yield group[i:i + 256][rows], part[found]
        end = start


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words, and the most frequent of them, for the words looked up in one pair of tiles."""
    ask, known = rows[rows["asks"]].reset_index(drop=True), rows[~rows["asks"]].reset_index(drop=True)
    out = pd.DataFrame({"word": [], "near": [], "n_near": [], "near_n": []})
    pairs = list(near_pairs(ask["word"].tolist(), known["word"].tolist())) if len(ask) and len(known) else []
    if not pairs:
        return out
    a, b = ask.iloc[np.concatenate([p[0] for p in pairs])], known.iloc[np.concatenate([p[1] for p in pairs])]
    sizes = np.minimum(a["word"].str.len().to_numpy(), b["word"].str.len().to_numpy())
    # A pair counts where its shorter word's half brought both together, and only once if both halves agree.
    same = lambda column: a[column].to_numpy() == b[column].to_numpy()
    counts = same("short") & (a["short"].to_numpy() == sizes) & same("front") & same("half") & (a["front"].to_numpy() | ~same("start"))
    found = pd.DataFrame({"word": a["word"].to_numpy()[counts], "near": b["word"].to_numpy()[counts], "near_n": b["n"].to_numpy()[counts]})
    found["n_near"] = found.groupby("word")["near"].transform("size")
    return found.sort_values(["near_n", "near"], ascending=[False, True]).drop_duplicates("word")[out.columns]


def near_words(vocabulary: DataFrame, size: int) -> DataFrame:
    """``word, n_near, near_n, near``: the number of near words and the most frequent one, for words that have any."""
    length = F.char_length("word")
    roles = F.explode(F.array(*[F.struct(F.lit(front).alias("front"), (length - less).alias("short"))
                                for front in (True, False) for less in (0, 1)]))
    start = F.expr("substring(word, 1, short div 2)")
    back = F.expr("substring(word, char_length(word) - (short - short div 2) + 1)")
    buckets = max(1, math.ceil(4 * size / (TILE / 2)))
    dealt = vocabulary.select("word", "n", roles.alias("role")).select("word", "n", "role.*").select(
        "word", "n", "front", "short", start.alias("start"), F.when(F.col("front"), start).otherwise(back).alias("half")).withColumn(
        "bucket", F.pmod(F.xxhash64("front", "short", "half"), F.lit(buckets)))
    tiles = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own, across = F.pmod(F.xxhash64("word"), F.col("tiles")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    placed = dealt.join(tiles, "bucket").withColumn("own", own).withColumn("across", across)
    both = placed.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("asks"))
    met = both.groupBy("bucket", F.when(F.col("asks"), F.col("own")).otherwise(F.col("across")),
                       F.when(F.col("asks"), F.col("across")).otherwise(F.col("own"))).applyInPandas(
        _meet, "word string, near string, n_near bigint, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_groups(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``min_length`` letters found ``min_count`` times or more.

    A word's form is its most frequent near word, ties to the first in code-point order, if that is at least
    ``ratio`` times as frequent. The root ends the chain of forms. ``ratio`` is 2 or more, so chains are short.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "spelling")
    word_counts(documents, min_length, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    size, most = words.agg(F.count("*"), F.max("n")).first()
    if not size:
        return words.selectExpr("word", "word AS form", "word AS root", "n", "n AS n_near", "n AS form_n")
    frequent = F.col("near_n") >= ratio * F.col("n")
    words.join(near_words(words, size), "word", "left").select(
        "word", F.when(frequent, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("near_n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots, steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while min_count * ratio ** (steps + 1) <= most:  # a chain of so many steps can exist
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots, steps = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), 2 * steps
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
