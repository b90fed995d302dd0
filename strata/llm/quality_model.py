"""Quality classifier: random-indexing word vectors, pooled per document, under a small calibrated network.

Every token bucket has a sparse random index vector. A token's vector is its own
index vector plus the sum of those of its neighbours over the whole corpus, so
tokens used alike come to lie close together, without any training. A document
is the mean and spread of its tokens' vectors, with the likeness of neighbouring
tokens. A network of two layers learns the labels from these, and a temperature
fitted on labelled rows it didn't learn from turns its output into probabilities.

Defined results: null, empty and blank texts are scored as documents without
tokens. Rows with repeated or null ids are scored like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Token buckets, vector length and nonzero entries of an index vector.
BUCKETS, DIMS, NONZERO = 2048, 48, 4
#: Largest number of labelled documents from which the network learns.
TRAINING_ROWS = 20_000
#: Tokens whose neighbours are counted at once, and distinct tokens that a worker remembers.
CHUNK, KNOWN = 4_000_000, 200_000
#: Runs of letters and digits, and runs of marks, are tokens of their own.
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
N_FEATURES = 2 * DIMS + 3


def index_vectors() -> np.ndarray:
    """The fixed sparse random vectors of all buckets."""
    rng = np.random.default_rng(11)
    out = np.zeros((BUCKETS, DIMS), np.float32)
    for row in out:
        row[rng.choice(DIMS, NONZERO, replace=False)] = rng.choice([-1.0, 1.0], NONZERO) / np.sqrt(NONZERO)
    return out


class Buckets(dict):
    """Token to bucket, by a hash that is the same in every process."""

    def __missing__(self, token: str) -> int:
        import zlib

        if len(self) >= KNOWN:
            self.clear()
        found = self[token] = zlib.crc32(token.encode()) % BUCKETS
        return found


_buckets = Buckets()


def token_buckets(text: str | None) -> np.ndarray:
    tokens = TOKEN.findall(text or "")
    return np.fromiter(map(_buckets.__getitem__, tokens), np.int32, len(tokens))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each bucket, from the neighbours of all tokens of all ``docs``.

    Each task counts pairs of neighbours and sums their index vectors; the sums have a fixed
    ``BUCKETS * DIMS`` cells, added up by Spark, so what reaches the driver doesn't grow.
    """
    index = index_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held, size = np.zeros(BUCKETS * BUCKETS, np.int64), [], 0

        def add() -> None:
            codes = np.concatenate(held)
            ok = (codes[:-1] >= 0) & (codes[1:] >= 0)
            pairs[:] += np.bincount(codes[:-1][ok] * BUCKETS + codes[1:][ok], minlength=len(pairs))

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held += [token_buckets(text), np.array([-1], np.int32)]  # no pair reaches across documents
                size += len(held[-2])
                if size >= CHUNK:
                    add()
                    held, size = [], 0
        if held:
            add()
        near = pairs.reshape(BUCKETS, BUCKETS)
        sums = (near + near.T) @ index.astype(np.float64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(sums.ravel()[cells])], names=["cell", "value"])

    sums = np.zeros(BUCKETS * DIMS)
    cells = docs.select("text").mapInArrow(count, "cell bigint, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas()
    sums[cells["cell"].to_numpy(np.int64)] = cells["value"]
    context = sums.reshape(BUCKETS, DIMS)
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    return unit(unit(context) + index).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray, squares: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """The features of one text: mean and spread of its vectors, likeness of neighbours, length."""
    codes = token_buckets(text)
    out = np.zeros(N_FEATURES, np.float32)
    if len(codes):
        share = np.bincount(codes, minlength=BUCKETS).astype(np.float32) / len(codes)
        used = np.flatnonzero(share)
        mean = share[used] @ vectors[used]
        out[:DIMS] = mean
        out[DIMS:2 * DIMS] = np.sqrt(np.maximum(share[used] @ squares[used] - mean * mean, 0))
        out[-1] = np.log1p(len(codes))
        if len(codes) > 2:
            out[-3] = likeness[codes[:-1], codes[1:]].mean()
            out[-2] = likeness[codes[:-2], codes[2:]].mean()
    return out


@dataclass
class Network:
    """Two layers over standardised features, with the temperature of its probabilities."""

    center: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.center) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 5) -> Network:
    """Learn ``y`` (0 or 1) from ``x`` with Adam; every fifth row is kept back for the temperature.

    Both classes count alike. With one class or no rows, the result gives that class's share.
    """
    rng = np.random.default_rng(seed)
    x, y = np.asarray(x, np.float64).reshape(-1, N_FEATURES), np.asarray(y, np.float64)
    center = x.mean(0) if len(x) else np.zeros(N_FEATURES)
    scale = (x.std(0) if len(x) else np.ones(N_FEATURES)) + 1e-6
    share = y.mean() if len(y) else 0.5
    p = [rng.normal(0, 1 / np.sqrt(N_FEATURES), (N_FEATURES, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if len(y) < 10 or share in (0.0, 1.0):
        return Network(center, scale, p[0], p[1], p[2], float(np.log((share + 0.01) / (1.01 - share))))
    back = np.arange(len(y)) % 5 == 4
    z, t = (x[~back] - center) / scale, y[~back]
    weight = np.where(t == 1, 0.5 / max(t.mean(), 1e-3), 0.5 / max(1 - t.mean(), 1e-3))
    p[2] = rng.normal(0, 0.1, hidden)
    m, v, step = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    for _ in range(epochs):
        order = rng.permutation(len(t))
        for i in range(0, len(t), 256):
            rows = order[i:i + 256]
            h = np.tanh(z[rows] @ p[0] + p[1])
            error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -30, 30))) - t[rows]) * weight[rows] / len(rows)
            back_h = np.outer(error, p[2]) * (1 - h * h)
            grads = [z[rows].T @ back_h + 1e-4 * p[0], back_h.sum(0), h.T @ error + 1e-4 * p[2], error.sum(keepdims=True)]
            step += 1
            for a, g, m1, v1 in zip(p, grads, m, v):
                m1 += 0.1 * (g - m1)
                v1 += 0.001 * (g * g - v1)
                a -= 0.005 * (m1 / (1 - 0.9 ** step)) / (np.sqrt(v1 / (1 - 0.999 ** step)) + 1e-8)
    net = Network(center, scale, p[0], p[1], p[2], float(p[3][0]))
    out, held = net.logits(x[back]), y[back]
    loss = lambda c: np.mean(np.logaddexp(0, out / c) - held * out / c)
    net.temperature = float(min(np.geomspace(0.25, 16, 49), key=loss))
    return net


def labelled(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``text, quality`` of at most ``TRAINING_ROWS`` labelled documents for which ``learn_from`` holds, chosen by hash."""
    chosen = (labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality", F.xxhash64("doc_id").alias("k"))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` with ``score``, the calibrated probability that a document is of good quality.

    The labels are learned from rows of ``labels`` (``doc_id``, ``quality``) for which
    ``learn_from`` holds; only the text enters a score. Vectors and weights, under a megabyte,
    travel with the tasks.
    """
    vectors = word_vectors(docs)
    squares, likeness = vectors * vectors, None

    def features(texts: list[str | None]) -> np.ndarray:
        nonlocal likeness
        if likeness is None:
            likeness = vectors @ vectors.T
        return np.stack([pooled(t, vectors, squares, likeness) for t in texts]) if texts else np.zeros((0, N_FEATURES))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(features(batch["text"].tolist())), "y": batch["quality"], "k": batch["k"]})

    known = labelled(docs, labels, F.lit(True) if learn_from is None else learn_from).mapInPandas(
        examples, "x array<float>, y int, k bigint").toPandas().sort_values("k", kind="stable")
    net = fit_network(np.stack(known["x"]) if len(known) else np.zeros((0, N_FEATURES)), known["y"].to_numpy())

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(net.probability(features(batch.tolist())), dtype="float64")

    return docs.withColumn("score", score("text"))


def held_out() -> Column:
    """A fixed fifth of all ids, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
