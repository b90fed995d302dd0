"""Nearest neighbours by inner product through a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on the line
between two random sample vectors. Vectors get one more component that makes all
of them equally long, so a large inner product means a small distance and long
vectors are found too. A query walks all trees through one priority queue, the
nearest side first, until it has visited its share of leaves. Every leaf then
ranks its vectors exactly for the queries that came to it.

Equal vectors are searched as one and keep their smallest ids, as many as a
result can hold. Leaves with many vectors or visitors are divided into tiles of
bounded size.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
components take no part, nor do those of a length that few others have. A query
never finds rows with its own id. With fewer than ``k`` candidates in reach, all
are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Largest number of vectors from which the trees learn their splits.
SAMPLE = 20_000
#: Largest number of vectors, and of queries, that meet in one tile of a leaf.
TILE = 20_000


@dataclass
class Forest:
    """Complete binary trees of one depth; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    depth: int
    lines: np.ndarray
    middles: np.ndarray
    longest: float

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        """``x`` with the component that brings every vector to the longest one's length."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(1), 0))
        return np.hstack([x, rest[:, None]])

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        wide, out = self.lengthened(x), np.zeros((len(x), len(self.lines)), np.int32)
        for t, (lines, middles) in enumerate(zip(self.lines, self.middles)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                right = np.einsum("nd,nd->n", wide, lines[node]) > middles[node]
                node = 2 * node + 1 + right
            out[:, t] = node - self.leaves + 1
        return out

    def visits(self, query: np.ndarray, n: int) -> list[tuple[int, int]]:
        """The ``n`` most promising ``(tree, leaf)`` for one query, over all trees together.

        Going to the far side of a split costs the query's distance from it.
        """
        size = np.linalg.norm(query)
        wide = np.append(query * (self.longest / size), 0.0)
        margins = self.lines @ wide - self.middles
        queue, found = [(0.0, t, 0) for t in range(len(self.lines))], []
        while queue and len(found) < n:
            cost, tree, node = heapq.heappop(queue)
            while node < self.leaves - 1:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(cost, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node - self.leaves + 1))
        return found


def plant(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 17) -> Forest:
    """A forest that halves ``sample`` at the median of each projection."""
    rng, nodes, dims = np.random.default_rng(seed), (1 << depth) - 1, sample.shape[1] + 1
    forest = Forest(depth, np.zeros((trees, nodes, dims)), np.zeros((trees, nodes)), longest)
    wide = forest.lengthened(sample)
    for t in range(trees):
        members = {0: np.arange(len(wide))}
        for node in range(nodes):
            own = members.pop(node)
            line = rng.normal(size=dims)
            if len(own) > 1:
                a, b = rng.choice(own, 2, replace=False)
                line = wide[a] - wide[b] if (wide[a] != wide[b]).any() else line
            line /= np.linalg.norm(line)
            along = wide[own] @ line
            middle = float(np.median(along)) if len(own) else 0.0
            forest.lines[t, node], forest.middles[t, node] = line, middle
            members[2 * node + 1], members[2 * node + 2] = own[along <= middle], own[along > middle]
    return forest


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _tiles(rows: DataFrame, n_tiles: str, other: str) -> DataFrame:
    """``rows`` dealt to one of the tiles of its own side and to all tiles of the other side."""
    return rows.withColumn("own", F.pmod(F.xxhash64("key"), F.col(n_tiles))).withColumn(
        "across", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 4, depth: int = 6,
            share: float = 0.32) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds ask. Queries
    visit ``share`` of all leaves: evenly spread vectors have no near neighbours to speak of and
    need that much for nine tenths of the true ones; clustered ones need far less.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")).where(usable(F.col("v")))
    shape = good.groupBy(F.size("v").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("top")).orderBy(
        F.desc("rows"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], result)
    good = good.where(F.size("v") == shape["n"])
    classes = good.withColumn("nth", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(
        F.col("nth") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    sample = np.array([r[0] for r in good.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toLocalIterator()])
    depth = max(0, min(depth, int(np.log2(max(1, len(sample) / 8)))))
    forest = plant(sample, float(np.sqrt(shape["top"])), trees, depth)
    n_visits = int(np.ceil(share * trees * forest.leaves))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                leaf = forest.leaf_of(np.stack(b["v"]))
                yield pd.DataFrame({"key": np.repeat([i[0] for i in b["ids"]], trees), "tree": np.tile(np.arange(trees), len(b)),
                                    "leaf": leaf.ravel(), "ids": b["ids"].repeat(trees), "v": b["v"].repeat(trees)})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, v in zip(b["vec_id"], b["v"]):
                places = forest.visits(np.asarray(v), n_visits)
                yield pd.DataFrame({"key": key, "tree": [t for t, _ in places], "leaf": [n for _, n in places], "v": [v] * len(places)})

    placed = classes.mapInPandas(place, "key bigint, tree int, leaf int, ids array<bigint>, v array<double>")
    visiting = good.where("asks").select("vec_id", "v").distinct().mapInPandas(visit, "key bigint, tree int, leaf int, v array<double>")
    count = lambda rows, name: rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / TILE).alias(name))
    tiles = count(placed, "data_tiles").join(count(visiting, "query_tiles"), ["tree", "leaf"])
    data = _tiles(placed.join(tiles, ["tree", "leaf"]), "data_tiles", "query_tiles").select(
        "tree", "leaf", F.col("own").alias("d"), F.col("across").alias("q"), "ids", "v")
    asked = _tiles(visiting.join(tiles, ["tree", "leaf"]), "query_tiles", "data_tiles").select(
        "tree", "leaf", F.col("across").alias("d"), F.col("own").alias("q"), "key", "v")

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "found": []})
        x, out = np.stack(left["v"]), []
        ids = left["ids"].tolist()
        for i in range(0, len(right), 256):
            asks = np.stack(right["v"].iloc[i:i + 256])
            scores = asks @ x.T
            keep = min(k + 4, len(x))
            best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            for key, a, rows in zip(right["key"].iloc[i:i + 256], asks, best):
                exact = (x[rows] * a).sum(1)  # the same value in every tile and tree
                found = sorted((-s, j) for s, r in zip(exact.tolist(), rows) for j in ids[r] if j != key)[:k]
                out.append((key, [{"score": -s, "vec_id": j} for s, j in found]))
        return pd.DataFrame(out, columns=["query_id", "found"])

    ranked = data.groupBy("tree", "leaf", "d", "q").cogroup(asked.groupBy("tree", "leaf", "d", "q")).applyInPandas(
        rank, "query_id bigint, found array<struct<score: double, vec_id: bigint>>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (ranked.select("query_id", F.inline("found")).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
