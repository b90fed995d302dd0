"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Scores are integer inner products of vectors in fixed point. An anchor's positives
are its best rows of the same label; the negatives of a positive are the best rows
of other labels whose score lies in a window under the positive's score.

The search is exact and uses a multiway tree. Every node has up to ``WAYS`` split
points, and a row goes down to the nearest one. Each split point keeps the range of
its distances to the rows under every sibling. One more component makes all vectors
equally long, so a window of scores is a ring of distances around the anchor, and a
subtree is left out if some range can't meet the ring. The rows of the leaves that
remain are compared one by one. The split points come from a bounded sample, the
ranges from all rows. The same sample gives every window a first lower end: its own
best rows already score that much.

Defined results: rows with a null id, label or vector, or with a null or non-finite
component, take no part. Shorter vectors count as if filled up with zeros, so empty
ones score 0. An id counts once: of several rows with one id, the first by label and
vector takes part. An empty table gives no rows. Other columns are not read. Scores are
exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import run_dir

#: Largest number of rows from which the split points are chosen.
SAMPLE = 20_000
#: Split points of a node.
WAYS = 16
#: Rows that a leaf should hold at most; the sample supports three levels.
LEAF = 2_000
#: Largest number of rows, and of anchors, that meet in one task.
TILE = 20_000


def matrix(vectors, dims: int) -> np.ndarray:
    """The vectors as rows of ``dims`` numbers, cut or filled up with zeros."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[:min(len(v), dims)] = v[:dims]
    return out


def widest(*columns) -> int:
    return max((len(v) for c in columns for v in c), default=0)


@dataclass
class SplitTree:
    """Split points per level (nodes, ways, dims) and, once measured, the ranges (nodes, ways, ways) of their distances.

    ``near[level][node, child, point]`` and ``far`` are the least and greatest distance
    of ``point`` to the rows under ``child``.
    """

    points: list[np.ndarray]
    longest: float
    near: list[np.ndarray] | None = None
    far: list[np.ndarray] | None = None

    @property
    def dims(self) -> int:
        return self.points[0].shape[2]

    @property
    def ways(self) -> int:
        return self.points[0].shape[1]

    def _rest(self, squares: np.ndarray) -> np.ndarray:
        """The component that brings vectors of these squared lengths to the longest one's length."""
        return np.sqrt(np.maximum(self.longest - squares, 0))

    def distances(self, level: int, nodes: np.ndarray, x: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Distance of each vector to the split points of its node."""
        points = self.points[level][nodes]
        rest = self._rest(squares)[:, None] * self._rest((points ** 2).sum(2))
        return np.sqrt(np.maximum(2 * (self.longest - np.einsum("nd,nwd->nw", x, points) - rest), 0))

    def descend(self, x: np.ndarray, squares: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per level the child that each vector goes to, numbered through the level, and its distances there."""
        nodes = np.zeros(len(x), np.int64)
        for level in range(len(self.points)):
            found = [self.distances(level, nodes[i:i + 4096], x[i:i + 4096], squares[i:i + 4096]) for i in range(0, len(x), 4096)]
            away = np.concatenate(found) if found else np.zeros((0, self.ways))
            nodes = nodes * self.ways + away.argmin(1)
            yield level, nodes, away

    def open_leaves(self, asks: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each leaf may hold rows that score from ``low`` to ``high``, in any window (columns) of the vector that asks."""
        slack = 1e-6 * np.sqrt(self.longest + squares.max(initial=0)) + 1e-9
        least, most = np.zeros((len(asks), 1)), np.full((len(asks), 1), np.inf)
        for points, near, far in zip(self.points, self.near, self.far):
            away = np.sqrt(np.maximum((self.longest + squares)[:, None, None] - 2 * np.einsum("qd,nwd->qnw", asks, points), 0))
            inner, outer = np.full((*away.shape[:2], self.ways), 0.0), np.full((*away.shape[:2], self.ways), np.inf)
            for point in range(self.ways):
                own = away[:, :, point, None]
                inner = np.maximum(inner, np.maximum(own - far[None, :, :, point], near[None, :, :, point] - own))
                outer = np.minimum(outer, own + far[None, :, :, point])
            least = np.maximum(np.repeat(least, self.ways, 1), inner.reshape(len(asks), -1))
            most = np.minimum(np.repeat(most, self.ways, 1), outer.reshape(len(asks), -1))
        ring = lambda score: np.sqrt(np.maximum((self.longest + squares)[:, None] - 2 * score, 0))
        first, last = ring(high), ring(low)
        out = np.zeros(least.shape, bool)
        for w in range(low.shape[1]):
            out |= (low[:, w] <= high[:, w])[:, None] & (least <= last[:, w, None] + slack) & (most >= first[:, w, None] - slack)
        return out


def choose_points(sample: np.ndarray, longest: float, levels: int, seed: int = 11) -> SplitTree:
    """Split points that lie far apart among the sample's vectors in each node."""
    rng, members = np.random.default_rng(seed), [np.arange(len(sample))]
    tree = SplitTree([], longest)
    squares = (sample ** 2).sum(1)
    wide = np.hstack([sample, tree._rest(squares)[:, None]])
    for level in range(levels):
        points, following = np.zeros((len(members), WAYS, sample.shape[1])), []
        for node, own in enumerate(members):
            if not len(own):
                following += [own] * WAYS
                continue
            pool = rng.choice(own, min(len(own), 4 * WAYS), replace=False)
            chosen, away = [pool[0]], np.full(len(pool), np.inf)
            while len(chosen) < WAYS:
                away = np.minimum(away, ((wide[pool] - wide[chosen[-1]]) ** 2).sum(1))
                chosen.append(pool[away.argmax()])
            points[node] = sample[chosen]
            child = (-(wide[own] @ wide[chosen].T)).argmin(1)
            following += [own[child == c] for c in range(WAYS)]
        tree.points.append(points)
        members = following
    return tree


def best_in_windows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` best allowed scores from ``low`` to ``high`` of each row, ties to smaller ids.

    Equal scores at the last place are all weighed, so ties don't depend on the order of the columns.
    """
    inside = np.where(allowed & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)
    if inside.shape[1] > k:
        floor = np.partition(inside, -k, axis=1)[:, -k]
        inside[inside < floor[:, None]] = -np.inf
    rows, columns = np.nonzero(inside > -np.inf)
    order = np.lexsort((ids[columns], -inside[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


class WindowSearch:
    """Exact search of all rows for score windows around anchors."""

    def __init__(self, rows: DataFrame):
        """``rows``: vec_id (each once), label, v (whole numbers) and square, the sum of their squares."""
        self.rows = rows
        count, longest = rows.agg(F.count("*"), F.max("square")).first()
        self.count = count
        if not count:
            return
        picked = rows.select("vec_id", "label", "v").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
        self.ids, self.labels = picked["vec_id"].to_numpy(), picked["label"].to_numpy()
        self.sample = matrix(picked["v"], widest(picked["v"]))
        levels = 1 + (count > WAYS * LEAF) + (count > WAYS ** 2 * LEAF)
        self.tree = choose_points(self.sample, longest, levels)
        self._measure()

    def _measure(self) -> None:
        """Fill the tree's ranges from all rows and deal its leaves to tiles."""
        tree, levels, ways = self.tree, len(self.tree.points), self.tree.ways
        cells = [ways ** (level + 1) for level in range(levels)]

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            near = [np.full((n, ways), np.inf) for n in cells]
            far, counts = [np.full((n, ways), -np.inf) for n in cells], [np.zeros(n, np.int64) for n in cells]
            for b in batches:
                for level, child, away in tree.descend(matrix(b["v"], tree.dims), b["square"].to_numpy()):
                    np.minimum.at(near[level], child, away)
                    np.maximum.at(far[level], child, away)
                    np.add.at(counts[level], child, 1)
            for level in range(levels):
                used = np.nonzero(counts[level])[0]
                yield pd.DataFrame({
                    "level": level, "cell": np.repeat(used, ways), "point": np.tile(np.arange(ways), len(used)),
                    "near": near[level][used].ravel(), "far": far[level][used].ravel(), "n": np.repeat(counts[level][used], ways)})

        measured = self.rows.mapInPandas(ranges, "level int, cell int, point int, near double, far double, n bigint").groupBy(
            "level", "cell", "point").agg(F.min("near"), F.max("far"), F.sum("n")).collect()
        tree.near, tree.far = [np.full((n, ways), np.inf) for n in cells], [np.full((n, ways), -np.inf) for n in cells]
        sizes = np.zeros(cells[-1], np.int64)
        for level, cell, point, near, far, n in measured:
            tree.near[level][cell, point], tree.far[level][cell, point] = near, far
            if level == levels - 1:
                sizes[cell] = n
        tree.near, tree.far = ([a.reshape(-1, ways, ways) for a in side] for side in (tree.near, tree.far))
        self.parts = np.maximum(1, -(-sizes // TILE))
        self.first = np.zeros(len(sizes), np.int64)
        tile, filled = 0, 0
        for leaf, size in enumerate(sizes):
            if filled and filled + size > TILE:
                tile, filled = tile + 1, 0
            self.first[leaf] = tile
            filled += size
            if self.parts[leaf] > 1:
                tile, filled = tile + self.parts[leaf], 0

    def find(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``vec_id, window, found_id, score``: the ``k`` best rows in each window of each anchor.

        ``anchors``: vec_id, label, v, lows and highs (one entry per window). The rows have
        the anchor's label, or any other one.
        """
        tree, sample, ids, labels, first, parts = self.tree, self.sample, self.ids, self.labels, self.first, self.parts
        blocks = max(1, -(-anchors.count() // TILE))

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if len(b):
                    *_, (_, leaf, _) = tree.descend(matrix(b["v"], tree.dims), b["square"].to_numpy())
                    own = b["vec_id"].to_numpy() % parts[leaf]
                    yield b[["vec_id", "label", "v"]].assign(leaf=leaf, tile=first[leaf] + own)

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for i in range(0, len(b), 128):
                    part = b.iloc[i:i + 128]
                    asks = matrix(part["v"], widest(part["v"], [sample[0]]))
                    low, high = np.stack(part["lows"]).astype(float), np.stack(part["highs"]).astype(float)
                    scores = asks[:, :sample.shape[1]] @ sample.T
                    allowed = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (part["vec_id"].to_numpy()[:, None] != ids)
                    for w in range(low.shape[1]):
                        rows, columns = best_in_windows(scores, allowed, ids, low[:, w], high[:, w], k)
                        full = np.bincount(rows, minlength=len(part)) == k
                        worst = np.full(len(part), np.inf)
                        np.minimum.at(worst, rows, scores[rows, columns])
                        low[full, w] = worst[full]
                    visited = tree.open_leaves(asks[:, :tree.dims], (asks ** 2).sum(1), low, high)
                    tiles = [sorted({t for leaf in np.nonzero(leaves)[0] for t in range(first[leaf], first[leaf] + parts[leaf])})
                             for leaves in visited]
                    yield part.assign(lows=list(low), tile=tiles).explode("tile").dropna(subset="tile")[
                        ["vec_id", "label", "tile", "v", "lows", "highs"]]

        def compare(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            out = [pd.DataFrame({"vec_id": [], "window": [], "found_id": [], "score": []})]
            if len(data) and len(asking):
                data = data.sort_values("leaf")
                dims = max(tree.dims, widest(data["v"], asking["v"]))
                x, leaf = matrix(data["v"], dims), data["leaf"].to_numpy()
                own, label = data["vec_id"].to_numpy(), data["label"].to_numpy()
                edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
                for i in range(0, len(asking), 128):
                    part = asking.iloc[i:i + 128]
                    asks, low, high = matrix(part["v"], dims), np.stack(part["lows"]), np.stack(part["highs"])
                    visited = tree.open_leaves(asks[:, :tree.dims], (asks ** 2).sum(1), low, high)
                    asker, kind = part["vec_id"].to_numpy(), part["label"].to_numpy()
                    for a, z in zip(edges[:-1], edges[1:]):
                        come = np.nonzero(visited[:, leaf[a]])[0]
                        scores = asks[come] @ x[a:z].T
                        allowed = ((kind[come, None] == label[a:z]) == same_label) & (asker[come, None] != own[a:z])
                        for w in range(low.shape[1]):
                            rows, columns = best_in_windows(scores, allowed, own[a:z], low[come, w], high[come, w], k)
                            out.append(pd.DataFrame({"vec_id": asker[come][rows], "window": w, "found_id": own[a:z][columns],
                                                     "score": scores[rows, columns]}))
            return pd.concat(out).astype("int64")

        data = self.rows.mapInPandas(place, "vec_id bigint, label bigint, leaf int, tile int, v array<bigint>").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asking = anchors.mapInPandas(
            visit, "vec_id bigint, label bigint, tile int, v array<bigint>, lows array<double>, highs array<double>").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        found = data.groupBy("tile", "block").cogroup(asking.groupBy("tile", "block")).applyInPandas(
            compare, "vec_id bigint, window bigint, found_id bigint, score bigint")
        best = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows for which ``is_anchor`` holds are anchors. A
    component x counts as floor(``scale`` * x). Negatives score from ``low`` to ``high`` percent of the positive.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    v, spark = F.col("embedding").cast("array<double>"), vectors.sparkSession
    folder = run_dir(spark, "hard_negatives")
    good = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~F.exists(v, bad)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(
            F.col("label").cast("long").alias("label"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("own"))
    good.groupBy("vec_id").agg(F.min("own").alias("own")).select(
        "vec_id", "own.*", F.aggregate("own.v", F.lit(0.0), lambda s, x: s + x * x).alias("square")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    search = WindowSearch(rows)
    if not search.count:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    anchors = rows.where("asks").select("vec_id", "label", "v")
    all_scores = F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs")
    search.find(anchors.select("*", *all_scores), positives, same_label=True).write.parquet(f"{folder}/positives")
    liked = spark.read.parquet(f"{folder}/positives")
    ordered = F.sort_array(F.collect_list(F.struct("rank", "found_id", "score")))
    # Windows end at whole scores; anchors with fewer positives get windows that hold nothing.
    entry = lambda i: F.get("liked", F.lit(i))["score"]
    lows = F.array(*[F.coalesce(F.ceil(entry(i) * low / 100), F.lit(1)).cast("double") for i in range(positives)])
    highs = F.array(*[F.coalesce(F.floor(entry(i) * high / 100), F.lit(0)).cast("double") for i in range(positives)])
    windows = anchors.join(liked.groupBy("vec_id").agg(ordered.alias("liked")), "vec_id").select(
        "vec_id", "label", "v", lows.alias("lows"), highs.alias("highs"))
    disliked = search.find(windows, negatives, same_label=False)
    pairs = liked.select(F.col("vec_id").alias("anchor_id"), (F.col("rank") - 1).cast("long").alias("window"),
                         F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(disliked.select(F.col("vec_id").alias("anchor_id"), "window", "rank", F.col("found_id").alias("negative_id"),
                                      F.col("score").alias("negative_score")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
