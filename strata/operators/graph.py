"""Graph operators: ancestor chains by pointer jumping, connected components by label propagation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes an iteration's result in the shared checkpoint folder and cuts its lineage.

    Reliable checkpoints survive the loss of the executors that computed
    them, so a long iteration never recomputes from its first round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_tables(parents: DataFrame, max_nodes: int) -> list[DataFrame]:
    """Binary-lifting tables of a forest that may contain loops.

    ``parents`` has columns ``node`` and ``parent`` (NULL for a root). Table
    k maps each node to its ancestor at distance 2^k (``anc``, NULL past the
    root). Each table is one self-join of the previous one, so a chain of
    length d needs only log2(d) rounds; ``max_nodes`` bounds the longest
    chain and so the number of tables. A node inside a loop (or below one)
    has an ancestor at every distance.
    """
    rounds = max(1, math.ceil(math.log2(max(max_nodes, 2)))) + 1
    tables = [parents.select("node", F.col("parent").alias("anc"))]
    for _ in range(rounds):
        a = tables[-1]
        b = a.select(F.col("node").alias("__mid"), F.col("anc").alias("__far"))
        nxt = a.join(b, a["anc"] == b["__mid"], "left").select("node", F.col("__far").alias("anc"))
        tables.append(cut_lineage(nxt))
    return tables


def climb(start: DataFrame, tables: list[DataFrame], steps: str) -> DataFrame:
    """Moves each row's ``cur`` node up by the number of steps in column ``steps`` (binary lifting)."""
    out = start
    for k, table in enumerate(tables):
        t = table.select(F.col("node").alias("__n"), F.col("anc").alias("__a"))
        bit = (F.shiftright(F.col(steps), k) % 2) == 1
        joined = out.join(t, out["cur"] == t["__n"], "left")
        out = joined.withColumn("cur", F.when(bit, F.col("__a")).otherwise(F.col("cur"))).drop("__n", "__a")
    return out


def chain_depths(tables: list[DataFrame]) -> DataFrame:
    """Per node: ``depth`` (steps to its root), ``root`` and ``in_loop``.

    Descends the lifting tables from the longest jump: a jump is taken when it
    lands on a node, so the walk ends at the root. A node whose longest jump
    still lands somewhere is in a loop or below one.
    """
    top = len(tables) - 1
    state = tables[top].select("node", F.col("anc").isNotNull().alias("in_loop"),
                               F.col("node").alias("cur"), F.lit(0).cast("bigint").alias("depth"))
    for k in range(top - 1, -1, -1):
        t = tables[k].select(F.col("node").alias("__n"), F.col("anc").alias("__a"))
        joined = state.join(t, state["cur"] == t["__n"], "left")
        move = F.col("__a").isNotNull() & ~F.col("in_loop")
        state = joined.select("node", "in_loop",
                              F.when(move, F.col("__a")).otherwise(F.col("cur")).alias("cur"),
                              (F.col("depth") + F.when(move, F.lit(2 ** k)).otherwise(0)).alias("depth"))
        if k % 4 == 0:
            state = cut_lineage(state)
    return state.select("node", "depth", F.when(~F.col("in_loop"), F.col("cur")).alias("root"), "in_loop")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest labelled member of each node's connected component.

    ``nodes`` has ``node`` and ``label`` (NULL for helper hub nodes that
    must never name a component); ``edges`` has ``src`` and ``dst`` and is
    used in both directions. Each round every node takes the smallest label
    among itself and its neighbours: a grouped ``min``, aggregated partially
    before the shuffle, so a hub with very many neighbours costs no more than
    many small ones. After each round every node also takes the label of
    the node its label names (labels are node ids of the same component), a
    shortcut that roughly halves the number of rounds on long paths. Labels
    only ever get smaller, so the rounds end by themselves, when none changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(nodes.select("node", "label"))
    while True:
        offered = both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("offer")), "src") \
            .select(F.col("dst").alias("node"), "offer")
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        moved = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.col("offer")).alias("new"), F.col("label").alias("old"))
        hop = moved.select(F.col("node").alias("__hop"), F.col("new").alias("__hop_label"))
        nxt = moved.join(hop, moved["new"] == hop["__hop"], "left").select(
            "node", F.least(F.col("new"), F.col("__hop_label")).alias("new"), "old")
        nxt = cut_lineage(nxt)
        changed = nxt.where(~F.col("new").eqNullSafe(F.col("old"))).limit(1).count()
        labels = nxt.select("node", F.col("new").alias("label"))
        if changed == 0:
            return labels
