"""Top-k reports with ties kept, without gathering all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank",
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose competition rank by descending ``value`` is at most ``k``.

    rank = 1 + number of rows with a greater value, so ties at the boundary
    are all kept. Rows are first reduced to their distinct values with counts
    (partial aggregation before the shuffle). Without partitions, only the
    ``k`` greatest distinct values are taken (a distributed top-k), their
    ranks computed from the counts, and the at most ``k`` ranked values are
    joined back. With partitions the rank runs per partition over its distinct
    values.
    """
    parts = list(partition_by)
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("__n"))
    if parts:
        w = Window.partitionBy(*parts).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumn(rank_col, (1 + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("int"))
        ranked = ranked.where(F.col(rank_col) <= k).drop("__n")
        return df.join(ranked, [*parts, value], "inner")
    top = counts.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.withColumn(rank_col, (1 + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("int"))
    ranked = ranked.where(F.col(rank_col) <= k).drop("__n")
    return df.join(F.broadcast(ranked), [value], "inner")


def first_and_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """Per key, the values of the first and last row by ``order`` (ascending, NULLs first).

    Uses ``min`` and ``max`` of a struct led by the ordering columns, which
    aggregate partially before the shuffle, so one key with many rows costs
    no more than many keys. Returns ``__first`` and ``__last`` structs.
    """
    fields = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[f.alias(f"__o{i}") for i, f in enumerate(fields)], *[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.min(packed).alias("__first"), F.max(packed).alias("__last"))
