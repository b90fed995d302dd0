"""Per-key ordering: latest version, history periods, sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[Column],
    rank_col: str | None = "rnk",
) -> DataFrame:
    """Top-1 row per key combination, first by ``order_by``.

    All NULL keys form one group. Expressed as ``row_number() == 1`` so Spark
    plans a partial group limit before the shuffle: each map task keeps only
    its best row per key, and a key holding a large share of the rows never
    reaches one reducer whole. ``rank_col`` keeps the rank (always 1) as a
    column; None drops it. Callers append a unique column to ``order_by``
    when ties must resolve deterministically.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    if rank_col is None:
        out = out.drop(name)
    else:
        out = out.withColumn(name, F.col(name).cast("bigint"))
    return out


def newest_first(updated: str, loaded: str, nulls_first: bool = False) -> list[Column]:
    """Ordering of record versions: newest update time, then newest load time."""
    upd = F.col(updated).desc_nulls_first() if nulls_first else F.col(updated).desc_nulls_last()
    return [upd, F.col(loaded).desc_nulls_last()]


def change_periods(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    state: Sequence[str],
    start: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Collapses ordered versions into periods of unchanged state.

    Versions are ordered per ``key`` by ``order_by`` (ascending, NULLs
    first). A version opens a new period when its state differs from the
    previous version's (NULL equal to NULL), so a state that returns after
    another one opens a new period. Returns one row per period with the key,
    ``version_no`` (1, 2, ...), the state columns, ``valid_from`` (the
    period's first ``start``), ``valid_to`` (the next period's ``valid_from``,
    NULL for the last) and ``is_current``.

    ``bucket`` must be non-decreasing in the ordering (for example the day
    of the first ordering column). Versions are then compared within
    (key, bucket) groups, and each group's first version looks up the last
    state of the key's previous bucket from a per-bucket aggregate, so one key
    with a very long history is spread over many tasks; the only per-key
    windows run over its buckets.
    """
    b = bucket if bucket is not None else F.lit(0)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    data = df.select(F.col(key), *[F.col(c) for c in dict.fromkeys([*order_by, *state, start])], b.alias("__b"))
    inner = Window.partitionBy(key, "__b").orderBy(*order)
    packed_state = F.struct(*[F.col(c).alias(c) for c in state])
    last = data.groupBy(key, "__b").agg(
        F.max(F.struct(*[F.col(c) for c in order_by], packed_state.alias("__s"))).alias("__last"))
    buckets = Window.partitionBy(key).orderBy("__b")
    prev_last = last.select(key, "__b", F.lag("__last.__s").over(buckets).alias("__prev_s"),
                            F.lag("__b").over(buckets).isNotNull().alias("__has_prev"))
    local = data.select("*", F.row_number().over(inner).alias("__pos"),
                        F.lag(packed_state).over(inner).alias("__lag_s"))
    joined = local.join(prev_last, [key, "__b"])
    first_in_bucket = F.col("__pos") == 1
    prev_state = F.when(first_in_bucket, F.col("__prev_s")).otherwise(F.col("__lag_s"))
    has_prev = F.when(first_in_bucket, F.col("__has_prev")).otherwise(F.lit(True))
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(prev_state[c])
    opens = joined.where(~has_prev | ~same).select(
        key, "__b", "__pos", *state, F.col(start).alias("valid_from"))
    per_bucket = opens.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n"),
                                                F.min(F.struct("__pos", "valid_from")).alias("__first"))
    before = buckets.rowsBetween(Window.unboundedPreceding, -1)
    after = buckets.rowsBetween(1, Window.unboundedFollowing)
    offsets = per_bucket.select(
        key, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.first("__first.valid_from", ignorenulls=True).over(after).alias("__next_from"))
    within = Window.partitionBy(key, "__b").orderBy("__pos")
    numbered = opens.join(offsets, [key, "__b"])
    valid_to = F.coalesce(F.lead("valid_from").over(within), F.col("__next_from"))
    has_next = F.lead("__pos").over(within).isNotNull() | F.col("__next_from").isNotNull()
    return numbered.select(
        F.col(key),
        (F.col("__offset") + F.row_number().over(within)).cast("bigint").alias("version_no"),
        *state,
        "valid_from",
        valid_to.alias("valid_to"),
        (~has_next).alias("is_current"),
    )
