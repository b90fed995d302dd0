"""Lookup joins, overlays, prior versions and as-of matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

_INNER = {"join", "inner", "inner join"}
_LEFT = {"left", "left join", "left outer join", "left_outer", "leftouter"}


def _condition(on: str | Column) -> Column:
    return F.expr(on) if isinstance(on, str) else on


def same_key(left: Column, right: Column, null_equal: bool = False) -> Column:
    """Equality of keys; with ``null_equal`` NULL is a key equal to itself, else it matches nothing."""
    return left.eqNullSafe(right) if null_equal else left == right


def join_kind(how: str) -> str:
    """Normalizes a join-type spelling to ``inner`` or ``left``; others raise."""
    h = (how or "").strip().lower()
    if h in _INNER:
        return "inner"
    if h in _LEFT:
        return "left"
    raise ValueError(f"unsupported join type {how!r}: use JOIN or LEFT JOIN")


def inner_lookup(df: DataFrame, lookup: DataFrame, on: str | Column) -> DataFrame:
    """Inner join on a free condition, equi or theta; may fan out.

    Spark chooses broadcast, sort-merge or nested-loop from the condition and
    the measured size of each side, so no strategy is forced here.
    """
    return df.join(lookup, _condition(on), "inner")


def left_lookup(df: DataFrame, lookup: DataFrame, on: str | Column) -> DataFrame:
    """Left join on a free condition; unmatched rows stay with NULLs."""
    return df.join(lookup, _condition(on), "left")


def _number(df: DataFrame, e: str | Column) -> Column:
    """A number, date or timestamp as a double that keeps its order; times count in microseconds."""
    value = _condition(e)
    kind = df.select(value).schema[0].dataType
    if isinstance(kind, NumericType):
        return value.cast("double")
    days = F.datediff(value, F.lit("1970-01-01").cast("date"))
    if isinstance(kind, DateType):
        return days.cast("double") * 86_400_000_000
    seconds = F.hour(value) * 3600 + F.minute(value) * 60 + F.extract(F.lit("SECOND"), value)
    return days.cast("double") * 86_400_000_000 + F.round(seconds.cast("double") * 1_000_000)


def range_lookup(df: DataFrame, lookup: DataFrame, value: str | Column, low: str | Column, high: str | Column,
                 on: str | Column | None = None, how: str = "left", bins: int = 1024) -> DataFrame:
    """Joins each row to the lookup rows whose range from ``low`` to ``high`` holds its ``value``, both ends included.

    A join on a range alone would compare all rows with all ranges. Here both sides are
    dealt to bins of about equal numbers of values: a value to one, a range to all that
    it covers. So ranges meet only rows near them, and a wide range is copied about as
    often as its matches need. A NULL end is open; a NULL value or NaN matches nothing.
    ``on`` may narrow the match further. Dates, times and numbers all work, if the three
    are of one kind.
    """
    kind, at = join_kind(how), _number(df, value)
    edges = df.select(at.alias("v")).where("v IS NOT NULL AND NOT isnan(v)").agg(
        F.percentile_approx("v", [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    splits = [float("-inf"), *sorted(set(edges or [0.0])), float("inf")]
    dealt = lambda rows, column, out: (Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep")
                                       .transform(rows).drop(column))
    ends = lookup.withColumns({"__from": F.coalesce(_number(lookup, low), F.lit(float("-inf"))),
                               "__to": F.coalesce(_number(lookup, high), F.lit(float("inf")))}).where(F.col("__from") <= F.col("__to"))
    ranges = dealt(dealt(ends, "__from", "__first"), "__to", "__last")
    covered = ranges.withColumn("__covered", F.explode(F.sequence(F.col("__first").cast("int"), F.col("__last").cast("int"))))
    rows = dealt(df.withColumn("__at", F.when(~F.isnan(at), at)), "__at", "__bin")
    v, lo, hi = _condition(value), _condition(low), _condition(high)
    inside = (F.col("__bin") == F.col("__covered")) & (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))
    return rows.join(covered, inside if on is None else inside & _condition(on), kind).drop(
        "__bin", "__first", "__last", "__covered")


def lookup_chain(df: DataFrame, inputs: Mapping[str, DataFrame], lookups: Sequence) -> DataFrame:
    """Applies lookups in order; one input may play several roles under different aliases.

    Each lookup names its shared input, its role alias, a condition over the
    aliases and a join type. One with ``within`` is a :func:`range_lookup`.
    """
    out = df
    for lk in lookups:
        source = inputs.get(lk.input)
        if source is None:
            raise KeyError(f"lookup input {lk.input!r} is not bound")
        role = source.alias(lk.alias)
        kind = join_kind(lk.how)
        if lk.within:
            out = range_lookup(out, role, *lk.within, on=lk.on, how=kind)
            continue
        out = inner_lookup(out, role, lk.on) if kind == "inner" else left_lookup(out, role, lk.on)
    return out


def overlay(df: DataFrame, existing: DataFrame, key: str, columns: Sequence[str], alias: str = "d") -> DataFrame:
    """Left-joins ``existing`` on ``key``; per listed column its non-NULL value wins.

    Keys found only in ``existing`` give no row; several ``existing`` rows of
    one key fan out.
    """
    e = existing.select(F.col(key).alias("__ov_key"), *[F.col(c).alias(f"__ov_{c}") for c in columns])
    joined = df.alias(alias).join(e, F.col(f"{alias}.{key}") == F.col("__ov_key"), "left")
    rest = [F.col(f"{alias}.{c}") for c in df.columns if c not in columns]
    over = [F.coalesce(F.col(f"__ov_{c}"), F.col(f"{alias}.{c}")).alias(c) for c in columns]
    return joined.select(*rest, *over)


def prior_version(df: DataFrame, target: DataFrame | None, key: str, zone: str, null_equal: bool = False) -> DataFrame:
    """Left-joins the target's created batch, created time and version on the key.

    Adds ``__prev_created_batch_id``, ``__prev_created_date_time``,
    ``__prev_record_version`` and ``__in_target``. With no target all are NULL
    or false.
    """
    if target is None:
        return df.select(
            "*",
            F.lit(None).cast("string").alias("__prev_created_batch_id"),
            F.lit(None).cast("timestamp_ntz").alias("__prev_created_date_time"),
            F.lit(None).cast("bigint").alias("__prev_record_version"),
            F.lit(False).alias("__in_target"),
        )
    prev = target.select(
        F.col(key).alias("__prev_key"),
        F.col(f"{zone}_created_batch_id").alias("__prev_created_batch_id"),
        F.col(f"{zone}_created_date_time").alias("__prev_created_date_time"),
        F.col(f"{zone}_record_version").cast("bigint").alias("__prev_record_version"),
        F.lit(True).alias("__in_target"),
    )
    joined = df.join(prev, same_key(df[key], prev["__prev_key"], null_equal), "left").drop("__prev_key")
    return joined.withColumn("__in_target", F.coalesce("__in_target", F.lit(False)))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_cols: Mapping[str, str],
) -> DataFrame:
    """For each left row, the right row of the same key with the greatest time <= the left time.

    Left rows without such a right row stay, with NULL right columns.
    ``right_cols`` maps output names to right columns. The right side is first
    turned into validity intervals ``[time, next time)`` per key, so each left
    row matches at most one interval through an equi-join on the key plus a
    range filter. The left side is never gathered per key: a key holding a
    large share of the left rows is split by adaptive skew handling, and only
    the key's few intervals meet each left row. Right rows tied on time leave
    the last of them in force.
    """
    w = Window.partitionBy(key).orderBy(right_time)
    intervals = right.select(
        F.col(key).alias("__asof_key"),
        F.col(right_time).alias("__asof_from"),
        F.lead(right_time).over(w).alias("__asof_to"),
        *[F.col(src).alias(f"__asof_{out}") for out, src in right_cols.items()],
    )
    t = left[left_time]
    cond = (
        (left[key] == intervals["__asof_key"])
        & (t >= intervals["__asof_from"])
        & (intervals["__asof_to"].isNull() | (t < intervals["__asof_to"]))
    )
    joined = left.join(intervals, cond, "left")
    return joined.select(
        *[left[c] for c in left.columns],
        *[F.col(f"__asof_{out}").alias(out) for out in right_cols],
    )
