"""Merge rules: group keys, extremes and precedence tiers (survivorship)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """One precedence tier: rows whose ``column`` equals ``value`` compete by ``operator``."""

    value: Any
    column: str
    operator: str = "max"
    precedence: float = 0


def _agg(operator: str, c: Column) -> Column:
    fn = getattr(F, operator.lower(), None)
    if fn is None:
        raise ValueError(f"unknown aggregate {operator!r}")
    return fn(c)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def precedence(value: str | Column, tiers: Sequence[Tier], tested: dict[str, Column] | None = None) -> Column:
    """The survivorship aggregate for one column.

    Tiers are tried in ascending ``precedence`` (ties keep list order); the
    first whose aggregate over its matching rows is non-NULL wins, else NULL.
    Rows matching no tier contribute nothing. ``tested`` may replace the
    tested columns by other expressions (an overlay). Each column is resolved
    on its own, so one output row may mix sources.
    """
    tested = tested or {}
    ordered = sorted(enumerate(tiers), key=lambda it: (it[1].precedence, it[0]))
    v = _col(value)
    parts = []
    for _, tier in ordered:
        cmp = tested.get(tier.column, F.col(tier.column))
        parts.append(_agg(tier.operator, F.when(cmp == F.lit(tier.value), v)))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def merge_group_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row per key combination; NULL is a key value."""
    return df.groupBy(*[_col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n")).drop("__n")


def merge_extremes(df: DataFrame, keys: Sequence[str | Column], rules: dict[str, tuple[str, str | Column]]) -> DataFrame:
    """``max`` / ``min`` per column, NULLs ignored. ``rules`` maps output -> (operator, expr)."""
    aggs = [_agg(op, _col(e)).alias(out) for out, (op, e) in rules.items()]
    return df.groupBy(*[_col(k) for k in keys]).agg(*aggs)


def merge_precedence(df: DataFrame, keys: Sequence[str | Column], rules: dict[str, tuple[str | Column, Sequence[Tier]]]) -> DataFrame:
    """Survivorship by precedence tiers, one aggregate per output column.

    ``rules`` maps output -> (value expression, tiers). All columns resolve in
    one ``groupBy().agg()``: one shuffle, with partial aggregation before it.
    """
    aggs = [precedence(v, tiers).alias(out) for out, (v, tiers) in rules.items()]
    return df.groupBy(*[_col(k) for k in keys]).agg(*aggs)


def with_overlay(df: DataFrame, existing: DataFrame, key: str, columns: Sequence[str],
                 alias: str) -> tuple[DataFrame, dict[str, Column]]:
    """Left-joins an overlay to ``df``, whose driving side is aliased ``alias``.

    Returns the joined rows and, per listed column, the overlay's non-NULL
    value or else the driving side's.
    """
    e = existing.select(F.col(key).alias("__ov_key"), *[F.col(c).alias(f"__ov_{c}") for c in columns])
    joined = df.join(e, F.col(f"{alias}.{key}") == F.col("__ov_key"), "left")
    return joined, {c: F.coalesce(F.col(f"__ov_{c}"), F.col(f"{alias}.{c}")) for c in columns}


def merge_with_overlay(
    df: DataFrame,
    existing: DataFrame | None,
    key: str,
    keys: Sequence[str | Column],
    rules: dict[str, tuple[str, Sequence[Tier]]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Precedence tiers where an overlay relation overrides tested and chosen values.

    ``df`` is left-joined to ``existing`` on ``key``: wherever the overlay row
    is non-NULL it wins, for the tested column too, so it can move a row to
    another tier. Keys only in the overlay give no row; several overlay rows of
    one key fan out before aggregation. Without an overlay this is
    :func:`merge_precedence`. ``rules`` name plain columns of ``df``.
    """
    if existing is None:
        aggs = [precedence(v, tiers).alias(out) for out, (v, tiers) in rules.items()]
        return df.groupBy(*[_col(k) for k in keys]).agg(*aggs, *extra_aggs)
    touched = sorted({v for v, _ in rules.values()} | {t.column for _, ts in rules.values() for t in ts})
    joined, star = with_overlay(df.alias("__d"), existing, key, touched, "__d")
    aggs = [precedence(star[v], tiers, tested=star).alias(out) for out, (v, tiers) in rules.items()]
    return joined.groupBy(*[F.col(f"__d.{k}") if isinstance(k, str) else k for k in keys]).agg(*aggs, *extra_aggs)
