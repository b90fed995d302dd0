"""Projections, filters and contracts over whole rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import normalize_name
from strata.functions.times import ntz
from strata.sources.tables import filter_input

__all__ = [
    "after_high_water_mark",
    "apply_contract",
    "curate",
    "derive_inputs",
    "fill_unmapped",
    "filter_input",
    "map_columns",
    "normalize_names",
    "select_columns",
    "stamp_lineage",
]


def select_columns(df: DataFrame, names: Sequence[str], missing: str = "error") -> DataFrame:
    """An explicit column list in one ``select``.

    With ``missing='error'`` an absent column raises; with ``missing='null'``
    it becomes a NULL string column, for extracts narrower than the list.
    """
    present = {c.lower(): c for c in df.columns}
    exprs = []
    for name in names:
        if name.lower() in present:
            src = present[name.lower()]
            exprs.append(src if src == name else f"`{src}` AS `{name}`")
        elif missing == "null":
            exprs.append(f"CAST(NULL AS STRING) AS `{name}`")
        else:
            raise ValueError(f"column {name!r} is not in the input")
    if all(" AS " not in e for e in exprs):
        return df.select(*exprs)
    return df.selectExpr(*[e if " AS " in e else f"`{e}`" for e in exprs])


def stamp_lineage(
    df: DataFrame,
    system: str,
    table: str,
    key: str | Column,
    updated: str | Column,
) -> DataFrame:
    """Appends the four lineage columns every staged record carries."""
    key_col = F.col(key) if isinstance(key, str) else key
    upd_col = F.col(updated) if isinstance(updated, str) else updated
    return df.select(
        "*",
        F.lit(system).alias("source_system_name"),
        F.lit(table).alias("source_system_primary_table_name"),
        key_col.cast("string").alias("source_system_primary_key"),
        upd_col.alias("landing_updated_date_time"),
    )


def _as_column(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def map_columns(df: DataFrame, mapping: Sequence[tuple[str, str | Column | None]], types: Mapping[str, str] | None = None) -> DataFrame:
    """Evaluates one source system's expression for each target column, in one select.

    ``mapping`` holds ``(target, expression)`` pairs; an expression of None is
    an unmapped column and becomes a NULL of the target's type (``types``).
    """
    types = types or {}
    cols = []
    for target, e in mapping:
        if e is None:
            cols.append(F.lit(None).cast(types.get(target, "string")).alias(target))
        else:
            cols.append(_as_column(e).alias(target))
    return df.select(*cols)


def fill_unmapped(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Adds each listed column the input lacks as a typed NULL."""
    missing = {n: F.lit(None).cast(t) for n, t in columns.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-cases names and turns runs of non-word characters into ``_``.

    Two names that become equal raise instead of silently shadowing each other.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both normalize to {clean!r}")
        seen[clean] = raw
    return df.toDF(*names)


def apply_contract(df: DataFrame, columns: Sequence[tuple[str, str | None]], ordinals: Mapping[str, float] | None = None) -> DataFrame:
    """Keeps the contract's columns, ordered and cast; a column without a type passes through.

    With ``ordinals`` the columns are stably sorted by them first. Casts follow
    ANSI rules, so a value that does not fit its type raises. Numbers stored as
    text or floating point reach whole-number types through ``decimal(38,0)``,
    which rounds half away from zero instead of truncating.
    """
    order = list(columns)
    if ordinals:
        order = sorted(order, key=lambda c: ordinals.get(c[0], float("inf")))
    source_types = dict(df.dtypes)
    exprs = []
    for name, dtype in order:
        ref = f"`{name}`"
        if dtype is None:
            exprs.append(ref)
            continue
        t = dtype.strip().lower()
        src = source_types.get(name, "")
        if src == t:
            exprs.append(ref)
            continue
        if t in ("bigint", "long", "int", "integer", "smallint", "tinyint") and src not in (
                "bigint", "int", "smallint", "tinyint"):
            ref = f"CAST({ref} AS DECIMAL(38,0))"
        exprs.append(f"CAST({ref} AS {t}) AS `{name}`")
    return df.selectExpr(*exprs)


def curate(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Consumer projection: ``(output, source)`` pairs, renaming and reordering."""
    return df.select(*[F.col(src).alias(out) for out, src in columns])


def after_high_water_mark(df: DataFrame, target: DataFrame | None, column: str, mark: Any = None) -> DataFrame:
    """Rows strictly newer than the target's greatest ``column``.

    With no target every row passes, NULLs included. With a target whose mark
    is NULL (empty or never stamped) every row passes too. Otherwise NULL,
    equal and older values are dropped. The mark is one scalar aggregate over
    the target, computed once so the scan below can skip row groups by it.
    """
    if target is None:
        return df
    if mark is None:
        mark = target.agg(F.max(column)).first()[0]
    if mark is None:
        return df
    literal = ntz(mark) if isinstance(mark, dt.datetime) and dict(df.dtypes).get(column) == "timestamp_ntz" \
        else F.lit(mark)
    return df.where(F.col(column) > literal)


def derive_inputs(
    inputs: Mapping[str, DataFrame],
    derived: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame] | str],
) -> dict[str, DataFrame]:
    """Adds user-defined relations over the named inputs.

    Each derived relation is a callable receiving the inputs bound so far, or
    a Spark SQL query that names inputs as ``{alias}`` (bound as DataFrame
    parameters, so no views are registered). They are added in order, so
    later ones may use earlier ones.
    """
    bound = dict(inputs)
    for name, how in derived.items():
        if callable(how):
            df = how(bound)
        else:
            spark = next(iter(bound.values())).sparkSession
            df = spark.sql(how, **bound)
        bound[name] = df.alias(name)
    return bound
