"""Audit columns, change tags and the incremental merge of a batch into a target."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import ntz
from strata.operators.joins import prior_version, same_key


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Run:
    """One load run: its batch id and the clock reading stamped on every row."""

    batch_id: str
    run_ts: dt.datetime = field(default_factory=_utc_now)

    def ts(self) -> Column:
        return ntz(self.run_ts)


AUDIT_SUFFIXES = ("created_batch_id", "created_date_time", "updated_batch_id",
                  "updated_date_time", "record_version")


def audit_names(zone: str) -> list[str]:
    return [f"{zone}_{s}" for s in AUDIT_SUFFIXES]


def audit_columns(df: DataFrame, target: DataFrame | None, key: str, zone: str, run: Run,
                  tag: str | None = "change_type", null_equal: bool = False) -> DataFrame:
    """Adds the five ``<zone>_`` audit columns, and a change tag, with one join to the target.

    New keys get this batch and time and version 1. Known keys keep their
    created batch and time (this run's if NULL), take this run as updated and
    the previous version + 1. No values are compared, so a row processed again
    gets a new version. ``tag`` names an added column holding ``U`` for keys
    already in the target and ``I`` otherwise (None adds no tag). A NULL key is
    new unless ``null_equal`` makes it a key like any other.
    """
    joined = prior_version(df, target, key, zone, null_equal)
    batch = F.lit(run.batch_id)
    now = run.ts()
    out = joined.select(
        *df.columns,
        F.coalesce("__prev_created_batch_id", batch).alias(f"{zone}_created_batch_id"),
        F.coalesce("__prev_created_date_time", now).alias(f"{zone}_created_date_time"),
        batch.alias(f"{zone}_updated_batch_id"),
        now.alias(f"{zone}_updated_date_time"),
        (F.coalesce("__prev_record_version", F.lit(0).cast("bigint")) + 1).cast("bigint")
        .alias(f"{zone}_record_version"),
        F.when(F.col("__in_target"), "U").otherwise("I").alias("__tag"),
    )
    if tag is None:
        return out.drop("__tag")
    return out.withColumnRenamed("__tag", tag)


def tag_changes(df: DataFrame, target: DataFrame | None, keys: Sequence[str], tag: str = "change_type",
                null_equal: bool = False) -> DataFrame:
    """Marks each row ``U`` if its key is in the target, else ``I``. No row is dropped."""
    if target is None:
        return df.withColumn(tag, F.lit("I"))
    known = target.select(*keys).distinct().withColumn("__known", F.lit(True))
    cond = reduce(lambda a, b: a & b, [same_key(df[k], known[k], null_equal) for k in keys])
    joined = df.join(known, cond, "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.when(F.col("__known"), "U").otherwise("I").alias(tag))


def assert_unique_keys(batch: DataFrame, keys: Sequence[str], null_equal: bool = False) -> None:
    """Raises if any key combination occurs twice in the batch, NULLs aside unless ``null_equal``.

    Runs one aggregation job over the key columns only and brings back at most
    one offending key.
    """
    nonnull = reduce(lambda a, b: a & b, [F.lit(null_equal) | F.col(k).isNotNull() for k in keys])
    dup = batch.where(nonnull).groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"batch holds key {tuple(dup[0])[:-1]} {dup[0]['count']} times")


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Widens the target with the batch's columns it lacks (at the end), as typed NULLs."""
    have = set(target.columns)
    extra = {f.name: F.lit(None).cast(f.dataType) for f in batch.schema.fields if f.name not in have}
    return target.withColumns(extra) if extra else target


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], check_unique: bool = True,
           null_equal: bool = False) -> DataFrame:
    """Merges a batch into a target on ``keys``: replace matches whole, insert new keys, keep the rest.

    A NULL key never matches and is inserted, unless ``null_equal`` makes it a
    key like any other. Duplicate non-NULL keys in the batch raise. The result has the target's columns in order followed by the
    batch's new ones. A column missing from the batch keeps its old value on
    updated rows and is NULL on inserted rows; a batch column of another type
    is cast to the target's type. The result is computed as a new DataFrame
    (anti-join of the target plus the batch), to be written to a new location.
    """
    if check_unique:
        assert_unique_keys(batch, keys, null_equal)
    if target is None:
        return batch
    wide = append_new_columns(target, batch)
    cond = reduce(lambda a, b: a & b, [same_key(wide[k], batch[k], null_equal) for k in keys])
    missing = [c for c in wide.columns if c not in batch.columns]
    if missing:
        old = wide.select(*keys, *missing)
        ocond = reduce(lambda a, b: a & b, [same_key(batch[k], old[k], null_equal) for k in keys])
        filled = batch.join(old, ocond, "left").select(
            *[batch[c] for c in batch.columns], *[old[c] for c in missing])
    else:
        filled = batch
    want = {f.name: f.dataType.simpleString() for f in wide.schema.fields}
    have = {f.name: f.dataType.simpleString() for f in filled.schema.fields}
    aligned = filled.selectExpr(*[f"`{c}`" if have.get(c) == want[c] else f"CAST(`{c}` AS {want[c]}) AS `{c}`"
                                  for c in wide.columns])
    kept = wide.join(batch.select(*keys), cond, "left_anti")
    return kept.unionByName(aligned)
