"""Staging: the latest version of every source record, with lineage stamped.

The landing extract holds every loaded version of each record, files loaded
twice and late versions. Staging keeps one row per record id: the newest
update time (NULLs last), then the newest load time. Deleted and inactive
versions are kept, never filtered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.projection import select_columns, stamp_lineage
from strata.operators.setops import exact_dedup
from strata.operators.windows import latest_per_key, newest_first
from strata.plans import oracle
from strata.plans.common import inputs, job_store

LANDING_COLUMNS = [f.name for f in schemas.LANDING_SCHEMA.fields]
PROSPECT_COLUMNS = [f.name for f in schemas.PROSPECT_SCHEMA.fields]


def version_order(updated: str, loaded: str, columns: list[str] | None = None, nulls_first: bool = False) -> list:
    """Newest update time, then newest load time, then (with ``columns``) a fixed choice among full ties.

    With ``columns``, versions tied on both times are told apart by a 64-bit
    hash of those columns, so the same row survives on every run and on every
    recomputation of a lost task; rows equal in every column are
    interchangeable anyway. The hash reads every listed column, so jobs that
    only need a few columns leave it out and keep the scan narrow.
    """
    order = newest_first(updated, loaded, nulls_first)
    return [*order, F.xxhash64(*columns).desc()] if columns else order


def staging_model(
    landing: DataFrame,
    columns: list[str],
    system: str,
    table: str,
    key: str,
    updated: str,
    loaded: str,
    nulls_first: bool = False,
    missing: str = "error",
    settle_ties: bool = False,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Select, stamp lineage, keep the latest version per key (with ``rnk`` = 1).

    ``settle_ties`` picks the same row among versions tied on both times on
    every run (see :func:`version_order`); it is meant for jobs that write the
    whole staging table. Where the extract has columns that tell such versions
    apart, ``then_by`` names them and the greatest values win.
    """
    selected = select_columns(landing, columns, missing=missing)
    stamped = stamp_lineage(selected, system, table, key, updated)
    order = version_order(updated, loaded, columns if settle_ties else None, nulls_first)
    order[2:2] = [F.col(c).desc_nulls_last() for c in then_by]
    return latest_per_key(stamped, [key], order)


def stage_leads(landing: DataFrame, settle_ties: bool = False) -> DataFrame:
    """CRM lead staging: 50 landing columns, lineage, one row per ID (NULL IDs share one)."""
    return staging_model(landing, LANDING_COLUMNS, "sfdc", "salesforce_lead", "ID",
                         "SFK_RECORD_UPDATE_DT", "LOAD_DATETIME", settle_ties=settle_ties)


def stage_prospects(prospects: DataFrame, settle_ties: bool = True) -> DataFrame:
    """Marketing prospect staging: 18 columns, lineage, one row per prospect_id."""
    return staging_model(prospects, PROSPECT_COLUMNS, "mkt", "prospect", "prospect_id",
                         "updated_at", "synced_at", settle_ties=settle_ties)


def current_leads(landing: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Staged leads with a non-NULL ID; optionally without deleted ones (NULL counts as not deleted)."""
    staged = stage_leads(landing).where(F.col("ID").isNotNull())
    if not include_deleted:
        staged = staged.where(~F.coalesce(F.col("ISDELETED"), F.lit(False)))
    return staged


def newest_staged(rows: DataFrame) -> DataFrame:
    """One staged row per ID out of several, by the staging rule."""
    return latest_per_key(rows.drop("rnk"), ["ID"], version_order("SFK_RECORD_UPDATE_DT", "LOAD_DATETIME", LANDING_COLUMNS))


def merge_staging(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merges new extract rows into a stored staging table by the staging rule.

    Only IDs present in ``new_rows`` can change: stored rows of other IDs pass
    through untouched (anti-join), and for touched IDs the stored row competes
    with the new versions, so an older late version never replaces a newer one.
    """
    fresh = stage_leads(new_rows, settle_ties=True)
    touched = fresh.select("ID").distinct()
    keep = stored.join(touched, stored["ID"].eqNullSafe(touched["ID"]), "left_anti")
    compete = stored.join(touched, stored["ID"].eqNullSafe(touched["ID"]), "left_semi")
    return keep.unionByName(newest_staged(compete.unionByName(fresh)))


def lead_staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Reads the lead extract, keeps the latest version per ID and writes the staging table."""
    (landing,) = inputs(spark, root, "lead_landing")
    return job_store(spark, "lead_staging").write("lead_staging", stage_leads(landing, settle_ties=True))


def prospect_staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Stages the marketing prospect extract and writes the prospect staging table."""
    (prospects,) = inputs(spark, root, "prospect_landing")
    return job_store(spark, "prospect_staging").write("prospect_staging", stage_prospects(prospects))


def landing_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Compacts the lead extract by removing exact duplicate rows, and writes it."""
    (landing,) = inputs(spark, root, "lead_landing")
    return job_store(spark, "landing_compacted").write("lead_landing", exact_dedup(landing))


def lead_day_backfill(spark: SparkSession, root: str, day: str = "2024-07-01") -> DataFrame:
    """Reprocesses one load day into an existing staging table.

    The stored state is staging over the rows loaded before ``day``; the
    day's rows are merged in by the staging rule, touching only their IDs, and
    the new table is written as a new version, so the old one stays readable
    until the write completes.
    """
    (landing,) = inputs(spark, root, "lead_landing")
    start = F.lit(day).cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    store = job_store(spark, "lead_day_backfill")
    stored = store.write("lead_staging", stage_leads(landing.where(F.col("LOAD_DATETIME") < start), settle_ties=True))
    day_rows = landing.where((F.col("LOAD_DATETIME") >= start) & (F.col("LOAD_DATETIME") < end))
    return store.write("lead_staging", merge_staging(stored, day_rows))


def late_versions(landing: DataFrame) -> DataFrame:
    """Versions loaded after a newer version of the same lead was already loaded.

    For each (distinct) version, the greatest update time among versions of
    the same ID loaded strictly earlier comes from a running max over load
    times; rows sharing a load time are excluded by taking the max over the
    earlier load times only.
    """
    rows = exact_dedup(landing.where(F.col("ID").isNotNull() & F.col("SFK_RECORD_UPDATE_DT").isNotNull())
                       .select(*LANDING_COLUMNS))
    per_load = rows.groupBy("ID", "LOAD_DATETIME").agg(F.max("SFK_RECORD_UPDATE_DT").alias("__max_upd"))
    w = (Window.partitionBy("ID").orderBy("LOAD_DATETIME")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_load.select("ID", "LOAD_DATETIME", F.max("__max_upd").over(w).alias("newest_prior_update"))
    joined = rows.select("ID", "LOAD_DATETIME", "SFK_RECORD_UPDATE_DT", "INPUT_FILE_NAME").join(
        prior, ["ID", "LOAD_DATETIME"], "inner")
    late = joined.where(F.col("newest_prior_update") > F.col("SFK_RECORD_UPDATE_DT"))
    lag = F.expr("timestampdiff(SECOND, SFK_RECORD_UPDATE_DT, newest_prior_update)")
    return late.select("ID", "LOAD_DATETIME", "SFK_RECORD_UPDATE_DT", "INPUT_FILE_NAME",
                       "newest_prior_update", lag.cast("bigint").alias("lag_seconds"))


def late_arriving_versions(spark: SparkSession, root: str) -> DataFrame:
    """Lead versions that incremental runs would skip because a newer one was loaded first."""
    (landing,) = inputs(spark, root, "lead_landing")
    return late_versions(landing)


LEAD_STAGING_BUILD_SQL = "WITH" + oracle.LEAD_STAGING_CTE + "\nSELECT * FROM lead_staging"

PROSPECT_STAGING_BUILD_SQL = "WITH" + oracle.PROSPECT_STAGING_CTE + "\nSELECT * FROM prospect_staging"

LANDING_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM lead_landing"

LEAD_DAY_BACKFILL_SQL = """
SELECT *, 'sfdc' AS source_system_name, 'salesforce_lead' AS source_system_primary_table_name,
       ID AS source_system_primary_key, SFK_RECORD_UPDATE_DT AS landing_updated_date_time,
       CAST(1 AS BIGINT) AS rnk
FROM lead_landing WHERE LOAD_DATETIME < TIMESTAMP '2024-07-02 00:00:00'
QUALIFY row_number() OVER (PARTITION BY ID
                           ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST, LOAD_DATETIME DESC NULLS LAST) = 1"""

LATE_ARRIVING_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM lead_landing WHERE ID IS NOT NULL AND SFK_RECORD_UPDATE_DT IS NOT NULL),
p AS (SELECT r.ID, r.LOAD_DATETIME, r.SFK_RECORD_UPDATE_DT, r.INPUT_FILE_NAME,
             (SELECT max(e.SFK_RECORD_UPDATE_DT) FROM v e WHERE e.ID = r.ID AND e.LOAD_DATETIME < r.LOAD_DATETIME)
               AS newest_prior_update
      FROM v r)
SELECT *, CAST(floor(date_diff('microsecond', SFK_RECORD_UPDATE_DT, newest_prior_update) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE newest_prior_update > SFK_RECORD_UPDATE_DT"""
