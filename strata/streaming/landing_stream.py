"""Streams over the lead extract: staging kept current and live status counts.

Extract files are read in load order. Each micro-batch is merged into the
stored staging table by the staging rule (per ID the newest update time,
NULLs last, then the newest load time; stored and new rows compete). Only the
buckets that hold the batch's IDs are written, and a replayed batch is skipped.

``folder`` holds a job's tables and progress. A call with the folder of an
earlier one goes on where that stopped; without it the job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import oracle
from strata.plans.staging import newest_staged, stage_leads
from strata.session import run_dir
from strata.sources.buckets import BucketTable
from strata.sources.store import TableStore
from strata.sources.tables import read_table
from strata.streaming.sources import folded_batch, rows_of_keys, run_to_end, stream_table


def _staging(store: TableStore) -> BucketTable:
    return BucketTable(store, "lead_staging", ["ID"], null_equal=True)


def merge_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merges one micro-batch of extract rows into the stored staging table."""
    folded_batch(_staging(store), batch_id, stage_leads(batch, settle_ties=True), newest_staged)


def landing_stream_staging(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Keeps the lead staging table current from extract files as they land."""
    base = folder or run_dir(spark, "landing_stream_staging")
    store = TableStore(spark, f"{base}/tables")
    writer = stream_table(spark, root, "lead_landing", max_files).writeStream.foreachBatch(
        lambda b, i: merge_batch(store, b, i))
    run_to_end(writer, f"{base}/checkpoints/staging")
    staged = _staging(store).read()
    return stage_leads(read_table(spark, root, "lead_landing").limit(0)) if staged is None else staged


def _counted(rows: DataFrame, leads: int) -> DataFrame:
    return rows.where("ID IS NOT NULL").select(F.coalesce("STATUS", F.lit("unknown")).alias("lead_status"),
                                               F.lit(leads).cast("long").alias("leads"))


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("lead_status").agg(F.sum("leads").alias("leads"))


def count_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Moves the leads of one micro-batch between status counts.

    The touched leads count -1 under their stored status and +1 under their new one.
    These changes are stored before the staging table moves on, so a batch that was
    stopped halfway adds the same ones when it is replayed.
    """
    if not store.has_version("status_changes", batch_id + 1):
        fresh = stage_leads(batch, settle_ties=True)
        known = _staging(store).read()
        changes = _counted(fresh, 1)
        if known is not None:
            old = rows_of_keys(known, fresh, ["ID"])
            changes = _counted(newest_staged(fresh.unionByName(old)), 1).unionByName(_counted(old, -1))
        store.write("status_changes", _sum_counts(changes), version=batch_id + 1)
    merge_batch(store, batch, batch_id)
    folded_batch(BucketTable(store, "status_counts", ["lead_status"], buckets=1), batch_id,
                 store.read_version("status_changes", batch_id + 1), _sum_counts)


def lead_status_live_counts(spark: SparkSession, root: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Live count of leads per current status, fed by the lead extract stream."""
    base = folder or run_dir(spark, "lead_status_live_counts")
    store = TableStore(spark, f"{base}/tables")
    writer = stream_table(spark, root, "lead_landing", max_files).writeStream.foreachBatch(
        lambda b, i: count_batch(store, b, i))
    run_to_end(writer, f"{base}/checkpoints/counts")
    counts = BucketTable(store, "status_counts", ["lead_status"], buckets=1).read()
    if counts is None:
        return spark.createDataFrame([], "lead_status string, leads bigint")
    return counts.where("leads <> 0")


LANDING_STREAM_STAGING_SQL = "WITH" + oracle.LEAD_STAGING_CTE + "\nSELECT * FROM lead_staging"

LEAD_STATUS_LIVE_COUNTS_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT coalesce(STATUS, 'unknown') AS lead_status, count(*) AS leads
FROM lead_staging WHERE ID IS NOT NULL GROUP BY 1"""
