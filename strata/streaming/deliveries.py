"""How web-form deliveries arrive: retries and lateness per day, as facts for bounding streaming state.

Copies of a submission may be read in any micro-batch, however far apart. So the stream
keeps one small stored row per submission and adds each batch's deliveries to it. Every
batch is merged exactly once, under its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.buckets import BucketTable
from strata.sources.store import TableStore
from strata.streaming.sources import run_to_end, stream_table

_LATENESS = "CAST(floor(timestampdiff(MICROSECOND, submitted_at, received_at) / 1000000D) AS BIGINT)"


def count_deliveries(submissions: BucketTable, batch: DataFrame, batch_id: int) -> None:
    """Adds one micro-batch's deliveries to the stored row of each submission."""
    run = f"batch-{batch_id}"
    if submissions.finished(run):
        return
    rows = batch.select("submission_id", F.to_date("received_at").alias("arrived_on"), F.expr(_LATENESS).alias("lateness"),
                        F.lit(1).cast("long").alias("deliveries"))
    known = submissions.read()
    if known is not None:
        rows = rows.unionByName(known.join(batch.select("submission_id").distinct(), "submission_id", "left_semi"))
    submissions.merge(rows.groupBy("submission_id").agg(
        F.min("arrived_on").alias("arrived_on"), F.min("lateness").alias("lateness"), F.sum("deliveries").alias("deliveries")),
        run, check_unique=False)


def delivery_days(submissions: DataFrame) -> DataFrame:
    """One row per arrival day: deliveries, submissions, retries and the range of lateness in seconds."""
    return submissions.groupBy("arrived_on").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("submissions"),
        F.count_if(F.col("deliveries") > 1).alias("retried_submissions"), F.max("deliveries").alias("max_deliveries"),
        F.min("lateness").alias("min_lateness_seconds"), F.max("lateness").alias("max_lateness_seconds"))


def web_form_stream_watermark_limits(spark: SparkSession, root: str, max_files: int | None = None,
                                     folder: str | None = None) -> DataFrame:
    """Reads the submissions as a stream and measures retries and lateness per arrival day.

    ``folder`` holds the stored rows and the stream's progress; given that of an earlier
    call, only files that came since are read.
    """
    base = folder or run_dir(spark, "web_form_deliveries")
    submissions = BucketTable(TableStore(spark, f"{base}/tables"), "submissions", ["submission_id"])
    writer = stream_table(spark, root, "web_form_submissions", max_files).writeStream.foreachBatch(
        lambda batch, batch_id: count_deliveries(submissions, batch, batch_id))
    run_to_end(writer, f"{base}/progress")
    rows = submissions.read()
    if rows is None:
        rows = spark.createDataFrame([], "submission_id bigint, arrived_on date, lateness bigint, deliveries bigint")
    return delivery_days(rows)


WEB_FORM_STREAM_WATERMARK_LIMITS_SQL = """
WITH s AS (SELECT submission_id, CAST(min(received_at) AS DATE) AS arrived_on, count(*) AS n,
                  min(CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT)) AS late
           FROM web_form_submissions GROUP BY 1)
SELECT arrived_on, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS submissions,
       count(*) FILTER (WHERE n > 1) AS retried_submissions, max(n) AS max_deliveries,
       min(late) AS min_lateness_seconds, max(late) AS max_lateness_seconds
FROM s GROUP BY 1"""
