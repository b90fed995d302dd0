"""Streaming jobs over web-form submissions.

Every job reads the submissions as a stream in arrival order, counts retried
deliveries once (each batch is compared with the stored ids of earlier ones,
however late a file arrives), and folds each micro-batch into a stored
table exactly once: a batch replayed after a restart is recognized by its
number and skipped. Results are correct however late a submission arrives
relative to its own submission time.

``folder`` holds a job's tables and progress. A call with the folder of an
earlier one goes on where that stopped; without it the job starts anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.payload import parse_payload
from strata.functions.text import email_key, nonblank_email_key
from strata.plans.staging import current_leads
from strata.session import run_dir
from strata.sources.buckets import BucketTable
from strata.sources.store import TableStore
from strata.sources.tables import read_table
from strata.streaming.sources import append_batch, folded_batch, read_batches, run_to_end, stream_table

# A gap of more than 30 minutes starts a new session (exactly 30 continues).
SESSION_GAP = "30 minutes"


def unique_submissions(store: TableStore, apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wraps a micro-batch function so that it sees every submission once, in whatever order files arrive.

    Copies of a submission are equal in every column. A batch drops its own repeats and those
    whose ids earlier batches have stored for the same span of arrival times, then stores its own
    ids as the part numbered by the batch. A replayed batch compares with earlier parts only, so
    it finds the same rows again.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["submission_id"])
        seen = store.read_all("seen_submissions", before=batch_id + 1)
        if seen is not None:
            first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
            rows = rows.join(seen.where(F.col("received_at").between(F.lit(first), F.lit(last))).select("submission_id"),
                             "submission_id", "left_anti").select(*batch.columns)
        append_batch(store, "seen_submissions", rows.select("submission_id", "received_at"), batch_id)
        apply(rows, batch_id)

    return each


def _submissions(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, "web_form_submissions", max_files)


# --- ingest -----------------------------------------------------------------

INGESTED_COLUMNS = ["submission_id", "submitted_at", "received_at", "form_name", "email_key", "country",
                    "utm_source", "utm_campaign", "lead_id", "prospect_id", "budget", "currency", "consent",
                    "payload_status"]


def ingested(df: DataFrame) -> DataFrame:
    """Submissions with a normalized email and the parsed payload (the raw payload kept last)."""
    p = parse_payload("payload")
    return df.select(
        "submission_id", "submitted_at", "received_at", "form_name", email_key("email").alias("email_key"),
        "country", "utm_source", "utm_campaign", "lead_id", "prospect_id",
        p["budget"].alias("budget"), p["currency"].alias("currency"), p["consent"].alias("consent"),
        p["payload_status"].alias("payload_status"), "payload")


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Appends a micro-batch to the submissions table and its invalid payloads to the quarantine."""
    rows = ingested(batch).cache()
    append_batch(store, "web_submissions", rows.select(*INGESTED_COLUMNS), batch_id)
    append_batch(store, "web_submissions_quarantine", rows.where(F.col("payload_status") == "invalid"), batch_id)
    rows.unpersist()


def run_ingest(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> TableStore:
    """Runs (or resumes) the ingest stream under ``base`` until all available input is read."""
    store = TableStore(spark, f"{base}/tables")
    writer = _submissions(spark, root, max_files).writeStream.foreachBatch(
        unique_submissions(store, lambda b, i: ingest_batch(store, b, i)))
    run_to_end(writer, f"{base}/checkpoints/ingest")
    return store


def web_form_stream_ingest(spark: SparkSession, root: str, max_files: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """Ingests web-form submissions as a stream and returns the stored submissions table."""
    store = run_ingest(spark, root, folder or run_dir(spark, "web_form_ingest"), max_files)
    schema = ingested(read_table(spark, root, "web_form_submissions")).select(*INGESTED_COLUMNS).schema
    return read_batches(store, "web_submissions", schema)


# --- folding micro-batches into aggregate tables -----------------------------

def _fold(spark: SparkSession, root: str, name: str, keys: list[str], reduce_batch, merge,
          max_files: int | None, folder: str | None) -> DataFrame:
    """Streams unique submissions, folds each batch's partial aggregate into table ``name`` and returns the table."""
    base = folder or run_dir(spark, name)
    store = TableStore(spark, f"{base}/tables")
    table = BucketTable(store, name, keys)
    writer = _submissions(spark, root, max_files).writeStream.foreachBatch(
        unique_submissions(store, lambda batch, batch_id: folded_batch(table, batch_id, reduce_batch(batch), merge)))
    run_to_end(writer, f"{base}/checkpoints/{name}")
    rows = table.read()
    return reduce_batch(read_table(spark, root, "web_form_submissions").limit(0)) if rows is None else rows


def hour_start(c: str):
    """The hour a timestamp without time zone falls in, with no time-zone conversion."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_partial(batch: DataFrame) -> DataFrame:
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 2 HOURS")
    return batch.groupBy(hour_start("submitted_at").alias("window_start"), "form_name").agg(
        F.count(F.lit(1)).alias("submissions"), F.count(F.when(late, 1)).alias("late_submissions"))


def hourly_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "form_name").agg(
        F.sum("submissions").cast("bigint").alias("submissions"),
        F.sum("late_submissions").cast("bigint").alias("late_submissions"))


def hourly_view(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "form_name", "submissions", "late_submissions")


def web_form_hourly_counts(spark: SparkSession, root: str, max_files: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """Event-time hourly submission counts per form; late arrivals count in their own hour."""
    rows = _fold(spark, root, "hourly_counts", ["window_start", "form_name"], hourly_partial, hourly_merge, max_files, folder)
    return hourly_view(rows)


def burst_partial(batch: DataFrame) -> DataFrame:
    keyed = batch.select(nonblank_email_key("email").alias("email_key"),
                         F.to_date("submitted_at").alias("day"), "form_name").where("email_key IS NOT NULL")
    return keyed.groupBy("email_key", "day").agg(F.count(F.lit(1)).alias("submissions"),
                                                 F.collect_set("form_name").alias("form_set"))


def burst_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("email_key", "day").agg(
        F.sum("submissions").cast("bigint").alias("submissions"),
        F.array_distinct(F.flatten(F.collect_list("form_set"))).alias("form_set"))


def burst_submitters_daily(spark: SparkSession, root: str, max_files: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """People with three or more distinct submissions from one email on one day."""
    rows = _fold(spark, root, "email_days", ["email_key", "day"], burst_partial, burst_merge, max_files, folder)
    return rows.where(F.col("submissions") >= 3).select(
        "email_key", "day", "submissions", F.size("form_set").cast("bigint").alias("forms"))


# Sketch precision of the hourly distinct-visitor estimate (2^12 registers).
SKETCH_LG_K = 12


def visitors_partial(batch: DataFrame) -> DataFrame:
    keyed = batch.select(hour_start("submitted_at").alias("window_start"),
                         nonblank_email_key("email").alias("email_key")).where("email_key IS NOT NULL")
    return keyed.groupBy("window_start").agg(F.hll_sketch_agg("email_key", SKETCH_LG_K).alias("sketch"))


def visitors_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_hourly_web_visitors(spark: SparkSession, root: str, max_files: int | None = None,
                               folder: str | None = None) -> DataFrame:
    """Approximate distinct people per event-time hour, from mergeable HLL sketches kept per hour."""
    rows = _fold(spark, root, "visitor_sketches", ["window_start"], visitors_partial, visitors_merge, max_files, folder)
    return rows.select("window_start", F.hll_sketch_estimate("sketch").cast("double").alias("approx_visitors"))


CONTACT_FIELDS = ["form_name", "first_name", "last_name", "company", "country", "utm_source"]


def contact_partial(batch: DataFrame) -> DataFrame:
    keyed = batch.select(nonblank_email_key("email").alias("email_key"), "*").where("email_key IS NOT NULL")
    latest = F.struct("submitted_at", "submission_id", *CONTACT_FIELDS)
    return keyed.groupBy("email_key").agg(F.max(latest).alias("latest"),
                                          F.count(F.lit(1)).alias("submissions_seen"))


def contact_merge(parts: DataFrame) -> DataFrame:
    """Newest submission wins (ties by the greatest id); a late older one never replaces it."""
    return parts.groupBy("email_key").agg(F.max("latest").alias("latest"),
                                          F.sum("submissions_seen").cast("bigint").alias("submissions_seen"))


def web_contact_latest(spark: SparkSession, root: str, max_files: int | None = None,
                       folder: str | None = None) -> DataFrame:
    """Per normalized email, the latest submission as a contact record, upserted every micro-batch."""
    rows = _fold(spark, root, "contacts", ["email_key"], contact_partial, contact_merge, max_files, folder)
    return rows.select("email_key", "latest.submission_id", "latest.submitted_at",
                           *[f"latest.{c}" for c in CONTACT_FIELDS], "submissions_seen")


# --- sessions ---------------------------------------------------------------

def sessionize(submissions: DataFrame) -> DataFrame:
    """Activity sessions per email: a gap of more than 30 minutes starts a new one.

    Uses Spark's session windows, which merge sessions within each task
    before the shuffle, so an email with very many submissions is reduced to
    its sessions where it is read.
    """
    keyed = submissions.select(nonblank_email_key("email").alias("email_key"), "submitted_at", "form_name") \
        .where("email_key IS NOT NULL")
    sessions = keyed.groupBy("email_key", F.session_window("submitted_at", SESSION_GAP)).agg(
        F.min("submitted_at").alias("session_start"), F.max("submitted_at").alias("session_end"),
        F.count(F.lit(1)).alias("submissions"), F.sort_array(F.collect_set("form_name")).alias("forms"))
    return sessions.select("email_key", "session_start", "session_end", "submissions", "forms")


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merges activity intervals per email into sessions.

    ``intervals`` holds ``email_key``, ``session_start``, ``session_end``,
    ``submissions`` and ``forms``: stored sessions and new submissions (as
    zero-length intervals) alike. Ordered by start, an interval opens a new
    session when it starts more than 30 minutes after the latest end seen so
    far for that email; the rest fold into the open session.
    """
    w = Window.partitionBy("email_key").orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    flagged = intervals.withColumn(
        "__new", F.when(latest_end.isNull() | (F.col("session_start") > latest_end + gap), 1).otherwise(0))
    numbered = flagged.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("email_key", "__sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("submissions").cast("bigint").alias("submissions"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("forms")))).alias("forms")).drop("__sid")


def web_form_sessions(spark: SparkSession, root: str, max_files: int | None = None,
                      folder: str | None = None) -> DataFrame:
    """Sessions of each person's submissions, kept current as the stream arrives.

    Each micro-batch is first sessionized on its own, then merged with the
    stored sessions of the emails it touched (sessions are mergeable
    intervals), so a batch never re-reads past submissions; the sessions of
    all other emails carry over unchanged.
    """
    rows = _fold(spark, root, "sessions", ["email_key"], sessionize, merge_sessions, max_files, folder)
    return rows.select("email_key", "session_start", "session_end", "submissions", "forms")


# --- matching submissions to CRM leads ----------------------------------------

def lead_matches(submissions: DataFrame, leads: DataFrame) -> DataFrame:
    """Matches submissions to leads by the given lead ID, else by normalized email (smallest ID)."""
    ids = leads.select(F.col("ID").alias("__given"))
    by_email = leads.select(nonblank_email_key("EMAIL").alias("__ek"), "ID").where("__ek IS NOT NULL") \
        .groupBy("__ek").agg(F.min("ID").alias("__by_email"))
    s = submissions.select("submission_id", "lead_id", nonblank_email_key("email").alias("__sek"))
    j = s.join(ids, s["lead_id"] == ids["__given"], "left").join(by_email, F.col("__sek") == F.col("__ek"), "left")
    matched = F.coalesce("__given", "__by_email")
    method = F.when(F.col("__given").isNotNull(), "given").when(F.col("__by_email").isNotNull(), "email") \
        .otherwise("none")
    return j.select("submission_id", matched.alias("matched_lead_id"), method.alias("match_method"))


def web_lead_match_stream(spark: SparkSession, root: str, max_files: int | None = None,
                          folder: str | None = None) -> DataFrame:
    """Matches each arriving submission to a CRM lead and writes matches continuously.

    A join of each micro-batch with the staged leads. The lead keys (ID and
    email) are written once before the stream starts, so micro-batches read
    that narrow table instead of recomputing staging each time.
    """
    base = folder or run_dir(spark, "web_lead_match")
    store = TableStore(spark, f"{base}/tables")
    leads = store.write("lead_keys", current_leads(read_table(spark, root, "lead_landing")).select("ID", "EMAIL"))
    writer = _submissions(spark, root, max_files).writeStream.foreachBatch(
        unique_submissions(store, lambda b, i: append_batch(store, "matches", lead_matches(b, leads), i)))
    run_to_end(writer, f"{base}/checkpoints/matches")
    return read_batches(store, "matches", lead_matches(read_table(spark, root, "web_form_submissions"), leads).schema)


# --- SQL statements of the final states ---------------------------------------

WEB_FORM_STREAM_INGEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_form_submissions),
p AS (SELECT *, CASE WHEN payload IS NULL THEN 'missing'
                     WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN 'ok' ELSE 'invalid' END AS st
      FROM s)
SELECT submission_id, submitted_at, received_at, form_name, lower(trim(email)) AS email_key, country,
       utm_source, utm_campaign, lead_id, prospect_id,
       CASE WHEN st = 'ok' AND json_type(payload, '$.budget') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(payload, '$.budget') AS BIGINT) END AS budget,
       CASE WHEN st = 'ok' AND json_type(payload, '$.currency') = 'VARCHAR'
            THEN json_extract_string(payload, '$.currency') END AS currency,
       CASE WHEN st = 'ok' AND json_type(payload, '$.consent') = 'BOOLEAN'
            THEN CAST(json_extract(payload, '$.consent') AS BOOLEAN) END AS consent,
       st AS payload_status
FROM p"""

WEB_FORM_HOURLY_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_form_submissions)
SELECT date_trunc('hour', submitted_at) AS window_start,
       date_trunc('hour', submitted_at) + INTERVAL 1 HOUR AS window_end, form_name,
       count(*) AS submissions,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 2 HOUR) AS late_submissions
FROM s GROUP BY 1, 2, 3"""

BURST_SUBMITTERS_DAILY_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_form_submissions)
SELECT lower(trim(email)) AS email_key, CAST(submitted_at AS DATE) AS day, count(*) AS submissions,
       count(DISTINCT form_name) AS forms
FROM s WHERE lower(trim(email)) <> '' GROUP BY 1, 2 HAVING count(*) >= 3"""

WEB_CONTACT_LATEST_SQL = """
WITH s AS (SELECT DISTINCT *, lower(trim(email)) AS email_key FROM web_form_submissions),
r AS (SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY submitted_at DESC, submission_id DESC) AS rn,
             count(*) OVER (PARTITION BY email_key) AS submissions_seen
      FROM s WHERE email_key <> '')
SELECT email_key, submission_id, submitted_at, form_name, first_name, last_name, company, country, utm_source,
       submissions_seen
FROM r WHERE rn = 1"""

WEB_FORM_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(email)) AS email_key, submission_id, submitted_at, form_name
           FROM web_form_submissions WHERE lower(trim(email)) <> ''),
g AS (SELECT *, CASE WHEN lag(submitted_at) OVER w IS NULL
                       OR submitted_at - lag(submitted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
      FROM s WINDOW w AS (PARTITION BY email_key ORDER BY submitted_at)),
n AS (SELECT *, sum(new_s) OVER (PARTITION BY email_key ORDER BY submitted_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT email_key, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS submissions,
       list_sort(list(DISTINCT form_name)) AS forms
FROM n GROUP BY email_key, sid"""

WEB_LEAD_MATCH_STREAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_form_submissions),
leads AS (SELECT * FROM lead_landing WHERE ID IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ID ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST,
                                     LOAD_DATETIME DESC NULLS LAST) = 1),
by_email AS (SELECT lower(trim(EMAIL)) AS k, min(ID) AS id FROM leads WHERE lower(trim(EMAIL)) <> '' GROUP BY 1)
SELECT s.submission_id, coalesce(l.ID, e.id) AS matched_lead_id,
       CASE WHEN l.ID IS NOT NULL THEN 'given' WHEN e.id IS NOT NULL THEN 'email' ELSE 'none' END AS match_method
FROM s LEFT JOIN leads l ON l.ID = s.lead_id LEFT JOIN by_email e ON e.k = lower(trim(s.email))"""
