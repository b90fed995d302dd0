"""The conformed lead table: incremental loads, full refresh, replay and change feed.

Staging rows are mapped onto the 38-column conformed contract. An
incremental run reads the stored table once, keeps staging rows newer than
its high-water mark, stamps audit columns and merges them on
``sales_lead_row_id``. The result is written as a new table version, so the
previous table stays readable until the new one is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.keys import surrogate_key
from strata.functions.numbers import round_plain_decimal
from strata.functions.times import ntz
from strata.operators.audit import Run, audit_columns, upsert
from strata.operators.projection import apply_contract, stamp_lineage
from strata.operators.windows import latest_per_key
from strata.plans import oracle
from strata.plans.common import DEFAULT_RUN, inputs, job_store
from strata.plans.models import incremental_model
from strata.session import run_dir
from strata.plans.staging import stage_leads, version_order
from strata.sources.sinks import publish_view, register_table
from strata.sources.store import TableStore
from strata.sources.tables import table_path

KEY = "sales_lead_row_id"
ZONE = "conformed"
CONTRACT = schemas.CONFORMED_LEAD_CONTRACT
CONTRACT_NAMES = [n for n, _ in CONTRACT]
WATERMARK = "landing_updated_date_time"


def lead_contract_rows(staged: DataFrame, extra: dict[str, str | Column] | None = None) -> DataFrame:
    """Maps staging rows onto the conformed contract columns (unmapped ones NULL).

    ``extra`` adds new columns after the contract, for loads that widen the table.
    """
    mapped = {
        "lead_id": F.col("ID"),
        "lead_status": F.col("STATUS"),
        "lead_source": F.col("LEADSOURCE"),
        "owner_source_id": F.col("OWNERID"),
        "source_system_created_date": F.col("CREATEDDATE"),
        "converted_date": F.col("CONVERTEDDATE"),
        "lead_last_modified_date": F.col("LASTMODIFIEDDATE"),
        "isdeleted": F.col("ISDELETED"),
        "isconverted": F.col("ISCONVERTED"),
        "country": F.col("COUNTRY"),
        "landing_updated_date_time": F.col("landing_updated_date_time"),
        "annual_revenue": round_plain_decimal("ANNUALREVENUE"),
        "sales_lead_row_id": surrogate_key(F.lit("sfdc"), "ID"),
    }
    cols = []
    for name, dtype in CONTRACT:
        value = mapped.get(name, F.lit(None))
        cols.append(value.cast(dtype or "string").alias(name))
    for name, e in (extra or {}).items():
        cols.append((F.col(e) if isinstance(e, str) else e).alias(name))
    return staged.select(*cols)


def incremental_load(staged: DataFrame, target: DataFrame | None, run: Run = DEFAULT_RUN,
                     extra: dict[str, str | Column] | None = None, with_tag: bool = False,
                     mark=None, keys_unique: bool = False) -> DataFrame:
    """The incremental model over staging rows under the conformed contract.

    ``with_tag`` returns this run's rows alone, tagged ``I`` for a new key and ``U``
    for a known one. With no target every staging row enters, NULL marks included.
    ``keys_unique`` skips the duplicate-key check for one staging row per ID.
    """
    return incremental_model(lead_contract_rows(staged, extra), target, CONTRACT, KEY, WATERMARK, run, ZONE,
                             extra=list(extra or {}), mark=mark, check_unique=not keys_unique, batch_only=with_tag)


def staged_after_mark(landing: DataFrame, target: DataFrame | None) -> tuple[DataFrame, object]:
    """Staging rows newer than the target's mark, reading only versions newer than the mark.

    A lead's latest version (newest update time, NULLs last) is newer than
    the mark exactly when some version of it is, and then it is the latest of
    those newer versions too. So the mark can filter the extract before the
    latest version is chosen: the scan skips row groups whose update times are
    all older, and only the new versions are shuffled. Returns the staged rows
    and the mark (None when every row must enter).
    """
    mark = None if target is None else target.agg(F.max(WATERMARK)).first()[0]
    if mark is not None:
        landing = landing.where(F.col("SFK_RECORD_UPDATE_DT") > ntz(mark))
    return stage_leads(landing), mark


def lead_conformed_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads new staging versions into the stored conformed lead table and writes the new table."""
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    staged, mark = staged_after_mark(landing, target)
    out = incremental_load(staged, target, mark=mark)
    return job_store(spark, "sales_lead").write("sales_lead", out)


def publish_curated(spark: SparkSession, location: str) -> DataFrame:
    """Publishes view ``sales_lead_v``, the 34 consumer columns of the conformed lead table stored at ``location``."""
    register_table(spark, "sales_lead", location)
    return publish_view(spark, "sales_lead_v", "sales_lead", schemas.CURATED_LEAD_COLUMNS)


def lead_curated_view(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the curated lead view over the stored conformed lead table."""
    return publish_curated(spark, table_path(root, "lead_target_snapshot"))


def lead_full_refresh_chain(spark: SparkSession, root: str) -> DataFrame:
    """First run from raw extract to consumer view: staging, conformed table, curated view."""
    (landing,) = inputs(spark, root, "lead_landing")
    store = job_store(spark, "sales_lead_full_refresh")
    staged = store.write("lead_staging", stage_leads(landing, settle_ties=True))
    store.write("sales_lead", incremental_load(staged, None))
    return publish_curated(spark, store.location("sales_lead"))


def _run_once(store: TableStore, landing: DataFrame, run: Run, extra=None) -> DataFrame:
    target = store.read("sales_lead")
    staged, mark = staged_after_mark(landing, target)
    return store.write("sales_lead", incremental_load(staged, target, run, extra=extra, mark=mark))


def lead_incremental_restart(spark: SparkSession, root: str) -> DataFrame:
    """Runs the incremental load, then reruns it on the same inputs against the table it wrote.

    The rerun's mark is the new table's own, so no staging row passes and the
    stored table ends exactly as after one clean run: no key twice, no version
    raised twice. A run stopped before its write commits leaves no visible
    version behind, so restarting it gives the same result.
    """
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    store = job_store(spark, "sales_lead_restart")
    store.write("sales_lead", target)
    _run_once(store, landing, DEFAULT_RUN)
    return _run_once(store, landing, DEFAULT_RUN)


REPAIR_RUN = Run("run-20250102", dt.datetime(2025, 1, 2))


def repair_late_versions(staged: DataFrame, target: DataFrame, run: Run = REPAIR_RUN) -> DataFrame:
    """The target with every lead whose latest version the high-water mark skipped.

    A staging row enters if its key isn't in the target, or if it is newer than
    its target row. Other target rows stay as they are, so a second repair
    changes nothing.
    """
    known = target.select(F.col(KEY).alias("__key"), F.col(WATERMARK).alias("__stored"))
    rows = apply_contract(lead_contract_rows(staged), CONTRACT)
    newer = F.col(WATERMARK).isNotNull() & (F.col("__stored").isNull() | (F.col("__stored") < F.col(WATERMARK)))
    late = rows.join(known, rows[KEY] == known["__key"], "left").where(F.col("__key").isNull() | newer)
    audited = audit_columns(late.select(*CONTRACT_NAMES), target, KEY, ZONE, run, tag=None)
    return upsert(target, audited, [KEY], check_unique=False)


def lead_late_version_repair(spark: SparkSession, root: str) -> DataFrame:
    """Runs the incremental load, then repairs the stored table from the whole extract."""
    (landing,) = inputs(spark, root, "lead_landing")
    loaded = lead_conformed_incremental_load(spark, root)
    return job_store(spark, "sales_lead_repair").write("sales_lead", repair_late_versions(stage_leads(landing), loaded))


def lead_schema_evolution_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load whose batch brings industry and employee count; the table widens."""
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    extra = {"industry": F.col("INDUSTRY"), "number_of_employees": F.col("NUMBEROFEMPLOYEES")}
    staged, mark = staged_after_mark(landing, target)
    out = incremental_load(staged, target, extra=extra, mark=mark)
    return job_store(spark, "sales_lead_widened").write("sales_lead", out)


def replay_marks(landing: DataFrame, target: DataFrame, days_from: dt.date) -> list[tuple[dt.date, object]]:
    """Each replayed load day with the high-water mark in force before it, from one small aggregate.

    Rows that pass a mark raise it to their own update time and the others
    leave it, so the mark before day D is the greatest of the starting mark
    and every update time loaded on earlier replayed days.
    """
    day_col = F.to_date("LOAD_DATETIME")
    per_day = (landing.where(day_col >= F.lit(days_from)).groupBy(day_col.alias("d"))
               .agg(F.max("SFK_RECORD_UPDATE_DT").alias("m")).orderBy("d").collect())
    mark = target.agg(F.max(WATERMARK)).first()[0]
    out = []
    for row in per_day:
        out.append((row["d"], mark))
        if row["m"] is not None and (mark is None or row["m"] > mark):
            mark = row["m"]
    return out


def replay_days(store: TableStore, by_day: str, marks: list[tuple[dt.date, object]]) -> DataFrame:
    """Applies one incremental step per day in order, writing the target after each.

    Version 1 of the stored target is the starting table and version k + 1
    the table after the k-th day, so a stopped replay resumes after the last
    day it wrote. ``by_day`` holds the replayed extract rows partitioned by
    load date, so each day reads only its own partition.
    """
    spark = store.spark
    done = max(store._committed("sales_lead")) if store.exists("sales_lead") else 0
    current = store.read("sales_lead")
    for number, (day, mark) in enumerate(marks, start=2):
        if number <= done:
            continue
        rows = spark.read.schema(schemas.LANDING_SCHEMA).parquet(f"{by_day}/__load_date={day.isoformat()}")
        run = Run(f"run-{day:%Y%m%d}", dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        step = incremental_load(stage_leads(rows), current, run, mark=mark, keys_unique=True)
        current = store.write("sales_lead", step, version=number)
    return current


def _run_of(day: Column):
    return (F.concat(F.lit("run-"), F.date_format(day, "yyyyMMdd")),
            F.date_add(day, 1).cast("timestamp_ntz"))


def replay_changes(landing: DataFrame, target: DataFrame, first_day: dt.date) -> DataFrame:
    """Every daily step's upserted rows of a load-day replay, computed in one pass.

    Equivalent to running the incremental load once per load day from
    ``first_day`` on: the mark in force before day D is the greatest of the
    target's mark and every update time loaded on earlier replayed days (rows
    that pass raise the mark to their own time, the others leave it). So each
    day's batch (that day's staging rows newer than its mark) is known without
    running the earlier days, and a key's audit columns follow from the days
    it passed: created from the target, else its first passing day; version
    the target's plus its k-th passing day. One row per (day, key) that
    passed, with ``__day``.
    """
    day_col = F.to_date("LOAD_DATETIME")
    rows = landing.where(day_col >= F.lit(first_day)).withColumn("__day", day_col)
    staged = latest_per_key(stamp_lineage(rows, "sfdc", "salesforce_lead", "ID", "SFK_RECORD_UPDATE_DT"),
                            ["__day", "ID"], version_order("SFK_RECORD_UPDATE_DT", "LOAD_DATETIME"), rank_col=None)
    start_mark = target.agg(F.max(WATERMARK)).first()[0]
    per_day = rows.groupBy("__day").agg(F.max("SFK_RECORD_UPDATE_DT").alias("__dmax"))
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select(
        "__day", F.greatest(ntz(start_mark), F.max("__dmax").over(earlier)).alias("__mark"))
    passed = staged.join(marks, "__day").where(
        F.col("__mark").isNull() | (F.col("SFK_RECORD_UPDATE_DT") > F.col("__mark")))
    mapped = apply_contract(lead_contract_rows(passed, extra={"__day": F.col("__day")}),
                            CONTRACT + [("__day", None)])
    prev = target.select(F.col(KEY).alias("__pk"), F.col(f"{ZONE}_created_batch_id").alias("__cb"),
                         F.col(f"{ZONE}_created_date_time").alias("__ct"),
                         F.col(f"{ZONE}_record_version").cast("bigint").alias("__pv"))
    per_key = Window.partitionBy(KEY).orderBy("__day")
    first = F.min("__day").over(Window.partitionBy(KEY))
    first_batch, first_time = _run_of(first)
    batch, time = _run_of(F.col("__day"))
    joined = mapped.join(prev, mapped[KEY] == prev["__pk"], "left")
    return joined.select(
        *CONTRACT_NAMES,
        F.coalesce("__cb", first_batch).alias(f"{ZONE}_created_batch_id"),
        F.coalesce("__ct", first_time).alias(f"{ZONE}_created_date_time"),
        batch.alias(f"{ZONE}_updated_batch_id"),
        time.alias(f"{ZONE}_updated_date_time"),
        (F.coalesce("__pv", F.lit(0).cast("bigint")) + F.row_number().over(per_key)).cast("bigint")
        .alias(f"{ZONE}_record_version"),
        F.when(F.col("__pk").isNotNull() | (F.row_number().over(per_key) > 1), "U").otherwise("I")
        .alias("change_type"),
        "__day")


def target_after_replay(target: DataFrame, changes: DataFrame) -> DataFrame:
    """The target after all replayed days: each key's last change replaces it, others stay."""
    last = latest_per_key(changes, [KEY], [F.col("__day").desc()], rank_col=None)
    return upsert(target, last.drop("__day", "change_type"), [KEY], check_unique=False)


def incremental_replay_by_load_day(spark: SparkSession, root: str, first_day: str = "2024-07-01",
                                   folder: str | None = None) -> DataFrame:
    """Replays the incremental load once per load day in date order, as a daily scheduler would.

    All days are computed in one pass (see :func:`replay_changes`): the rows
    each day's step upserts, with that day's batch id and audit values, are
    written as a change log keyed by day, so the target as of any day
    is the starting target overlaid with the log up to that day. A replay
    that was stopped resumes from the written log if it is called again with
    the same ``folder``, which holds its tables. The final target is then
    written as a new table version. Per-day writes of the whole target are
    avoided: the work is one shuffle per key, not one full rewrite per day.
    """
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    store = TableStore(spark, folder or run_dir(spark, "sales_lead_replay"))
    changes = store.read("sales_lead_changes")
    if changes is None:
        changes = store.write("sales_lead_changes",
                              replay_changes(landing, target, dt.date.fromisoformat(first_day)))
    return store.write("sales_lead", target_after_replay(target, changes))


def replay_loop(spark: SparkSession, root: str, first_day: str = "2024-07-01") -> DataFrame:
    """The same replay as a sequential loop of daily incremental loads, writing the target each day."""
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    start = dt.date.fromisoformat(first_day)
    base = run_dir(spark, "sales_lead_replay_loop")
    store = TableStore(spark, f"{base}/tables")
    by_day = f"{base}/extract_by_day"
    day_col = F.to_date("LOAD_DATETIME")
    (landing.where(day_col >= F.lit(start)).withColumn("__load_date", day_col)
     .repartition("__load_date").write.partitionBy("__load_date").parquet(by_day))
    store.write("sales_lead", target, version=1)
    return replay_days(store, by_day, replay_marks(landing, target, start))


def change_feed(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Inserts, updates with changed columns, deletes and unchanged keys between staging and the target."""
    compared = ["lead_status", "lead_source", "owner_source_id", "country", "isdeleted", "isconverted",
                "annual_revenue", "converted_date", "lead_last_modified_date"]
    batch = lead_contract_rows(staged.where(F.col("ID").isNotNull())).select(
        KEY, "lead_id", *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("__in_b"))
    old = target.select(F.col(KEY).alias("__tk"), F.col("lead_id").alias("__t_lead_id"),
                        *[F.col(c).alias(f"t_{c}") for c in compared], F.lit(True).alias("__in_t"))
    joined = batch.join(old, batch[KEY] == old["__tk"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in compared]),
                     lambda x: x.isNotNull())
    in_b, in_t = F.col("__in_b").isNotNull(), F.col("__in_t").isNotNull()
    change = (F.when(in_b & ~in_t, "insert").when(~in_b & in_t, "delete")
              .when(F.size(diffs) > 0, "update").otherwise("unchanged"))
    return joined.select(
        F.coalesce(F.col(KEY), F.col("__tk")).alias(KEY),
        F.when(in_b, F.col("lead_id")).otherwise(F.col("__t_lead_id")).alias("lead_id"),
        change.alias("change"),
        F.when(change == "update", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def lead_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Writes the change feed between the latest extract state and the stored conformed table."""
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    return job_store(spark, "sales_lead_changes").write("sales_lead_changes", change_feed(stage_leads(landing), target))


# --- SQL statements of the results ------------------------------------------

_BATCH_COLUMNS = ",\n".join(
    {
        "lead_id": "ID", "lead_status": "STATUS", "lead_source": "LEADSOURCE", "owner_source_id": "OWNERID",
        "source_system_created_date": "CREATEDDATE", "converted_date": "CONVERTEDDATE",
        "lead_last_modified_date": "LASTMODIFIEDDATE", "isdeleted": "ISDELETED", "isconverted": "ISCONVERTED",
        "country": "COUNTRY", "landing_updated_date_time": "landing_updated_date_time",
        "annual_revenue": ("CASE WHEN regexp_matches(trim(ANNUALREVENUE), '^-?[0-9]+(\\.[0-9]+)?$') "
                           "THEN round(CAST(trim(ANNUALREVENUE) AS DECIMAL(38,10)), 0) END"),
        "sales_lead_row_id": "md5('sfdc-' || coalesce(ID, '<null>'))",
    }.get(name, "NULL") + f"::{(dtype or 'VARCHAR').replace('string', 'VARCHAR').replace('timestamp_ntz', 'TIMESTAMP')} AS {name}"
    for name, dtype in CONTRACT)

LEAD_BATCH_CTE = "WITH" + oracle.LEAD_STAGING_CTE + f""",
mapped AS (SELECT {_BATCH_COLUMNS} FROM lead_staging)"""

LEAD_CONFORMED_INCREMENTAL_LOAD_SQL = LEAD_BATCH_CTE + """,
batch AS (SELECT * FROM mapped WHERE landing_updated_date_time >
            (SELECT max(landing_updated_date_time) FROM lead_target_snapshot))
SELECT t.* FROM lead_target_snapshot t WHERE t.sales_lead_row_id NOT IN (SELECT sales_lead_row_id FROM batch)
UNION ALL
SELECT b.*, coalesce(t.conformed_created_batch_id, 'run-20250101'),
       coalesce(t.conformed_created_date_time, TIMESTAMP '2025-01-01 00:00:00'),
       'run-20250101', TIMESTAMP '2025-01-01 00:00:00', coalesce(t.conformed_record_version, 0) + 1
FROM batch b LEFT JOIN lead_target_snapshot t ON t.sales_lead_row_id = b.sales_lead_row_id"""

LEAD_INCREMENTAL_RESTART_SQL = LEAD_CONFORMED_INCREMENTAL_LOAD_SQL

LEAD_LATE_VERSION_REPAIR_SQL = LEAD_BATCH_CTE + f""",
loaded AS ({LEAD_CONFORMED_INCREMENTAL_LOAD_SQL}),
late AS (SELECT m.* FROM mapped m LEFT JOIN loaded t ON t.sales_lead_row_id = m.sales_lead_row_id
         WHERE t.sales_lead_row_id IS NULL OR m.landing_updated_date_time > t.landing_updated_date_time
            OR (m.landing_updated_date_time IS NOT NULL AND t.landing_updated_date_time IS NULL))
SELECT t.* FROM loaded t WHERE t.sales_lead_row_id NOT IN (SELECT sales_lead_row_id FROM late)
UNION ALL
SELECT b.*, coalesce(t.conformed_created_batch_id, 'run-20250102'),
       coalesce(t.conformed_created_date_time, TIMESTAMP '2025-01-02 00:00:00'),
       'run-20250102', TIMESTAMP '2025-01-02 00:00:00', coalesce(t.conformed_record_version, 0) + 1
FROM late b LEFT JOIN loaded t ON t.sales_lead_row_id = b.sales_lead_row_id"""

LEAD_SCHEMA_EVOLUTION_LOAD_SQL = LEAD_BATCH_CTE.replace(
    "FROM lead_staging)", ", INDUSTRY AS industry, NUMBEROFEMPLOYEES AS number_of_employees FROM lead_staging)") + """,
batch AS (SELECT * FROM mapped WHERE landing_updated_date_time >
            (SELECT max(landing_updated_date_time) FROM lead_target_snapshot))
SELECT t.*, NULL::VARCHAR AS industry, NULL::DECIMAL(38,0) AS number_of_employees
FROM lead_target_snapshot t WHERE t.sales_lead_row_id NOT IN (SELECT sales_lead_row_id FROM batch)
UNION ALL
SELECT b.* EXCLUDE (industry, number_of_employees), coalesce(t.conformed_created_batch_id, 'run-20250101'),
       coalesce(t.conformed_created_date_time, TIMESTAMP '2025-01-01 00:00:00'),
       'run-20250101', TIMESTAMP '2025-01-01 00:00:00', coalesce(t.conformed_record_version, 0) + 1,
       b.industry, b.number_of_employees
FROM batch b LEFT JOIN lead_target_snapshot t ON t.sales_lead_row_id = b.sales_lead_row_id"""

_CURATED_SELECT = ", ".join(f"{src} AS {out}" for out, src in schemas.CURATED_LEAD_COLUMNS)

LEAD_CURATED_VIEW_SQL = f"SELECT {_CURATED_SELECT} FROM lead_target_snapshot"

LEAD_FULL_REFRESH_CHAIN_SQL = LEAD_BATCH_CTE + f"\nSELECT {_CURATED_SELECT} FROM mapped"

LEAD_CHANGE_CAPTURE_SQL = LEAD_BATCH_CTE + """,
b AS (SELECT * FROM mapped WHERE lead_id IS NOT NULL),
j AS (SELECT coalesce(b.sales_lead_row_id, t.sales_lead_row_id) AS sales_lead_row_id,
             CASE WHEN b.sales_lead_row_id IS NOT NULL THEN b.lead_id ELSE t.lead_id END AS lead_id,
             b.sales_lead_row_id IS NOT NULL AS in_b, t.sales_lead_row_id IS NOT NULL AS in_t,
             list_filter([
               CASE WHEN b.lead_status IS DISTINCT FROM t.lead_status THEN 'lead_status' END,
               CASE WHEN b.lead_source IS DISTINCT FROM t.lead_source THEN 'lead_source' END,
               CASE WHEN b.owner_source_id IS DISTINCT FROM t.owner_source_id THEN 'owner_source_id' END,
               CASE WHEN b.country IS DISTINCT FROM t.country THEN 'country' END,
               CASE WHEN b.isdeleted IS DISTINCT FROM t.isdeleted THEN 'isdeleted' END,
               CASE WHEN b.isconverted IS DISTINCT FROM t.isconverted THEN 'isconverted' END,
               CASE WHEN b.annual_revenue IS DISTINCT FROM t.annual_revenue THEN 'annual_revenue' END,
               CASE WHEN b.converted_date IS DISTINCT FROM t.converted_date THEN 'converted_date' END,
               CASE WHEN b.lead_last_modified_date IS DISTINCT FROM t.lead_last_modified_date
                    THEN 'lead_last_modified_date' END], lambda x: x IS NOT NULL) AS diffs
      FROM b FULL OUTER JOIN lead_target_snapshot t ON t.sales_lead_row_id = b.sales_lead_row_id)
SELECT sales_lead_row_id, lead_id,
       CASE WHEN in_b AND NOT in_t THEN 'insert' WHEN in_t AND NOT in_b THEN 'delete'
            WHEN len(diffs) > 0 THEN 'update' ELSE 'unchanged' END AS change,
       CASE WHEN in_b AND in_t THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j"""

# The replay in closed form: the mark in force before day D is the greatest of
# the starting mark and every update time loaded on earlier replayed days, since
# rows that pass raise the mark to their own time and the others leave it.
INCREMENTAL_REPLAY_BY_LOAD_DAY_SQL = f"""
WITH days AS (
  SELECT *, CAST(LOAD_DATETIME AS DATE) AS d FROM lead_landing
  WHERE CAST(LOAD_DATETIME AS DATE) >= DATE '2024-07-01'),
staged AS (
  SELECT *, SFK_RECORD_UPDATE_DT AS landing_updated_date_time FROM days
  QUALIFY row_number() OVER (PARTITION BY d, ID
                             ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST, LOAD_DATETIME DESC NULLS LAST) = 1),
day_max AS (SELECT d, max(SFK_RECORD_UPDATE_DT) AS m FROM days GROUP BY d),
marks AS (
  SELECT d, greatest((SELECT max(landing_updated_date_time) FROM lead_target_snapshot),
                     coalesce(max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                              (SELECT max(landing_updated_date_time) FROM lead_target_snapshot))) AS mark
  FROM day_max),
passed AS (
  SELECT s.d, {_BATCH_COLUMNS.replace(chr(10), ' ')}
  FROM staged s JOIN marks k ON k.d = s.d WHERE s.SFK_RECORD_UPDATE_DT > k.mark),
per_key AS (
  SELECT *, count(*) OVER (PARTITION BY sales_lead_row_id) AS n_days,
         min(d) OVER (PARTITION BY sales_lead_row_id) AS first_d
  FROM passed QUALIFY row_number() OVER (PARTITION BY sales_lead_row_id ORDER BY d DESC) = 1)
SELECT t.* FROM lead_target_snapshot t WHERE t.sales_lead_row_id NOT IN (SELECT sales_lead_row_id FROM per_key)
UNION ALL
SELECT p.* EXCLUDE (d, n_days, first_d),
       coalesce(t.conformed_created_batch_id, 'run-' || strftime(p.first_d, '%Y%m%d')),
       coalesce(t.conformed_created_date_time, CAST(p.first_d + 1 AS TIMESTAMP)),
       'run-' || strftime(p.d, '%Y%m%d'), CAST(p.d + 1 AS TIMESTAMP),
       coalesce(t.conformed_record_version, 0) + p.n_days
FROM per_key p LEFT JOIN lead_target_snapshot t ON t.sales_lead_row_id = p.sales_lead_row_id"""
