"""Lead status history: validity periods, transitions and daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.windows import change_periods
from strata.plans.common import inputs, job_store

STATE = ["STATUS", "OWNERID", "LEADSOURCE", "COUNTRY"]
STATE_NAMES = {"STATUS": "lead_status", "OWNERID": "owner_id", "LEADSOURCE": "lead_source", "COUNTRY": "country"}


def status_history(landing: DataFrame) -> DataFrame:
    """Slowly changing history of status, owner, source and country with validity intervals.

    Versions are ordered per lead by update time, load time and the state
    columns (ascending, NULLs first); consecutive versions with equal state
    form one period. Rows of a file that was loaded twice sort next to each
    other with equal state, so they never open a period and stay in.
    """
    order = ["SFK_RECORD_UPDATE_DT", "LOAD_DATETIME", *STATE]
    versions = landing.where(F.col("ID").isNotNull() & F.col("SFK_RECORD_UPDATE_DT").isNotNull()).select("ID", *order)
    periods = change_periods(versions, "ID", order, STATE, "SFK_RECORD_UPDATE_DT",
                             bucket=F.to_date("SFK_RECORD_UPDATE_DT"))
    return periods.select(F.col("ID").alias("lead_id"), "version_no",
                          *[F.col(c).alias(STATE_NAMES[c]) for c in STATE],
                          "valid_from", "valid_to", "is_current")


def lead_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Builds and writes the lead history table."""
    (landing,) = inputs(spark, root, "lead_landing")
    return job_store(spark, "lead_history").write("lead_history", status_history(landing))


_HISTORY_CTE = """
v AS (SELECT DISTINCT * FROM lead_landing WHERE ID IS NOT NULL AND SFK_RECORD_UPDATE_DT IS NOT NULL),
o AS (SELECT ID, STATUS, OWNERID, LEADSOURCE, COUNTRY, SFK_RECORD_UPDATE_DT,
             row_number() OVER w AS pos,
             lag(STATUS) OVER w AS p1, lag(OWNERID) OVER w AS p2, lag(LEADSOURCE) OVER w AS p3,
             lag(COUNTRY) OVER w AS p4
      FROM v WINDOW w AS (PARTITION BY ID ORDER BY SFK_RECORD_UPDATE_DT ASC NULLS FIRST,
                          LOAD_DATETIME ASC NULLS FIRST, STATUS ASC NULLS FIRST, OWNERID ASC NULLS FIRST,
                          LEADSOURCE ASC NULLS FIRST, COUNTRY ASC NULLS FIRST)),
p AS (SELECT * FROM o WHERE pos = 1 OR STATUS IS DISTINCT FROM p1 OR OWNERID IS DISTINCT FROM p2
                         OR LEADSOURCE IS DISTINCT FROM p3 OR COUNTRY IS DISTINCT FROM p4),
history AS (
  SELECT ID AS lead_id, row_number() OVER (PARTITION BY ID ORDER BY pos) AS version_no,
         STATUS AS lead_status, OWNERID AS owner_id, LEADSOURCE AS lead_source, COUNTRY AS country,
         SFK_RECORD_UPDATE_DT AS valid_from, lead(SFK_RECORD_UPDATE_DT) OVER (PARTITION BY ID ORDER BY pos) AS valid_to,
         lead(pos) OVER (PARTITION BY ID ORDER BY pos) IS NULL AS is_current
  FROM p)"""

LEAD_SCD2_HISTORY_SQL = "WITH" + _HISTORY_CTE + "\nSELECT * FROM history"


def status_transitions(history: DataFrame) -> DataFrame:
    """How often each status was followed by each other status, and by how many leads.

    Consecutive periods are paired by an equi-join on (lead, version number
    + 1), which spreads even a lead with a very long history evenly.
    """
    a = history.select("lead_id", "version_no", F.col("lead_status").alias("s0"))
    b = history.select(F.col("lead_id").alias("__lid"), (F.col("version_no") - 1).alias("__v"),
                       F.col("lead_status").alias("s1"))
    pairs = a.join(b, (a["lead_id"] == b["__lid"]) & (a["version_no"] == b["__v"]))
    moved = pairs.where(~F.col("s0").eqNullSafe(F.col("s1")))
    return moved.groupBy(F.coalesce("s0", F.lit("unknown")).alias("from_status"),
                         F.coalesce("s1", F.lit("unknown")).alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("lead_id").alias("leads"))


def lead_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return status_transitions(status_history(landing))


LEAD_STATUS_TRANSITIONS_SQL = "WITH" + _HISTORY_CTE + """,
n AS (SELECT lead_id, lead_status AS s0, lead(lead_status) OVER w AS s1, lead(version_no) OVER w AS v1
      FROM history WINDOW w AS (PARTITION BY lead_id ORDER BY version_no))
SELECT coalesce(s0, 'unknown') AS from_status, coalesce(s1, 'unknown') AS to_status,
       count(*) AS transitions, count(DISTINCT lead_id) AS leads
FROM n WHERE v1 IS NOT NULL AND s0 IS DISTINCT FROM s1 GROUP BY 1, 2"""


def daily_snapshot(history: DataFrame, first_day: str = "2021-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Leads in each status at the end of every day, from the history periods.

    A lead counts on day D in the period valid at D + 1 day 00:00. Periods of
    one lead do not overlap, so each counts at most once per day. Each period
    becomes a +1 on its first counted day and a -1 after its last, and a
    running sum per status over the calendar gives the counts: the work per
    period is constant, and only days x statuses rows are ever windowed.
    """
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)

    def ceil_day(c):
        d = F.to_date(c)
        return F.when(c == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))

    status = F.coalesce("lead_status", F.lit("unknown"))
    start = F.greatest(F.date_sub(ceil_day(F.col("valid_from")), 1), F.lit(lo))
    end = F.when(F.col("valid_to").isNull(), F.lit(hi)).otherwise(
        F.least(F.date_sub(ceil_day(F.col("valid_to")), 2), F.lit(hi)))
    spans = history.select(status.alias("lead_status"), start.alias("s"), end.alias("e")).where("s <= e")
    deltas = spans.select("lead_status", F.col("s").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select("lead_status", F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))
    per_day = deltas.groupBy("lead_status", "day").agg(F.sum("delta").alias("delta"))
    calendar = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    grid = per_day.select("lead_status").distinct().select("lead_status", calendar)
    filled = grid.join(per_day, ["lead_status", "day"], "left")
    w = Window.partitionBy("lead_status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = filled.select("day", "lead_status", F.sum(F.coalesce("delta", F.lit(0))).over(w).alias("leads"))
    return counted.where(F.col("leads") > 0).select("day", "lead_status", F.col("leads").cast("bigint"))


def daily_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return daily_snapshot(status_history(landing))


DAILY_STATUS_SNAPSHOT_SQL = "WITH" + _HISTORY_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT day, coalesce(lead_status, 'unknown') AS lead_status, count(DISTINCT lead_id) AS leads
FROM days JOIN history ON valid_from <= CAST(day + 1 AS TIMESTAMP)
  AND (valid_to IS NULL OR valid_to > CAST(day + 1 AS TIMESTAMP))
GROUP BY 1, 2"""
