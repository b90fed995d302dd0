"""What the stored tables hold on people who asked for erasure, old versions included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import nonblank_email_key
from strata.plans.common import inputs
from strata.plans.stewardship import ERASURE_REASON, PII_COLUMNS

#: Per system: its table, the columns with the record's id, the lead that it names and its email, and the personal fields.
HOLDINGS = {
    "sfdc": ("lead_landing", "ID", "ID", "EMAIL", PII_COLUMNS),
    "mkt": ("prospect_landing", "prospect_id", "crm_lead_fid", "email", ["email", "first_name", "last_name"]),
    "web": ("web_form_submissions", "submission_id", "lead_id", "email", ["email", "first_name", "last_name", "payload"]),
}


def personal_values(rows: DataFrame, record: str, lead: str, email: str, fields: list[str],
                    requests: DataFrame, emails: DataFrame) -> DataFrame:
    """``request_lead_id, record_id, field, value, stored_rows`` of the ``rows`` that belong to a request.

    A row belongs to each of ``requests`` (``request_lead_id``) whose lead it names and to those that have its
    address in ``emails`` (``request_lead_id, __email``). Which requests a row belongs to depends on these two
    values alone, so they are matched once for all rows that share them, and a row found both ways counts once.
    """
    rows = rows.select(F.col(record).cast("string").alias("record_id"), F.col(lead).alias("__lead"),
                       nonblank_email_key(email).alias("__email"), *[F.col(f).cast("string").alias(f"__f_{f}") for f in fields])
    people = rows.select("__lead", "__email").distinct()
    by_lead = people.join(requests, people["__lead"] == requests["request_lead_id"]).select("request_lead_id", "__lead", "__email")
    by_email = people.join(emails, "__email").select("request_lead_id", "__lead", "__email")
    belongs = by_lead.unionByName(by_email).distinct().withColumnsRenamed({"__lead": "__l", "__email": "__e"})
    named = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"__f_{f}").alias("value")) for f in fields])
    return (rows.join(belongs, F.col("__lead").eqNullSafe(F.col("__l")) & F.col("__email").eqNullSafe(F.col("__e")))
            .select("request_lead_id", "record_id", F.inline(named)).where("value IS NOT NULL")
            .groupBy("request_lead_id", "record_id", "field", "value").agg(F.count("*").alias("stored_rows")))


def personal_data_disclosure(spark: SparkSession, root: str) -> DataFrame:
    """Every personal value stored on the people who asked for erasure, with the record that holds it."""
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    requests = corrections.where((F.col("REASON") == ERASURE_REASON) & F.col("ID").isNotNull()).select(
        F.col("ID").alias("request_lead_id")).distinct()
    emails = landing.join(requests, landing["ID"] == requests["request_lead_id"]).select(
        "request_lead_id", nonblank_email_key("EMAIL").alias("__email")).where("__email IS NOT NULL").distinct()
    parts = []
    for system, (table, *columns) in HOLDINGS.items():
        (rows,) = inputs(spark, root, table)
        parts.append(personal_values(rows, *columns, requests, emails).withColumn("source_system_name", F.lit(system)))
    return reduce(DataFrame.unionByName, parts).select(
        "request_lead_id", "source_system_name", "record_id", "field", "value", "stored_rows")


def _held_sql(system: str) -> str:
    table, record, lead, email, fields = HOLDINGS[system]
    return "\nUNION ALL ".join(
        f"SELECT '{system}' AS source_system_name, CAST({record} AS VARCHAR) AS record_id, {lead} AS lead, "
        f"lower(trim({email})) AS email_key, '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM {table} WHERE {f} IS NOT NULL"
        for f in fields)


PERSONAL_DATA_DISCLOSURE_SQL = f"""
WITH requests AS (SELECT DISTINCT ID AS request_lead_id FROM lead_corrections WHERE REASON = '{ERASURE_REASON}' AND ID IS NOT NULL),
emails AS (SELECT DISTINCT ID AS request_lead_id, lower(trim(EMAIL)) AS email_key FROM lead_landing
           WHERE ID IN (SELECT request_lead_id FROM requests) AND trim(EMAIL) <> ''),
held AS ({" UNION ALL ".join(_held_sql(s) for s in HOLDINGS)})
SELECT request_lead_id, source_system_name, record_id, field, value, count(*) AS stored_rows
FROM held, requests r
WHERE coalesce(lead = r.request_lead_id, false)
   OR EXISTS (SELECT 1 FROM emails e WHERE e.request_lead_id = r.request_lead_id AND e.email_key = held.email_key)
GROUP BY ALL"""
