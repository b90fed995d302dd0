"""Data-steward corrections: survivorship with an overlay, field overrides, as-of matching, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import asof_join
from strata.operators.setops import exact_dedup
from strata.operators.survivorship import Tier, merge_with_overlay
from strata.plans import oracle
from strata.plans.common import inputs, job_store
from strata.plans.staging import LANDING_COLUMNS, current_leads

# Status tiers of the overlay survivorship: converted leads first, then sales-accepted ones.
STATUS_TIERS = ("Closed - Converted", "Sales Accepted")


def overlay_precedence(leads: DataFrame, corrections: DataFrame) -> DataFrame:
    """Email and owner per lead by status tiers, where corrections override tested and chosen values."""
    email_tiers = [Tier(s, "STATUS", "max", i) for i, s in enumerate(STATUS_TIERS)]
    owner_tiers = [Tier(s, "STATUS", "min", i) for i, s in enumerate(STATUS_TIERS)]
    d = leads.select("ID", "EMAIL", "OWNERID", "STATUS", "COUNTRY")
    merged = merge_with_overlay(
        d, corrections, "ID", ["ID"],
        {"email": ("EMAIL", email_tiers), "owner_id": ("OWNERID", owner_tiers)},
        extra_aggs=[F.max("__d.COUNTRY").alias("country"), F.count("__ov_key").alias("corrections_seen")])
    return merged.select(F.col("ID").alias("lead_id"), "email", "owner_id", "country", "corrections_seen")


def lead_overlay_precedence(spark: SparkSession, root: str) -> DataFrame:
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    return overlay_precedence(current_leads(landing), corrections)


LEAD_OVERLAY_PRECEDENCE_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """,
p AS (SELECT d.ID, d.COUNTRY, e.ID AS eid, coalesce(e.STATUS, d.STATUS) AS s,
             coalesce(e.EMAIL, d.EMAIL) AS em, coalesce(e.OWNERID, d.OWNERID) AS ow
      FROM lead_staging d LEFT JOIN lead_corrections e ON e.ID = d.ID WHERE d.ID IS NOT NULL)
SELECT ID AS lead_id,
       coalesce(max(em) FILTER (WHERE s = 'Closed - Converted'), max(em) FILTER (WHERE s = 'Sales Accepted')) AS email,
       coalesce(min(ow) FILTER (WHERE s = 'Closed - Converted'), min(ow) FILTER (WHERE s = 'Sales Accepted')) AS owner_id,
       max(COUNTRY) AS country, count(eid) AS corrections_seen
FROM p GROUP BY ID"""

# (output column, staging column) pairs that corrections may set.
OVERRIDE_FIELDS = [
    ("lead_status", "STATUS"),
    ("lead_source", "LEADSOURCE"),
    ("country", "COUNTRY"),
    ("annual_revenue_text", "ANNUALREVENUE"),
    ("email", "EMAIL"),
    ("owner_id", "OWNERID"),
]


def steward_overrides(leads: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per field, the latest correction that sets it wins over the staged value.

    Corrections are reduced to one row per ID first: for each field the
    greatest ``(CORRECTED_AT, value)`` among corrections where it is set (a
    partial aggregation), then joined to the staged leads.
    """
    latest = corrections.groupBy(F.col("ID").alias("__cid")).agg(*[
        F.max(F.when(F.col(src).isNotNull(), F.struct(F.col("CORRECTED_AT"), F.col(src).alias("v")))).alias(f"__c_{out}")
        for out, src in OVERRIDE_FIELDS])
    joined = leads.join(latest, leads["ID"] == latest["__cid"], "left")
    fixed = [F.when(F.col(f"__c_{out}").isNotNull(), F.col(f"__c_{out}.v")).otherwise(F.col(src)).alias(out)
             for out, src in OVERRIDE_FIELDS]
    count = sum((F.col(f"__c_{out}").isNotNull().cast("int") for out, _ in OVERRIDE_FIELDS), F.lit(0))
    return joined.select(F.col("ID").alias("lead_id"), *fixed, count.cast("int").alias("corrected_fields"))


def lead_steward_overrides(spark: SparkSession, root: str) -> DataFrame:
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    return steward_overrides(current_leads(landing), corrections)


LEAD_STEWARD_OVERRIDES_SQL = "WITH" + oracle.LEAD_STAGING_CTE + ",\n" + ",\n".join(
    f"""c_{out} AS (SELECT ID, arg_max({src}, (CORRECTED_AT, {src})) AS v FROM lead_corrections
        WHERE {src} IS NOT NULL GROUP BY ID)""" for out, src in OVERRIDE_FIELDS) + """
SELECT l.ID AS lead_id, """ + ", ".join(
    f"CASE WHEN c_{out}.ID IS NOT NULL THEN c_{out}.v ELSE l.{src} END AS {out}" for out, src in OVERRIDE_FIELDS) + """,
       CAST(""" + " + ".join(f"(c_{out}.ID IS NOT NULL)::INT" for out, _ in OVERRIDE_FIELDS) + """ AS INTEGER) AS corrected_fields
FROM lead_staging l """ + " ".join(f"LEFT JOIN c_{out} ON c_{out}.ID = l.ID" for out, _ in OVERRIDE_FIELDS) + """
WHERE l.ID IS NOT NULL"""


def corrections_in_force(landing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each distinct loaded version with the correction in force at its update time."""
    versions = exact_dedup(landing.where(F.col("ID").isNotNull() & F.col("SFK_RECORD_UPDATE_DT").isNotNull())
                           .select(*LANDING_COLUMNS))
    narrow = versions.select("ID", "LOAD_DATETIME", "SFK_RECORD_UPDATE_DT", "INPUT_FILE_NAME")
    return asof_join(narrow, corrections, "ID", "SFK_RECORD_UPDATE_DT", "CORRECTED_AT",
                     {"correction_at": "CORRECTED_AT", "corrected_by": "CORRECTED_BY", "reason": "REASON"})


def correction_asof_versions(spark: SparkSession, root: str) -> DataFrame:
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    return corrections_in_force(landing, corrections)


CORRECTION_ASOF_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM lead_landing WHERE ID IS NOT NULL AND SFK_RECORD_UPDATE_DT IS NOT NULL)
SELECT v.ID, v.LOAD_DATETIME, v.SFK_RECORD_UPDATE_DT, v.INPUT_FILE_NAME,
       c.CORRECTED_AT AS correction_at, c.CORRECTED_BY AS corrected_by, c.REASON AS reason
FROM v ASOF LEFT JOIN lead_corrections c ON c.ID = v.ID AND c.CORRECTED_AT <= v.SFK_RECORD_UPDATE_DT"""

# Columns holding personal data, cleared on erasure.
PII_COLUMNS = ["FIRSTNAME", "LASTNAME", "EMAIL", "PHONE", "CITY", "DESCRIPTION", "LATITUDE", "LONGITUDE"]
ERASURE_REASON = "customer request"


def erase_pii(landing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Clears personal columns of every version of leads whose owners asked for erasure.

    Rows are kept (counts and history stay intact); applying it again changes nothing.
    """
    erase = corrections.where(F.col("REASON") == ERASURE_REASON).select(F.col("ID").alias("__erase_id")).distinct()
    joined = landing.join(erase, landing["ID"] == erase["__erase_id"], "left")
    hit = F.col("__erase_id").isNotNull()
    return joined.select(*[
        F.when(hit, F.lit(None)).otherwise(F.col(c)).cast(landing.schema[c].dataType).alias(c)
        if c in PII_COLUMNS else F.col(c) for c in landing.columns])


def lead_pii_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Stores the landing table with its erased rows; no copy with the personal data is written."""
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    return job_store(spark, "landing_erasure").write("lead_landing", erase_pii(landing, corrections))


LEAD_PII_ERASURE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN ID IN (SELECT ID FROM lead_corrections WHERE REASON = '{ERASURE_REASON}') THEN NULL ELSE {c} END AS {c}"
    if c in PII_COLUMNS else c for c in LANDING_COLUMNS) + " FROM lead_landing"
