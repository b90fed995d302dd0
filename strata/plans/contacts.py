"""The conformed contact table: owned CRM leads and marketing prospects, one row per contact.

Leads count only where their owner is a CRM user, and steward corrections
override their email and country. Each source is merged on its own, then both
are united and merged into the stored table, run after run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.times import ntz
from strata.operators.audit import Run
from strata.operators.projection import derive_inputs
from strata.operators.survivorship import Tier
from strata.plans.common import DEFAULT_RUN, inputs, job_store
from strata.plans.models import run_model
from strata.plans.spec import Branch, ColumnSpec, Lookup, ModelSpec
from strata.sources.tables import named_inputs

# Values of active versions win over those of inactive ones.
ACTIVE_FIRST = [Tier(True, "active", "max", 1), Tier(False, "active", "max", 2)]

CONTACT = ModelSpec(
    "conformed_contact", "conformed", "contact_key",
    [
        ColumnSpec("contact_key", 1, "string", {"crm": "contact_key", "mkt": "contact_key"}, "group by"),
        ColumnSpec("email", 2, "string", {"crm": "EMAIL", "mkt": "email"}, ACTIVE_FIRST),
        ColumnSpec("country", 3, "string", {"crm": "COUNTRY", "mkt": "country"}, ACTIVE_FIRST),
        ColumnSpec("company", 4, "string", {"crm": "COMPANY", "mkt": "company"}, "max"),
        ColumnSpec("owner_name", 5, "string", {"crm": "owner.full_name"}, "max"),
        ColumnSpec("first_created_at", 6, "timestamp_ntz", {"crm": "CREATEDDATE", "mkt": "created_at"}, "min"),
    ],
    [
        Branch("crm", driving="landing", override="leads", existing="latest_corrections",
               lookups=[Lookup("users", "owner", "owner.user_id = leads.OWNERID", "JOIN")]),
        Branch("mkt", driving="prospect_landing", override="prospects"),
    ],
    materialized="incremental")


def _leads(tables: dict[str, DataFrame]) -> DataFrame:
    active = F.when(F.col("IS_ACTIVE") == "Y", True).when(F.col("IS_ACTIVE") == "N", False)
    return tables["landing"].where(F.col("ID").isNotNull()).select(
        F.concat(F.lit("sfdc-"), "ID").alias("contact_key"), "EMAIL", "COUNTRY", "COMPANY", "OWNERID", "CREATEDDATE",
        active.alias("active"))


def _prospects(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["prospect_landing"].select(
        F.concat(F.lit("mkt-"), F.col("prospect_id").cast("string")).alias("contact_key"), "email", "country",
        "company", "created_at", (~F.col("is_deleted")).alias("active"))


def _latest_corrections(tables: dict[str, DataFrame]) -> DataFrame:
    """Each lead's newest corrections; those made at the same time all count."""
    newest = F.rank().over(Window.partitionBy("ID").orderBy(F.col("CORRECTED_AT").desc()))
    return tables["corrections"].withColumn("__rank", newest).where("__rank = 1").select(
        F.concat(F.lit("sfdc-"), "ID").alias("contact_key"), "EMAIL", "COUNTRY")


def contact_inputs(landing: DataFrame, prospects: DataFrame, corrections: DataFrame, users: DataFrame,
                   before: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The relations that the contact model reads, from versions loaded before ``before`` (None: all)."""
    loaded = None if before is None else {"landing": F.col("LOAD_DATETIME") < ntz(before),
                                          "prospect_landing": F.col("synced_at") < ntz(before)}
    tables = named_inputs({"landing": landing, "prospect_landing": prospects, "corrections": corrections,
                           "users": users}, loaded)
    return derive_inputs(tables, {"leads": _leads, "prospects": _prospects, "latest_corrections": _latest_corrections})


FIRST_RUN = Run("run-20240701", dt.datetime(2024, 7, 1))


def conformed_contact_two_branches(spark: SparkSession, root: str) -> DataFrame:
    """Stores the contacts known by mid-2024, then merges those of the full extracts into them."""
    tables = inputs(spark, root, "lead_landing", "prospect_landing", "lead_corrections", "crm_users")
    store = job_store(spark, "conformed_contact")
    run_model(CONTACT, contact_inputs(*tables, before=FIRST_RUN.run_ts), store, FIRST_RUN)
    return run_model(CONTACT, contact_inputs(*tables), store, DEFAULT_RUN)


CONFORMED_CONTACT_TWO_BRANCHES_SQL = """
WITH fix AS (SELECT * FROM lead_corrections QUALIFY rank() OVER (PARTITION BY ID ORDER BY CORRECTED_AT DESC) = 1),
versions AS (
  SELECT 'sfdc-' || d.ID AS contact_key, coalesce(c.EMAIL, d.EMAIL) AS email, coalesce(c.COUNTRY, d.COUNTRY) AS country,
         d.COMPANY AS company, u.full_name AS owner_name, d.CREATEDDATE AS created_at,
         CASE d.IS_ACTIVE WHEN 'Y' THEN true WHEN 'N' THEN false END AS active, d.LOAD_DATETIME AS loaded_at
  FROM lead_landing d JOIN crm_users u ON u.user_id = d.OWNERID LEFT JOIN fix c ON c.ID = d.ID
  WHERE d.ID IS NOT NULL
  UNION ALL
  SELECT 'mkt-' || prospect_id, email, country, company, NULL, created_at, NOT is_deleted, synced_at
  FROM prospect_landing),
merged AS (
  SELECT contact_key,
         coalesce(max(email) FILTER (WHERE active), max(email) FILTER (WHERE NOT active)) AS email,
         coalesce(max(country) FILTER (WHERE active), max(country) FILTER (WHERE NOT active)) AS country,
         max(company) AS company, max(owner_name) AS owner_name, min(created_at) AS first_created_at,
         coalesce(min(loaded_at) < TIMESTAMP '2024-07-01', false) AS known
  FROM versions GROUP BY contact_key)
SELECT * EXCLUDE (known),
       CASE WHEN known THEN 'run-20240701' ELSE 'run-20250101' END AS conformed_created_batch_id,
       CASE WHEN known THEN TIMESTAMP '2024-07-01' ELSE TIMESTAMP '2025-01-01' END AS conformed_created_date_time,
       'run-20250101' AS conformed_updated_batch_id, TIMESTAMP '2025-01-01' AS conformed_updated_date_time,
       CASE WHEN known THEN 2 ELSE 1 END AS conformed_record_version
FROM merged"""
