"""Open leads whose company is a customer account already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import oracle
from strata.plans.common import inputs
from strata.plans.staging import current_leads
from strata.schemas import CLOSED_STATUSES


def account_matches(leads: DataFrame) -> DataFrame:
    """The accounts of each open lead's company, found by DUNS number or else by company name.

    An account is known by the numbers and names of all leads converted to it. They are reduced
    to one row per number and per name before the join, so a name that many accounts share
    adds no rows.
    """
    filled = lambda key: F.when(key != "", key)
    leads = leads.select("ID", "OWNERID", "STATUS", "ISDELETED", "CONVERTEDACCOUNTID",
                         filled(F.trim("DUNS_NUMBER__C")).alias("duns"), filled(F.lower(F.trim("COMPANY"))).alias("company"))
    out = leads.where(F.col("CONVERTEDACCOUNTID").isNull() & ~F.coalesce("ISDELETED", F.lit(False))
                      & F.coalesce(~F.col("STATUS").isin(*CLOSED_STATUSES), F.lit(True)))
    for key in ("duns", "company"):
        accounts = leads.where(F.col("CONVERTEDACCOUNTID").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
            F.struct(F.lit(key).alias("matched_on"), F.count_distinct("CONVERTEDACCOUNTID").alias("n"),
                     F.min("CONVERTEDACCOUNTID").alias("account_id")).alias(f"by_{key}"))
        out = out.join(accounts, key, "left")
    found = F.coalesce("by_duns", "by_company")
    return out.select(F.col("ID").alias("lead_id"), F.col("OWNERID").alias("owner_id"), found["account_id"].alias("account_id"),
                      F.coalesce(found["matched_on"], F.lit("none")).alias("matched_on"),
                      F.coalesce(found["n"], F.lit(0)).alias("accounts_matched"))


def lead_account_match(spark: SparkSession, root: str) -> DataFrame:
    """Matches the open leads of the extract with the customer accounts known from converted leads."""
    (landing,) = inputs(spark, root, "lead_landing")
    return account_matches(current_leads(landing))


LEAD_ACCOUNT_MATCH_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """,
leads AS (SELECT *, nullif(trim(DUNS_NUMBER__C), '') AS duns, nullif(lower(trim(COMPANY)), '') AS company_key
          FROM lead_staging WHERE ID IS NOT NULL),
by_duns AS (SELECT duns, count(DISTINCT CONVERTEDACCOUNTID) AS n, min(CONVERTEDACCOUNTID) AS account
            FROM leads WHERE CONVERTEDACCOUNTID IS NOT NULL GROUP BY duns),
by_company AS (SELECT company_key, count(DISTINCT CONVERTEDACCOUNTID) AS n, min(CONVERTEDACCOUNTID) AS account
               FROM leads WHERE CONVERTEDACCOUNTID IS NOT NULL GROUP BY company_key)
SELECT ID AS lead_id, OWNERID AS owner_id, coalesce(d.account, c.account) AS account_id,
       CASE WHEN d.n > 0 THEN 'duns' WHEN c.n > 0 THEN 'company' ELSE 'none' END AS matched_on,
       coalesce(d.n, c.n, 0) AS accounts_matched
FROM leads l LEFT JOIN by_duns d ON d.duns = l.duns LEFT JOIN by_company c ON c.company_key = l.company_key
WHERE CONVERTEDACCOUNTID IS NULL AND NOT coalesce(ISDELETED, false)
  AND coalesce(STATUS NOT IN ('Closed - Converted', 'Closed - Not Converted'), true)"""
