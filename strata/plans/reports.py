"""Reports over the current lead state, prospects and web submissions.

Each report is a pure function of DataFrames plus a job reading the input
tables. "Current leads" are staged leads with a non-NULL ID that are not
deleted (NULL counts as not deleted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import parse_revenue
from strata.functions.text import email_key, nonblank_email_key, source_key, trimmed_upper
from strata.operators.ranking import first_and_last, top_k_with_ties
from strata.plans import oracle
from strata.plans.common import inputs
from strata.plans.staging import LANDING_COLUMNS, current_leads, stage_leads, stage_prospects
from strata.schemas import CLOSED_STATUSES, LANDING_SCHEMA

def is_open():
    """STATUS is not a closed status; NULL counts as open."""
    return ~F.coalesce(F.col("STATUS").isin(*CLOSED_STATUSES), F.lit(False))


def _month(c: str):
    return F.trunc(F.col(c), "month")


# --- conversion by source -------------------------------------------------

def conversion_by_source(leads: DataFrame) -> DataFrame:
    """Leads, conversions and conversion rate per normalized lead source."""
    agg = leads.groupBy(source_key("LEADSOURCE").alias("source_key")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("ISCONVERTED"), 1)).alias("converted"))
    return agg.withColumn("conversion_rate", F.col("converted") / F.col("leads"))


def conversion_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return conversion_by_source(current_leads(landing, include_deleted=False))


CONVERSION_RATE_BY_SOURCE_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT CASE WHEN trim(LEADSOURCE) = '' OR LEADSOURCE IS NULL THEN 'unknown' ELSE lower(trim(LEADSOURCE)) END AS source_key,
       count(*) AS leads, count(*) FILTER (WHERE ISCONVERTED) AS converted,
       CAST(count(*) FILTER (WHERE ISCONVERTED) AS DOUBLE) / count(*) AS conversion_rate
FROM current_leads GROUP BY 1"""


# --- monthly funnel and cohorts ---------------------------------------------

def funnel_monthly(leads: DataFrame) -> DataFrame:
    """Leads per creation month and how many reached each milestone or converted."""
    return leads.groupBy(_month("CREATEDDATE").alias("created_month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("MALDATE__C").alias("reached_mal"),
        F.count("MQLDATE__C").alias("reached_mql"),
        F.count("SALDATE__C").alias("reached_sal"),
        F.count(F.when(F.col("ISCONVERTED"), 1)).alias("converted"))


def lead_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return funnel_monthly(current_leads(landing, include_deleted=False))


LEAD_FUNNEL_MONTHLY_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT CAST(date_trunc('month', CREATEDDATE) AS DATE) AS created_month, count(*) AS leads,
       count(MALDATE__C) AS reached_mal, count(MQLDATE__C) AS reached_mql,
       count(SALDATE__C) AS reached_sal, count(*) FILTER (WHERE ISCONVERTED) AS converted
FROM current_leads GROUP BY 1"""


def cohorts(leads: DataFrame) -> DataFrame:
    """Creation-month cohorts with the share converted within 30 and 90 days."""
    gap = F.col("CONVERTEDDATE") - F.col("CREATEDDATE")
    conv = F.col("ISCONVERTED") & F.col("CONVERTEDDATE").isNotNull()
    within = lambda days: F.count(F.when(conv & (gap <= F.expr(f"INTERVAL {days} DAYS")), 1))
    agg = leads.groupBy(_month("CREATEDDATE").alias("created_month")).agg(
        F.count(F.lit(1)).alias("leads"),
        within(30).alias("converted_30d"),
        within(90).alias("converted_90d"))
    return agg.withColumn("rate_90d", F.col("converted_90d") / F.col("leads"))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return cohorts(current_leads(landing, include_deleted=False))


COHORT_CONVERSION_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT CAST(date_trunc('month', CREATEDDATE) AS DATE) AS created_month, count(*) AS leads,
       count(*) FILTER (WHERE ISCONVERTED AND CONVERTEDDATE IS NOT NULL
                        AND CONVERTEDDATE - CREATEDDATE <= INTERVAL 30 DAY) AS converted_30d,
       count(*) FILTER (WHERE ISCONVERTED AND CONVERTEDDATE IS NOT NULL
                        AND CONVERTEDDATE - CREATEDDATE <= INTERVAL 90 DAY) AS converted_90d,
       CAST(count(*) FILTER (WHERE ISCONVERTED AND CONVERTEDDATE IS NOT NULL
                        AND CONVERTEDDATE - CREATEDDATE <= INTERVAL 90 DAY) AS DOUBLE) / count(*) AS rate_90d
FROM current_leads GROUP BY 1"""


# --- lookups: country and region ------------------------------------------

def standardize_country(leads: DataFrame, lookup: DataFrame) -> DataFrame:
    """ISO code and sales region of each lead's free-text country.

    An exact match on ``country_name`` wins; else a match after trimming and
    lower-casing both sides; at each level the smallest ``iso2`` is taken.
    The lookup is a small reference table, so both joins broadcast it.
    """
    exact = lookup.groupBy(F.col("country_name").alias("__exact_name")).agg(
        F.min(F.struct("iso2", "sales_region")).alias("__exact"))
    norm = lookup.groupBy(email_key("country_name").alias("__norm_name")).agg(
        F.min(F.struct("iso2", "sales_region")).alias("__norm"))
    joined = (leads.join(exact, leads["COUNTRY"] == exact["__exact_name"], "left")
              .join(norm, email_key(leads["COUNTRY"]) == norm["__norm_name"], "left"))
    match = (F.when(F.col("COUNTRY").isNull(), "missing")
             .when(F.col("__exact").isNotNull(), "exact")
             .when(F.col("__norm").isNotNull(), "normalized")
             .otherwise("none"))
    chosen = F.coalesce("__exact", "__norm")
    return joined.select(
        F.col("ID").alias("lead_id"), F.col("COUNTRY").alias("country_raw"),
        chosen["iso2"].alias("country_iso2"), chosen["sales_region"].alias("sales_region"),
        match.alias("match_type"))


def lead_country_standardize(spark: SparkSession, root: str) -> DataFrame:
    landing, lookup = inputs(spark, root, "lead_landing", "country_lookup")
    return standardize_country(current_leads(landing), lookup)


LEAD_COUNTRY_STANDARDIZE_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """,
ex AS (SELECT country_name AS k, min(iso2) AS iso2, arg_min(sales_region, iso2) AS region
       FROM country_lookup GROUP BY 1),
nm AS (SELECT lower(trim(country_name)) AS k, min(iso2) AS iso2, arg_min(sales_region, iso2) AS region
       FROM country_lookup GROUP BY 1)
SELECT l.ID AS lead_id, l.COUNTRY AS country_raw,
       coalesce(ex.iso2, nm.iso2) AS country_iso2,
       CASE WHEN ex.iso2 IS NOT NULL THEN ex.region ELSE nm.region END AS sales_region,
       CASE WHEN l.COUNTRY IS NULL THEN 'missing' WHEN ex.iso2 IS NOT NULL THEN 'exact'
            WHEN nm.iso2 IS NOT NULL THEN 'normalized' ELSE 'none' END AS match_type
FROM lead_staging l LEFT JOIN ex ON ex.k = l.COUNTRY LEFT JOIN nm ON nm.k = lower(trim(l.COUNTRY))
WHERE l.ID IS NOT NULL"""


def region_of_country(leads: DataFrame, lookup: DataFrame, missing: str | None = "UNKNOWN") -> DataFrame:
    """Adds ``sales_region`` from the lookup row whose name equals COUNTRY exactly."""
    regions = lookup.select(F.col("country_name").alias("__cn"), F.col("sales_region").alias("__region"))
    joined = leads.join(regions, leads["COUNTRY"] == regions["__cn"], "left").drop("__cn")
    region = F.coalesce("__region", F.lit(missing)) if missing is not None else F.col("__region")
    return joined.withColumn("sales_region", region).drop("__region")


def source_region_counts(leads: DataFrame, lookup: DataFrame) -> DataFrame:
    """Current leads by sales region of their country and normalized source."""
    with_region = region_of_country(leads, lookup)
    return with_region.groupBy("sales_region", source_key("LEADSOURCE").alias("source_key")).agg(
        F.count(F.lit(1)).alias("leads"))


def lead_source_region_counts(spark: SparkSession, root: str) -> DataFrame:
    landing, lookup = inputs(spark, root, "lead_landing", "country_lookup")
    return source_region_counts(current_leads(landing, include_deleted=False), lookup)


LEAD_SOURCE_REGION_COUNTS_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT coalesce(c.sales_region, 'UNKNOWN') AS sales_region,
       CASE WHEN trim(LEADSOURCE) = '' OR LEADSOURCE IS NULL THEN 'unknown' ELSE lower(trim(LEADSOURCE)) END AS source_key,
       count(*) AS leads
FROM current_leads l LEFT JOIN country_lookup c ON c.country_name = l.COUNTRY GROUP BY 1, 2"""


# --- owners ---------------------------------------------------------------

def open_workload(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Open leads per owner with name, normalized region and the oldest creation time."""
    open_leads = leads.where(is_open() & F.col("OWNERID").isNotNull())
    per_owner = open_leads.groupBy(F.col("OWNERID").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("open_leads"), F.min("CREATEDDATE").alias("oldest_created"))
    u = users.select(F.col("user_id"), F.col("full_name").alias("owner_name"),
                     trimmed_upper("sales_region").alias("owner_region"))
    joined = per_owner.join(u, per_owner["owner_id"] == u["user_id"], "left")
    return joined.select("owner_id", "owner_name", "owner_region", "open_leads", "oldest_created")


def owner_open_workload(spark: SparkSession, root: str) -> DataFrame:
    landing, users = inputs(spark, root, "lead_landing", "crm_users")
    return open_workload(current_leads(landing, include_deleted=False), users)


OWNER_OPEN_WORKLOAD_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT l.OWNERID AS owner_id, any_value(u.full_name) AS owner_name,
       any_value(upper(trim(u.sales_region))) AS owner_region,
       count(*) AS open_leads, min(l.CREATEDDATE) AS oldest_created
FROM current_leads l LEFT JOIN crm_users u ON u.user_id = l.OWNERID
WHERE coalesce(l.STATUS NOT IN ('Closed - Converted', 'Closed - Not Converted'), true)
  AND l.OWNERID IS NOT NULL
GROUP BY 1"""


def leaderboard(leads: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` owners by conversions per calendar quarter, ties kept."""
    conv = leads.where(F.col("ISCONVERTED") & F.col("CONVERTEDDATE").isNotNull() & F.col("OWNERID").isNotNull())
    quarter = F.concat(F.year("CONVERTEDDATE").cast("string"), F.lit("-Q"), F.quarter("CONVERTEDDATE").cast("string"))
    per = conv.groupBy(quarter.alias("quarter"), F.col("OWNERID").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("converted"))
    top = top_k_with_ties(per, "converted", k, rank_col="owner_rank", partition_by=["quarter"])
    u = users.select("user_id", F.col("full_name").alias("owner_name"))
    joined = top.join(u, top["owner_id"] == u["user_id"], "left")
    return joined.select("quarter", "owner_id", "owner_name", "converted", "owner_rank")


def owner_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    landing, users = inputs(spark, root, "lead_landing", "crm_users")
    return leaderboard(current_leads(landing, include_deleted=False), users)


OWNER_LEADERBOARD_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """,
per AS (
  SELECT year(CONVERTEDDATE) || '-Q' || quarter(CONVERTEDDATE) AS quarter, OWNERID AS owner_id, count(*) AS converted
  FROM current_leads WHERE ISCONVERTED AND CONVERTEDDATE IS NOT NULL AND OWNERID IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY quarter ORDER BY converted DESC) AS INTEGER) AS owner_rank FROM per)
SELECT r.quarter, r.owner_id, u.full_name AS owner_name, r.converted, r.owner_rank
FROM ranked r LEFT JOIN crm_users u ON u.user_id = r.owner_id WHERE r.owner_rank <= 10"""


def region_mismatch(leads: DataFrame, users: DataFrame, lookup: DataFrame) -> DataFrame:
    """Leads whose owner's sales region differs from their country's region."""
    u = users.select(F.col("user_id"), trimmed_upper("sales_region").alias("owner_region"))
    with_owner = leads.join(u, leads["OWNERID"] == u["user_id"], "inner")
    with_region = region_of_country(with_owner, lookup, missing=None)
    flagged = with_region.where(F.col("owner_region").isNotNull() & F.col("sales_region").isNotNull()
                                & (F.col("owner_region") != F.col("sales_region")))
    return flagged.select(F.col("ID").alias("lead_id"), F.col("OWNERID").alias("owner_id"),
                          "owner_region", F.col("sales_region").alias("lead_region"))


def owner_region_mismatch(spark: SparkSession, root: str) -> DataFrame:
    landing, users, lookup = inputs(spark, root, "lead_landing", "crm_users", "country_lookup")
    return region_mismatch(current_leads(landing), users, lookup)


OWNER_REGION_MISMATCH_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT l.ID AS lead_id, l.OWNERID AS owner_id, upper(trim(u.sales_region)) AS owner_region,
       c.sales_region AS lead_region
FROM lead_staging l JOIN crm_users u ON u.user_id = l.OWNERID
JOIN country_lookup c ON c.country_name = l.COUNTRY
WHERE l.ID IS NOT NULL AND upper(trim(u.sales_region)) <> c.sales_region"""


def stale_leads(leads: DataFrame, as_of: str = "2025-01-01 00:00:00", idle_days: int = 90) -> DataFrame:
    """Open, undeleted leads whose last touch is more than ``idle_days`` before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    last_touch = F.coalesce("LASTACTIVITYDATE", "LASTMODIFIEDDATE")
    stale = leads.where(is_open()).select(
        F.col("ID").alias("lead_id"), F.col("OWNERID").alias("owner_id"), F.col("STATUS").alias("lead_status"),
        last_touch.alias("last_touch"))
    stale = stale.where(F.col("last_touch") < cutoff - F.expr(f"INTERVAL {idle_days} DAYS"))
    days = F.floor(F.expr(f"timestampdiff(SECOND, last_touch, TIMESTAMP_NTZ'{as_of}')") / 86400)
    return stale.withColumn("days_idle", days.cast("bigint"))


def stale_open_leads(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return stale_leads(current_leads(landing, include_deleted=False))


STALE_OPEN_LEADS_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT ID AS lead_id, OWNERID AS owner_id, STATUS AS lead_status,
       coalesce(LASTACTIVITYDATE, LASTMODIFIEDDATE) AS last_touch,
       CAST(floor(date_diff('second', coalesce(LASTACTIVITYDATE, LASTMODIFIEDDATE), TIMESTAMP '2025-01-01 00:00:00') / 86400) AS BIGINT) AS days_idle
FROM current_leads
WHERE coalesce(STATUS NOT IN ('Closed - Converted', 'Closed - Not Converted'), true)
  AND coalesce(LASTACTIVITYDATE, LASTMODIFIEDDATE) < TIMESTAMP '2024-10-03 00:00:00'"""


# --- conversion times -----------------------------------------------------

def conversion_time(leads: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of days from creation to conversion per source."""
    conv = leads.where(F.col("ISCONVERTED") & F.col("CONVERTEDDATE").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, CREATEDDATE, CONVERTEDDATE)")
    days = (micros / F.lit(86_400_000_000)).cast("double")
    return conv.groupBy(source_key("LEADSOURCE").alias("source_key")).agg(
        F.count(F.lit(1)).alias("converted"),
        F.percentile(days, 0.5).alias("median_days"),
        F.percentile(days, 0.9).alias("p90_days"))


def conversion_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return conversion_time(current_leads(landing, include_deleted=False))


CONVERSION_TIME_PERCENTILES_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT CASE WHEN trim(LEADSOURCE) = '' OR LEADSOURCE IS NULL THEN 'unknown' ELSE lower(trim(LEADSOURCE)) END AS source_key,
       count(*) AS converted,
       quantile_cont(epoch_us(CONVERTEDDATE) - epoch_us(CREATEDDATE), 0.5) / 86400000000.0 AS median_days,
       quantile_cont(epoch_us(CONVERTEDDATE) - epoch_us(CREATEDDATE), 0.9) / 86400000000.0 AS p90_days
FROM current_leads WHERE ISCONVERTED AND CONVERTEDDATE IS NOT NULL GROUP BY 1"""


# --- revenue text ---------------------------------------------------------

def revenue_parse(leads: DataFrame) -> DataFrame:
    """Free-text annual revenue as a whole number with a parse status."""
    parsed = parse_revenue("ANNUALREVENUE")
    return leads.select(F.col("ID").alias("lead_id"), F.col("ANNUALREVENUE").alias("annual_revenue_text"),
                        parsed["annual_revenue"].alias("annual_revenue"),
                        parsed["parse_status"].alias("parse_status"))


def lead_revenue_parse(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return revenue_parse(current_leads(landing))


LEAD_REVENUE_PARSE_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """,
t AS (SELECT ID, ANNUALREVENUE, replace(trim(ANNUALREVENUE), ',', '') AS t FROM lead_staging WHERE ID IS NOT NULL),
c AS (SELECT *, regexp_replace(t, '[Mm]$', '') AS body,
             regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$') AS plain,
             regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?[Mm]$') AS mil FROM t),
s AS (SELECT *, CASE WHEN ANNUALREVENUE IS NULL THEN 'missing'
                     WHEN (plain OR mil) AND body LIKE '-%' AND regexp_matches(body, '[1-9]') THEN 'negative'
                     WHEN plain THEN 'ok' WHEN mil THEN 'millions' ELSE 'invalid' END AS parse_status FROM c)
SELECT ID AS lead_id, ANNUALREVENUE AS annual_revenue_text,
       CASE WHEN parse_status = 'ok' THEN round(CAST(ltrim(body, '-') AS DECIMAL(38,10)), 0)::DECIMAL(38,0)
            WHEN parse_status = 'millions' THEN round(CAST(ltrim(body, '-') AS DECIMAL(38,10)) * 1000000, 0)::DECIMAL(38,0)
       END AS annual_revenue, parse_status
FROM s"""


# --- duplicate emails -----------------------------------------------------

def duplicate_emails(leads: DataFrame) -> DataFrame:
    """Normalized emails held by two or more distinct current lead IDs."""
    keyed = leads.select(nonblank_email_key("EMAIL").alias("email_key"), "ID").where("email_key IS NOT NULL")
    agg = keyed.groupBy("email_key").agg(F.count_distinct("ID").alias("lead_count"),
                                         F.sort_array(F.collect_set("ID")).alias("lead_ids"))
    return agg.where(F.col("lead_count") >= 2)


def crm_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return duplicate_emails(current_leads(landing, include_deleted=False))


CRM_DUPLICATE_EMAILS_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT lower(trim(EMAIL)) AS email_key, count(DISTINCT ID) AS lead_count,
       list_sort(list(DISTINCT ID)) AS lead_ids
FROM current_leads WHERE lower(trim(EMAIL)) <> '' GROUP BY 1 HAVING count(DISTINCT ID) >= 2"""


# --- data quality profile and load monitoring ------------------------------

def column_profile(df: DataFrame) -> DataFrame:
    """NULL, non-NULL, distinct and blank counts of every column.

    The table is unpivoted to (column, value-as-text) pairs, reduced to
    distinct pairs with counts (partial aggregation before the shuffle), then
    summed per column. The text form of a value is unique per value, so
    distinct counts are exact.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in string_cols).alias("is_text"))
        for c in df.columns])).alias("p")).select("p.*")
    pairs = stacked.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    prof = pairs.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n")).otherwise(0)).cast("bigint")
        .alias("blank_count"))
    return prof


def lead_data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return column_profile(landing)


def load_monitor(landing: DataFrame) -> DataFrame:
    """Rows, duplicates, missing IDs, distinct leads and files per load date."""
    distinct_rows = landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    return distinct_rows.groupBy(F.to_date("LOAD_DATETIME").alias("load_date")).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum(F.when(F.col("ID").isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("null_id_rows"),
        F.count_distinct("ID").alias("distinct_ids"),
        F.count_distinct("INPUT_FILE_NAME").alias("files"))


def load_volume_monitor(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return load_monitor(landing)


LOAD_VOLUME_MONITOR_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM lead_landing GROUP BY ALL)
SELECT CAST(LOAD_DATETIME AS DATE) AS load_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE ID IS NULL), 0)::BIGINT AS null_id_rows,
       count(DISTINCT ID) AS distinct_ids, count(DISTINCT INPUT_FILE_NAME) AS files
FROM d GROUP BY 1"""


def reconcile_layers(landing: DataFrame, target: DataFrame) -> DataFrame:
    """Row and key counts across landing, staging and the stored conformed table, in one row.

    Every figure is an aggregate over a union of tagged rows, so no join
    between the one-row parts is needed.
    """
    from strata.functions.keys import surrogate_key

    distinct_rows = landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    landing_part = distinct_rows.agg(
        F.sum("__n").cast("bigint").alias("landing_rows"),
        F.count(F.lit(1)).alias("landing_distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("ID").isNull(), F.col("__n"))), F.lit(0)).cast("bigint")
        .alias("landing_null_id_rows"),
        F.count_distinct("ID").alias("distinct_ids"),
        F.max(F.col("ID").isNull().cast("int")).alias("__has_null"))
    staging_keys = landing.select(surrogate_key(F.lit("sfdc"), "ID").alias("k")).distinct() \
        .select("k", F.lit(1).alias("side"))
    target_keys = target.select(F.col("sales_lead_row_id").alias("k"), F.lit(2).alias("side"))
    keys = staging_keys.unionByName(target_keys).groupBy("k").agg(
        F.bit_or("side").alias("sides"), F.sum(F.when(F.col("side") == 2, 1).otherwise(0)).alias("t"))
    key_part = keys.agg(
        F.sum("t").cast("bigint").alias("target_rows"),
        F.count(F.when(F.col("sides") == 3, 1)).alias("keys_in_both"),
        F.count(F.when(F.col("sides") == 1, 1)).alias("keys_only_staging"),
        F.count(F.when(F.col("sides") == 2, 1)).alias("keys_only_target"))
    both = landing_part.select(F.struct("*").alias("a"), F.lit(None).cast(
        key_part.select(F.struct("*")).schema[0].dataType).alias("b")).unionByName(
        key_part.select(F.lit(None).cast(landing_part.select(F.struct("*")).schema[0].dataType).alias("a"),
                        F.struct("*").alias("b")))
    one = both.agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return one.select(
        "a.landing_rows", "a.landing_distinct_rows", "a.landing_null_id_rows", "a.distinct_ids",
        (F.col("a.distinct_ids") + F.col("a.__has_null")).cast("bigint").alias("staging_rows"),
        F.coalesce("b.target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        "b.keys_in_both", "b.keys_only_staging", "b.keys_only_target")


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    landing, target = inputs(spark, root, "lead_landing", "lead_target_snapshot")
    return reconcile_layers(landing, target)


LAYER_RECONCILIATION_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM lead_landing GROUP BY ALL),
s AS (SELECT DISTINCT md5('sfdc-' || coalesce(ID, '<null>')) AS k FROM lead_landing),
t AS (SELECT DISTINCT sales_lead_row_id AS k FROM lead_target_snapshot)
SELECT (SELECT sum(n) FROM d)::BIGINT AS landing_rows, (SELECT count(*) FROM d) AS landing_distinct_rows,
       (SELECT count(*) FROM lead_landing WHERE ID IS NULL) AS landing_null_id_rows,
       (SELECT count(DISTINCT ID) FROM lead_landing) AS distinct_ids,
       (SELECT count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) FROM lead_landing)::BIGINT AS staging_rows,
       (SELECT count(*) FROM lead_target_snapshot) AS target_rows,
       (SELECT count(*) FROM s JOIN t USING (k)) AS keys_in_both,
       (SELECT count(*) FROM s WHERE k NOT IN (SELECT k FROM t)) AS keys_only_staging,
       (SELECT count(*) FROM t WHERE k NOT IN (SELECT k FROM s)) AS keys_only_target"""


# --- prospects ------------------------------------------------------------

def link_validation(prospects: DataFrame, landing: DataFrame) -> DataFrame:
    """Prospect links to CRM leads that point at no lead or at a deleted latest version."""
    staged = stage_prospects(prospects).where(F.col("crm_lead_fid").isNotNull())
    leads = stage_leads(landing).where(F.col("ID").isNotNull()).select(
        F.col("ID").alias("__lead"), F.col("ISDELETED").alias("__deleted"))
    joined = staged.join(leads, staged["crm_lead_fid"] == leads["__lead"], "left")
    status = F.when(F.col("__lead").isNull(), "missing").when(F.col("__deleted"), "deleted")
    return joined.select("prospect_id", "crm_lead_fid", status.alias("link_status")) \
        .where(F.col("link_status").isNotNull())


def prospect_link_validation(spark: SparkSession, root: str) -> DataFrame:
    prospects, landing = inputs(spark, root, "prospect_landing", "lead_landing")
    return link_validation(prospects, landing)


PROSPECT_LINK_VALIDATION_SQL = "WITH" + oracle.LEAD_STAGING_CTE + "," + oracle.PROSPECT_STAGING_CTE + """
SELECT p.prospect_id, p.crm_lead_fid,
       CASE WHEN l.ID IS NULL THEN 'missing' ELSE 'deleted' END AS link_status
FROM prospect_staging p LEFT JOIN lead_staging l ON l.ID = p.crm_lead_fid
WHERE p.crm_lead_fid IS NOT NULL AND (l.ID IS NULL OR l.ISDELETED)"""


def score_movers(prospects: DataFrame, k: int = 100) -> DataFrame:
    """Prospects with the greatest score gain between first and latest versions, ties kept."""
    versions = prospects.where(F.col("score").isNotNull()).distinct()
    fl = first_and_last(versions, ["prospect_id"], ["synced_at", "updated_at", "score"], ["score"])
    moves = fl.select("prospect_id", F.col("__first.score").alias("first_score"),
                      F.col("__last.score").alias("latest_score"))
    moves = moves.withColumn("score_change", F.col("latest_score") - F.col("first_score")) \
        .where(F.col("score_change") > 0)
    top = top_k_with_ties(moves, "score_change", k, rank_col="mover_rank")
    return top.select("prospect_id", "first_score", "latest_score", "score_change", "mover_rank")


def prospect_score_movers(spark: SparkSession, root: str) -> DataFrame:
    (prospects,) = inputs(spark, root, "prospect_landing")
    return score_movers(prospects)


PROSPECT_SCORE_MOVERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM prospect_landing WHERE score IS NOT NULL),
o AS (SELECT prospect_id, score,
             row_number() OVER (PARTITION BY prospect_id ORDER BY synced_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, score ASC NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY prospect_id ORDER BY synced_at DESC NULLS LAST, updated_at DESC NULLS LAST, score DESC NULLS LAST) AS z
      FROM v),
m AS (SELECT prospect_id, max(score) FILTER (WHERE a = 1) AS first_score, max(score) FILTER (WHERE z = 1) AS latest_score
      FROM o GROUP BY 1),
c AS (SELECT *, latest_score - first_score AS score_change FROM m WHERE latest_score - first_score > 0),
r AS (SELECT *, CAST(rank() OVER (ORDER BY score_change DESC) AS INTEGER) AS mover_rank FROM c)
SELECT prospect_id, first_score, latest_score, score_change, mover_rank FROM r WHERE mover_rank <= 100"""


# --- web campaigns --------------------------------------------------------

def unique_submissions(web: DataFrame) -> DataFrame:
    """One row per submission_id: retries are identical copies, so any one stands for all."""
    return web.dropDuplicates(["submission_id"])


def campaign_stats(web: DataFrame, landing: DataFrame) -> DataFrame:
    """Submissions, distinct people, linked submissions and converted linked leads per traffic source."""
    subs = unique_submissions(web)
    converted = stage_leads(landing).where(F.col("ID").isNotNull() & F.col("ISCONVERTED")).select(
        F.col("ID").alias("__conv_id"))
    joined = subs.join(converted, subs["lead_id"] == converted["__conv_id"], "left")
    return joined.groupBy(source_key("utm_source", missing="none").alias("utm_key")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(email_key("email")).alias("distinct_emails"),
        F.count("lead_id").alias("linked_submissions"),
        F.count_distinct("__conv_id").alias("converted_leads"))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    web, landing = inputs(spark, root, "web_form_submissions", "lead_landing")
    return campaign_stats(web, landing)


CAMPAIGN_PERFORMANCE_SQL = "WITH" + oracle.LEAD_STAGING_CTE + "," + oracle.WEB_SUBMISSIONS_CTE + """
SELECT CASE WHEN trim(s.utm_source) = '' OR s.utm_source IS NULL THEN 'none' ELSE lower(trim(s.utm_source)) END AS utm_key,
       count(*) AS submissions, count(DISTINCT lower(trim(s.email))) AS distinct_emails,
       count(s.lead_id) AS linked_submissions,
       count(DISTINCT l.ID) AS converted_leads
FROM submissions s LEFT JOIN lead_staging l ON l.ID = s.lead_id AND l.ISCONVERTED
GROUP BY 1"""


def touch_attribution(web: DataFrame, landing: DataFrame) -> DataFrame:
    """First and last web touch of each CRM lead that submissions link to."""
    subs = unique_submissions(web).where(F.col("lead_id").isNotNull())
    leads = stage_leads(landing).where(F.col("ID").isNotNull()).select(F.col("ID").alias("__id"))
    linked = subs.join(leads, subs["lead_id"] == leads["__id"], "left_semi")
    fl = first_and_last(linked, ["lead_id"], ["submitted_at", "submission_id"], ["utm_source", "utm_campaign"])
    counts = linked.groupBy("lead_id").agg(F.count(F.lit(1)).alias("touches"))
    return fl.join(counts, "lead_id").select(
        "lead_id", "touches",
        F.col("__first.__o0").alias("first_touch_at"), F.col("__first.utm_source").alias("first_touch_source"),
        F.col("__first.utm_campaign").alias("first_touch_campaign"),
        F.col("__last.__o0").alias("last_touch_at"), F.col("__last.utm_source").alias("last_touch_source"),
        F.col("__last.utm_campaign").alias("last_touch_campaign"))


def web_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    web, landing = inputs(spark, root, "web_form_submissions", "lead_landing")
    return touch_attribution(web, landing)


WEB_TOUCH_ATTRIBUTION_SQL = "WITH" + oracle.LEAD_STAGING_CTE + "," + oracle.WEB_SUBMISSIONS_CTE + """,
linked AS (SELECT s.* FROM submissions s WHERE s.lead_id IN (SELECT ID FROM lead_staging WHERE ID IS NOT NULL))
SELECT lead_id, count(*) AS touches,
       min(submitted_at) AS first_touch_at,
       first(utm_source ORDER BY submitted_at, submission_id) AS first_touch_source,
       first(utm_campaign ORDER BY submitted_at, submission_id) AS first_touch_campaign,
       max(submitted_at) AS last_touch_at,
       first(utm_source ORDER BY submitted_at DESC, submission_id DESC) AS last_touch_source,
       first(utm_campaign ORDER BY submitted_at DESC, submission_id DESC) AS last_touch_campaign
FROM linked GROUP BY 1"""


def _profile_sql(name: str, is_text: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({name}) = '')" if is_text else "0"
    return (f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, "
            f"count({name}) AS non_null_count, count(DISTINCT {name}) AS distinct_count, "
            f"CAST({blank} AS BIGINT) AS blank_count FROM lead_landing")


LEAD_DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _profile_sql(f.name, f.dataType.simpleString() == "string") for f in LANDING_SCHEMA.fields)
