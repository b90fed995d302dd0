"""Approximate counts and quantiles, seeded samples, fuzzy duplicates and load anomalies.

The approximations use mergeable sketches that Spark aggregates partially on
every task before the shuffle, so their memory is bounded per group whatever
the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import parse_revenue
from strata.functions.text import nonblank_email_key, source_key
from strata.plans.common import inputs, job_store
from strata.plans.reports import load_monitor, region_of_country, standardize_country
from strata.plans.staging import current_leads, stage_prospects
from strata.streaming.web_forms import ingested

# HLL sketch size for distinct counts: 2^12 registers, about 1.6% standard
# error; small groups stay in the sketch's exact list mode.
DISTINCT_LG_K = 12


def distinct_leads_monthly(landing: DataFrame) -> DataFrame:
    """Approximate distinct lead IDs per load month and normalized source (HLL sketches)."""
    rows = landing.where(F.col("ID").isNotNull())
    return rows.groupBy(F.trunc("LOAD_DATETIME", "month").alias("load_month"),
                        source_key("LEADSOURCE").alias("source_key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ID", DISTINCT_LG_K)).cast("double").alias("approx_distinct_ids"))


def approx_distinct_leads_monthly(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return distinct_leads_monthly(landing)


APPROX_DISTINCT_LEADS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', LOAD_DATETIME) AS DATE) AS load_month,
       CASE WHEN trim(LEADSOURCE) = '' OR LEADSOURCE IS NULL THEN 'unknown' ELSE lower(trim(LEADSOURCE)) END AS source_key,
       CAST(count(DISTINCT ID) AS DOUBLE) AS approx_distinct_ids
FROM lead_landing WHERE ID IS NOT NULL GROUP BY 1, 2"""

# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10000


def revenue_quantiles(leads: DataFrame, lookup: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of parsed annual revenue per sales region."""
    parsed = leads.withColumn("__rev", parse_revenue("ANNUALREVENUE"))
    valued = parsed.where(F.col("__rev.parse_status").isin("ok", "millions")).withColumn(
        "value", F.col("__rev.annual_revenue").cast("double"))
    regioned = region_of_country(valued, lookup)
    q = F.percentile_approx("value", [0.25, 0.5, 0.9], QUANTILE_ACCURACY)
    agg = regioned.groupBy("sales_region").agg(F.count(F.lit(1)).alias("leads_with_revenue"), q.alias("q"))
    return agg.select("sales_region", "leads_with_revenue", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    landing, lookup = inputs(spark, root, "lead_landing", "country_lookup")
    return revenue_quantiles(current_leads(landing, include_deleted=False), lookup)


# Frequent-items sketch size: estimates are within about 3.5 n / 10,000.
TOP_ITEMS_TRACKED = 10000


def top_companies(web: DataFrame, k: int = 20) -> DataFrame:
    """Approximate top ``k`` companies by submissions, from a bounded frequent-items sketch."""
    subs = web.dropDuplicates(["submission_id"])
    keyed = subs.select(nonblank_email_key("company").alias("company_key")).where("company_key IS NOT NULL")
    top = keyed.agg(F.expr(f"approx_top_k(company_key, {k}, {TOP_ITEMS_TRACKED})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("company_key"), F.col("t.count").cast("double").alias("approx_submissions"))


def approx_top_companies(spark: SparkSession, root: str) -> DataFrame:
    (web,) = inputs(spark, root, "web_form_submissions")
    return top_companies(web)


def review_sample(leads: DataFrame, lookup: DataFrame, per_group: int = 50, seed: int = 42) -> DataFrame:
    """A uniform random sample of up to ``per_group`` current leads per standardized country.

    Each lead gets a pseudo-random key from a seeded 64-bit hash of its id;
    the ``per_group`` smallest keys per country form the sample, so every
    subset of that size is equally likely, the same seed gives the same rows
    and another seed an independent draw. The per-country top is a window
    limit that Spark applies partially before the shuffle.
    """
    std = standardize_country(leads, lookup)
    iso = F.when(F.col("match_type").isin("missing", "none"), F.lit("??")).otherwise(F.col("country_iso2"))
    keyed = std.select(iso.alias("country_iso2"), "lead_id", F.xxhash64(F.lit(seed), "lead_id").alias("__key"))
    w = Window.partitionBy("country_iso2").orderBy("__key", "lead_id")
    ranked = keyed.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= per_group)
    return ranked.select("country_iso2", "lead_id")


def review_sample_per_country(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    landing, lookup = inputs(spark, root, "lead_landing", "country_lookup")
    return review_sample(current_leads(landing, include_deleted=False), lookup, seed=seed)


# --- fuzzy company duplicates ------------------------------------------------------

SIMILARITY = 0.8
# Leads of one company name that are paired with others in one place.
LEADS_TOGETHER = 1000


def _grams(name):
    n = F.length(name)
    grams = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.substring(name, i + 1, 3))
    return F.when(n < 3, F.array(name)).otherwise(F.array_distinct(grams))


def similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """``country_iso2, name_a, name_b, parts, similarity`` of different names in one country whose 3-gram sets reach ``threshold``.

    ``names`` has distinct ``country_iso2, name`` and ``parts``, of which the result holds that of ``name_b``.

    An exact set-similarity self-join by prefix filtering: grams are ordered from globally
    rarest, and two sets that must have two grams in common have two among the first
    ``|s| - ceil(t |s|) + 2`` of each. So names meet by pairs of rare grams, or by one gram
    where one is enough. The sets travel with them: each candidate is verified where it
    arises, at the first grams that both share, and no candidate is ever shuffled.
    """
    exploded = names.select("*", F.explode(_grams(F.col("name"))).alias("gram"))
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    ranked = exploded.join(freq, "gram").groupBy("country_iso2", "name", "parts").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("freq", "gram"))), lambda g: g["gram"]).alias("grams"))
    num, den = int(round(threshold * 1000)), 1000
    size = F.size("grams")
    needed = F.floor((size * num + den - 1) / den).cast("int")
    prefixed = ranked.withColumn("needed", needed).withColumn("prefix", F.slice("grams", 1, size - F.col("needed") + 2))
    pairs = F.flatten(F.transform("prefix", lambda g, i: F.transform(
        F.slice("prefix", i + 2, F.size("prefix")), lambda h: F.array(g, h))))
    single = F.when(F.col("needed") < 2, F.transform("grams", lambda g: F.array(g))).otherwise(F.array().cast("array<array<string>>"))
    keyed = prefixed.select("country_iso2", F.explode(F.concat(pairs, single)).alias("key"), "name", "parts", "grams", "prefix")
    a = keyed.select("country_iso2", "key", F.col("name").alias("name_a"), F.col("grams").alias("ga"), F.col("prefix").alias("pa"))
    b = keyed.select("country_iso2", "key", F.col("name").alias("name_b"), "parts", F.col("grams").alias("gb"), F.col("prefix").alias("pb"))
    near_size = F.least(F.size("ga"), F.size("gb")) >= threshold * F.greatest(F.size("ga"), F.size("gb")) - 1e-9
    first_met = F.slice(F.array_intersect("pa", "pb"), 1, 2) == F.col("key")
    shared = F.size(F.array_intersect("ga", "gb"))
    return a.join(b, ["country_iso2", "key"]).where((F.col("name_a") < F.col("name_b")) & near_size).where(first_met).select(
        "country_iso2", "name_a", "name_b", "parts",
        (shared / (F.size("ga") + F.size("gb") - shared)).cast("double").alias("similarity")).where(F.col("similarity") >= threshold)


def fuzzy_company_pairs(leads: DataFrame, lookup: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Pairs of current leads in one country whose company-name 3-gram sets have Jaccard >= ``threshold``.

    Each distinct name of a country is compared once (``similar_names``); then the leads of
    both names are paired. The leads of a very common name are dealt over several ``parts``,
    so no task pairs them all.
    """
    store = job_store(leads.sparkSession, "company_names")
    # The company travels inside the lead's key, so that leads needn't be joined with themselves.
    std = standardize_country(leads.select(F.struct("ID", "COMPANY").alias("ID"), "COUNTRY"), lookup)
    named = store.write("leads", std.where(F.col("country_iso2").isNotNull()).select(
        F.col("lead_id.ID").alias("lead_id"), "country_iso2",
        F.trim(F.regexp_replace(F.lower("lead_id.COMPANY"), " +", " ")).alias("name")).where(F.col("name").isNotNull()))
    names = store.write("names", named.groupBy("country_iso2", "name").agg(
        F.ceil(F.count(F.lit(1)) / LEADS_TOGETHER).cast("int").alias("parts")))
    same = names.select("country_iso2", F.col("name").alias("name_a"), F.col("name").alias("name_b"), "parts",
                        F.lit(1.0).alias("similarity"))
    near = similar_names(names, threshold).unionByName(same).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a = named.select("country_iso2", F.col("name").alias("name_a"), F.col("lead_id").alias("a"))
    b = named.join(names, ["country_iso2", "name"]).select(
        "country_iso2", F.col("name").alias("name_b"), F.pmod(F.xxhash64("lead_id"), F.col("parts")).cast("int").alias("part"),
        F.col("lead_id").alias("b"))
    both = near.drop("parts").join(a, ["country_iso2", "name_a"]).join(b, ["country_iso2", "name_b", "part"])
    return both.where((F.col("name_a") != F.col("name_b")) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("lead_id_a"), F.greatest("a", "b").alias("lead_id_b"), "country_iso2", "similarity")


def lead_fuzzy_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    landing, lookup = inputs(spark, root, "lead_landing", "country_lookup")
    return fuzzy_company_pairs(current_leads(landing, include_deleted=False), lookup)


# --- suppression list ----------------------------------------------------------------

def suppression_list(prospects: DataFrame, web: DataFrame) -> DataFrame:
    """Normalized emails that opted out in marketing or refused consent on a web form."""
    p = stage_prospects(prospects).where(F.col("opted_out")).select(
        nonblank_email_key("email").alias("email_key"), F.lit(True).alias("p"), F.lit(False).alias("w"))
    forms = ingested(web.dropDuplicates(["submission_id"]))
    w = forms.where((F.col("payload_status") == "ok") & (F.col("consent") == F.lit(False))).select(
        F.when(F.col("email_key") != "", F.col("email_key")).alias("email_key"),
        F.lit(False).alias("p"), F.lit(True).alias("w"))
    both = p.unionByName(w).where(F.col("email_key").isNotNull())
    return both.groupBy("email_key").agg(F.bool_or("p").alias("from_prospects"), F.bool_or("w").alias("from_web"))


def email_suppression_list(spark: SparkSession, root: str) -> DataFrame:
    """Builds and writes the marketing suppression list."""
    prospects, web = inputs(spark, root, "prospect_landing", "web_form_submissions")
    return job_store(spark, "suppression").write("email_suppression", suppression_list(prospects, web))


EMAIL_SUPPRESSION_LIST_SQL = """
WITH p AS (SELECT * FROM prospect_landing
           QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY updated_at DESC NULLS LAST,
                                      synced_at DESC NULLS LAST) = 1),
s AS (SELECT DISTINCT * FROM web_form_submissions),
w AS (SELECT lower(trim(email)) AS k FROM s
      WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.consent') = 'BOOLEAN' AND NOT CAST(json_extract(payload, '$.consent') AS BOOLEAN)),
keys AS (SELECT lower(trim(email)) AS k, true AS fp, false AS fw FROM p WHERE opted_out
         UNION ALL SELECT k, false, true FROM w)
SELECT k AS email_key, bool_or(fp) AS from_prospects, bool_or(fw) AS from_web
FROM keys WHERE k <> '' GROUP BY k"""


# --- load anomalies ------------------------------------------------------------------

# A modified z-score above this flags a day (robust to the outliers it looks for).
ANOMALY_SCORE = 3.5


def volume_anomalies(landing: DataFrame) -> DataFrame:
    """Load days whose row count or duplicate share departs from the normal pattern.

    The normal pattern is learned per weekday as the median and median
    absolute deviation of the daily figures; a day is flagged when the
    modified z-score 0.6745 (x - median) / MAD of either figure exceeds 3.5.
    Where more than half of the days are equal and the MAD is 0, the mean
    absolute deviation takes its place (0.7979 (x - median) / mean deviation).
    Days are few, so the statistics run over one small table of daily figures.
    """
    daily = load_monitor(landing).select(
        "load_date", "rows", "duplicate_rows", (F.col("duplicate_rows") / F.col("rows")).alias("duplicate_share"),
        F.dayofweek("load_date").alias("weekday"))
    med = daily.groupBy("weekday").agg(F.median("rows").alias("rows_median"),
                                       F.median("duplicate_share").alias("dup_median"))
    dev = daily.join(med, "weekday").withColumn("__rd", F.abs(F.col("rows") - F.col("rows_median"))) \
        .withColumn("__dd", F.abs(F.col("duplicate_share") - F.col("dup_median")))
    mad = dev.groupBy("weekday").agg(F.median("__rd").alias("rows_mad"), F.median("__dd").alias("dup_mad"),
                                     F.avg("__rd").alias("rows_mean_dev"), F.avg("__dd").alias("dup_mean_dev"))
    scored = dev.join(mad, "weekday")

    def z(x, m, d, mean):
        away = F.col(x) - F.col(m)
        return (F.when(F.col(d) > 0, F.lit(0.6745) * away / F.col(d))
                .when(F.col(mean) > 0, F.lit(0.7979) * away / F.col(mean)).otherwise(F.lit(0.0)))

    out = scored.select("load_date", "rows", "duplicate_rows", "duplicate_share",
                        F.col("rows_median").alias("expected_rows"), F.col("dup_median").alias("expected_duplicate_share"),
                        z("rows", "rows_median", "rows_mad", "rows_mean_dev").alias("rows_score"),
                        z("duplicate_share", "dup_median", "dup_mad", "dup_mean_dev").alias("duplicate_score"))
    flag = (F.abs("rows_score") > ANOMALY_SCORE) | (F.abs("duplicate_score") > ANOMALY_SCORE)
    return out.withColumn("is_anomaly", flag)


def load_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    (landing,) = inputs(spark, root, "lead_landing")
    return volume_anomalies(landing)
