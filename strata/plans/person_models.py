"""Person models built from mapping specs: sanitized, conformed and enriched leads.

The sanitized model maps CRM leads, marketing prospects and web-form
submissions onto one schema with a surrogate key; the conformed model merges
those records into one row per normalized email by source precedence; the
enriched model joins owners, creators and countries onto the latest leads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.audit import Run
from strata.operators.survivorship import Tier
from strata.operators.windows import latest_per_key
from strata.plans import oracle
from strata.plans.common import DEFAULT_RUN, inputs, job_store
from strata.plans.models import build_model, newer_groups
from strata.plans.spec import Branch, ColumnSpec, Lookup, ModelSpec
from strata.plans.staging import stage_leads, version_order
from strata.sources.buckets import BucketTable, MergeCounts
from strata.sources.store import TableStore
from strata.sources.tables import named_inputs

# --- sanitized --------------------------------------------------------------

SANITIZED_LEAD_SPEC = ModelSpec(
    name="sanitized_lead",
    zone="sanitized",
    key="sanitized_lead_row_id",
    columns=[
        ColumnSpec("source_system_name", 1, "string", {"sfdc": "'sfdc'", "mkt": "'mkt'", "web": "'web'"}),
        ColumnSpec("source_system_record_id", 2, "string", {
            "sfdc": "leads.ID", "mkt": "prospects.prospect_id", "web": "web.submission_id"}),
        ColumnSpec("crm_lead_id", 3, "string", {
            "sfdc": "leads.ID", "mkt": "prospects.crm_lead_fid", "web": "web.lead_id"}),
        ColumnSpec("email", 4, "string", {"sfdc": "leads.EMAIL", "mkt": "prospects.email", "web": "web.email"}),
        ColumnSpec("first_name", 5, "string", {
            "sfdc": "leads.FIRSTNAME", "mkt": "prospects.first_name", "web": "web.first_name"}),
        ColumnSpec("last_name", 6, "string", {
            "sfdc": "leads.LASTNAME", "mkt": "prospects.last_name", "web": "web.last_name"}),
        ColumnSpec("company", 7, "string", {
            "sfdc": "leads.COMPANY", "mkt": "prospects.company", "web": "web.company"}),
        ColumnSpec("country", 8, "string", {
            "sfdc": "leads.COUNTRY", "mkt": "prospects.country", "web": "web.country"}),
        ColumnSpec("lead_source", 9, "string", {"sfdc": "leads.LEADSOURCE", "web": "web.utm_source"}),
        ColumnSpec("lead_status", 10, "string", {"sfdc": "leads.STATUS"}),
        ColumnSpec("annual_revenue_text", 11, "string", {
            "sfdc": "leads.ANNUALREVENUE", "mkt": "prospects.annual_revenue"}),
        ColumnSpec("owner_id", 12, "string", {"sfdc": "leads.OWNERID"}),
        ColumnSpec("owner_name", 13, "string", {"sfdc": "owner.full_name"}),
        ColumnSpec("record_updated_at", 14, "timestamp_ntz", {
            "sfdc": "leads.SFK_RECORD_UPDATE_DT", "mkt": "prospects.updated_at", "web": "web.submitted_at"}),
    ],
    branches=[
        Branch("sfdc", driving="leads", lookups=[Lookup("users", "owner", "owner.user_id = leads.OWNERID", "LEFT JOIN")]),
        Branch("mkt", driving="prospects"),
        Branch("web", driving="web"),
    ],
)


def person_inputs(landing: DataFrame, prospects: DataFrame, web: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The sanitized model's inputs, each bound once and shared by every branch.

    ``leads``: lead staging rows. ``prospects``: the latest version of each
    prospect (newest ``updated_at``, NULLs last, then newest ``synced_at``),
    left out when deleted. ``web``: one row per submission_id. ``users``: CRM users.
    """
    order = version_order("updated_at", "synced_at", prospects.columns)
    latest_prospects = latest_per_key(prospects, ["prospect_id"], order, rank_col=None)
    live_prospects = latest_prospects.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    return named_inputs({
        "leads": stage_leads(landing),
        "prospects": live_prospects,
        "web": web.dropDuplicates(["submission_id"]),
        "users": users,
    })


def sanitized_leads(landing, prospects, web, users, target: DataFrame | None = None, run: Run = DEFAULT_RUN) -> DataFrame:
    """The sanitized lead model over the given extracts, against an optional previous output."""
    return build_model(SANITIZED_LEAD_SPEC, person_inputs(landing, prospects, web, users), target, run)


def lead_sanitized_build(spark: SparkSession, root: str) -> DataFrame:
    """First run of the sanitized lead model; writes the sanitized lead table."""
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    out = sanitized_leads(landing, prospects, web, users)
    return job_store(spark, "sanitized_lead").write("sanitized_lead", out)


#: The first of two runs, and which extract rows had arrived by then.
FIRST_RUN = Run("run-20240701", dt.datetime(2024, 7, 1))


def arrived_before_first_run(landing: DataFrame, prospects: DataFrame, web: DataFrame) -> tuple[DataFrame, ...]:
    """The extract rows that were there when the first run started."""
    cut = FIRST_RUN.ts()
    return (landing.where(F.col("LOAD_DATETIME") < cut), prospects.where(F.col("synced_at") < cut),
            web.where(F.col("received_at") < cut))


def lead_sanitized_two_runs(spark: SparkSession, root: str) -> DataFrame:
    """Two runs of the sanitized model: mid-2024 extracts, then full extracts against the first output."""
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    store = job_store(spark, "sanitized_lead_two_runs")
    first = sanitized_leads(*arrived_before_first_run(landing, prospects, web), users, run=FIRST_RUN)
    target = store.write("sanitized_lead", first.drop("change_type"))
    second = sanitized_leads(landing, prospects, web, users, target=target, run=DEFAULT_RUN)
    return second


_SANITIZED_SELECT = """
  SELECT 'sfdc' AS source_system_name, l.ID AS source_system_record_id, l.ID AS crm_lead_id, l.EMAIL AS email,
         l.FIRSTNAME AS first_name, l.LASTNAME AS last_name, l.COMPANY AS company, l.COUNTRY AS country,
         l.LEADSOURCE AS lead_source, l.STATUS AS lead_status, l.ANNUALREVENUE AS annual_revenue_text,
         l.OWNERID AS owner_id, u.full_name AS owner_name, l.SFK_RECORD_UPDATE_DT AS record_updated_at
  FROM leads l LEFT JOIN crm_users u ON u.user_id = l.OWNERID
  UNION ALL
  SELECT 'mkt', CAST(prospect_id AS VARCHAR), crm_lead_fid, email, first_name, last_name, company, country,
         NULL, NULL, annual_revenue, NULL, NULL, updated_at
  FROM prospects WHERE NOT coalesce(is_deleted, false)
  UNION ALL
  SELECT 'web', CAST(submission_id AS VARCHAR), lead_id, email, first_name, last_name, company, country,
         utm_source, NULL, NULL, NULL, NULL, submitted_at
  FROM web"""


def sanitized_rows_sql(cut: str | None, suffix: str = "") -> str:
    lw = f"WHERE LOAD_DATETIME < TIMESTAMP '{cut}'" if cut else ""
    pw = f"WHERE synced_at < TIMESTAMP '{cut}'" if cut else ""
    ww = f"WHERE received_at < TIMESTAMP '{cut}'" if cut else ""
    select = (_SANITIZED_SELECT.replace("FROM leads", f"FROM leads{suffix}")
              .replace("FROM prospects", f"FROM prospects{suffix}").replace("FROM web", f"FROM web{suffix}"))
    return f"""
  leads{suffix} AS (SELECT * FROM lead_landing {lw}
            QUALIFY row_number() OVER (PARTITION BY ID ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST,
                                       LOAD_DATETIME DESC NULLS LAST) = 1),
  prospects{suffix} AS (SELECT * FROM prospect_landing {pw}
                QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY updated_at DESC NULLS LAST,
                                           synced_at DESC NULLS LAST) = 1),
  web{suffix} AS (SELECT DISTINCT * FROM web_form_submissions {ww}),
  mapped{suffix} AS ({select})"""


LEAD_SANITIZED_BUILD_SQL = "WITH" + sanitized_rows_sql(None) + """
SELECT md5(source_system_name || '-' || coalesce(source_system_record_id, '<null>')) AS sanitized_lead_row_id, *,
       'run-20250101' AS sanitized_created_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS sanitized_created_date_time,
       'run-20250101' AS sanitized_updated_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS sanitized_updated_date_time,
       CAST(1 AS BIGINT) AS sanitized_record_version, 'I' AS change_type
FROM mapped"""


LEAD_SANITIZED_TWO_RUNS_SQL = "WITH" + sanitized_rows_sql("2024-07-01 00:00:00", "_first") + "," + sanitized_rows_sql(None) + """,
first_keys AS (SELECT DISTINCT md5(source_system_name || '-' || coalesce(source_system_record_id, '<null>')) AS k
               FROM mapped_first)
SELECT md5(m.source_system_name || '-' || coalesce(m.source_system_record_id, '<null>')) AS sanitized_lead_row_id, m.*,
       CASE WHEN f.k IS NULL THEN 'run-20250101' ELSE 'run-20240701' END AS sanitized_created_batch_id,
       CASE WHEN f.k IS NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE TIMESTAMP '2024-07-01 00:00:00' END
         AS sanitized_created_date_time,
       'run-20250101' AS sanitized_updated_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS sanitized_updated_date_time,
       CAST(CASE WHEN f.k IS NULL THEN 1 ELSE 2 END AS BIGINT) AS sanitized_record_version,
       CASE WHEN f.k IS NULL THEN 'I' ELSE 'U' END AS change_type
FROM mapped m LEFT JOIN first_keys f
  ON f.k = md5(m.source_system_name || '-' || coalesce(m.source_system_record_id, '<null>'))"""


# --- conformed person -------------------------------------------------------

def _by_system(*systems: str, operator: str = "max") -> list[Tier]:
    return [Tier(s, "source_system_name", operator, i + 1) for i, s in enumerate(systems)]


CONFORMED_PERSON_SPEC = ModelSpec(
    name="conformed_person",
    zone="conformed",
    key="email_key",
    columns=[
        ColumnSpec("email_key", 1, "string", {"all": "lower(trim(sanitized.email))"}, "group by"),
        ColumnSpec("first_name", 2, "string", {"all": "first_name"}, _by_system("sfdc", "mkt", "web")),
        ColumnSpec("last_name", 3, "string", {"all": "last_name"}, _by_system("sfdc", "mkt", "web")),
        ColumnSpec("company", 4, "string", {"all": "company"}, _by_system("sfdc", "mkt", "web")),
        ColumnSpec("country", 5, "string", {"all": "country"}, _by_system("sfdc", "mkt", "web")),
        ColumnSpec("annual_revenue_text", 6, "string", {"all": "annual_revenue_text"}, _by_system("sfdc", "mkt", "web")),
        ColumnSpec("lead_status", 7, "string", {"all": "lead_status"}, _by_system("sfdc")),
        ColumnSpec("owner_id", 8, "string", {"all": "owner_id"}, _by_system("sfdc")),
        ColumnSpec("crm_lead_id", 9, "string", {"all": "sanitized.crm_lead_id"}, "max"),
        ColumnSpec("first_seen_at", 10, "timestamp_ntz", {"all": "sanitized.record_updated_at"}, "min"),
        ColumnSpec("last_seen_at", 11, "timestamp_ntz", {"all": "sanitized.record_updated_at"}, "max"),
    ],
    branches=[Branch("all", driving="sanitized")],
)


def conformed_persons(sanitized: DataFrame, target: DataFrame | None = None, run: Run = DEFAULT_RUN) -> DataFrame:
    """One row per normalized email; every field chosen by source-system precedence on its own."""
    return build_model(CONFORMED_PERSON_SPEC, {"sanitized": sanitized.alias("sanitized")}, target, run)


def lead_conformed_build(spark: SparkSession, root: str) -> DataFrame:
    """Merges the sanitized records of all systems into the conformed person table and writes it."""
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    store = job_store(spark, "conformed_person")
    sanitized = store.write("sanitized_lead", sanitized_leads(landing, prospects, web, users))
    return store.write("conformed_person", conformed_persons(sanitized))


def conformed_person_two_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs the conformed person model twice: mid-2024 extracts, then full extracts against the first output.

    The second run reads the stored first run once as its target: emails
    already merged keep their created batch and time and move to version 2
    with tag ``U``; new emails are inserts. The group of records without an
    email has a NULL key, which never matches, so it is always an insert.
    """
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    store = job_store(spark, "conformed_person_two_runs")
    early = sanitized_leads(*arrived_before_first_run(landing, prospects, web), users, run=FIRST_RUN)
    target = store.write("conformed_person", conformed_persons(early, run=FIRST_RUN).drop("change_type"))
    full = sanitized_leads(landing, prospects, web, users)
    return conformed_persons(full, target=target, run=DEFAULT_RUN)


def merge_newer_persons(sanitized: DataFrame, persons: BucketTable, run: Run) -> MergeCounts:
    """Merges anew the people with sanitized records newer than the stored table, and stores only those.

    A person is merged from all of their records, older ones included, so the row
    equals that of a full build. The stored table is read once, for the mark, the
    audit columns and the merge. Calling it again changes nothing: the same run is
    recognized, and a later one finds no newer record.
    """
    target = persons.read()
    mark = None if target is None else target.agg(F.max("last_seen_at")).first()[0]
    email = CONFORMED_PERSON_SPEC.columns[0].sources["all"].replace("sanitized.", "")
    newer = newer_groups(sanitized, email, "record_updated_at", mark)
    rows = build_model(CONFORMED_PERSON_SPEC, {"sanitized": newer.alias("sanitized")}, target, run, null_equal=True)
    return persons.merge(rows, run.batch_id)


def lead_conformed_from_sanitized_incremental(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Loads new sanitized records into the stored conformed person table.

    The table is first built from the extracts of the first run. ``folder`` is where
    the tables lie; given that of a stopped call, the job goes on from there.
    """
    landing, prospects, web, users = inputs(spark, root, "lead_landing", "prospect_landing",
                                            "web_form_submissions", "crm_users")
    store = TableStore(spark, folder) if folder else job_store(spark, "conformed_person_incremental")
    persons = BucketTable(store, "conformed_person", ["email_key"], null_equal=True)
    if not persons.finished(FIRST_RUN.batch_id):
        early = sanitized_leads(*arrived_before_first_run(landing, prospects, web), users, run=FIRST_RUN)
        persons.merge(conformed_persons(early, run=FIRST_RUN), FIRST_RUN.batch_id)
    if not persons.finished(DEFAULT_RUN.batch_id):
        sanitized = store.write("sanitized_lead", sanitized_leads(landing, prospects, web, users))
        merge_newer_persons(sanitized, persons, DEFAULT_RUN)
    return persons.read()


def _tiered(col: str, systems=("sfdc", "mkt", "web")) -> str:
    parts = [f"max({col}) FILTER (WHERE source_system_name = '{s}')" for s in systems]
    return f"coalesce({', '.join(parts)})" if len(parts) > 1 else parts[0]


LEAD_CONFORMED_BUILD_SQL = "WITH" + sanitized_rows_sql(None) + f"""
SELECT lower(trim(email)) AS email_key,
       {_tiered('first_name')} AS first_name, {_tiered('last_name')} AS last_name,
       {_tiered('company')} AS company, {_tiered('country')} AS country,
       {_tiered('annual_revenue_text')} AS annual_revenue_text,
       {_tiered('lead_status', ('sfdc',))} AS lead_status, {_tiered('owner_id', ('sfdc',))} AS owner_id,
       max(crm_lead_id) AS crm_lead_id, min(record_updated_at) AS first_seen_at, max(record_updated_at) AS last_seen_at,
       'run-20250101' AS conformed_created_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS conformed_created_date_time,
       'run-20250101' AS conformed_updated_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS conformed_updated_date_time,
       CAST(1 AS BIGINT) AS conformed_record_version, 'I' AS change_type
FROM mapped GROUP BY 1"""


# --- enriched lead (mapped zone, key from a mapped column) -------------------

ENRICHED_LEAD_SPEC = ModelSpec(
    name="enriched_lead",
    zone="enriched",
    key="lead_id",
    columns=[
        ColumnSpec("lead_id", 1, "string", {"sfdc": "leads.ID"}),
        ColumnSpec("owner_id", 2, "string", {"sfdc": "leads.OWNERID"}),
        ColumnSpec("owner_name", 3, "string", {"sfdc": "owner.full_name"}),
        ColumnSpec("owner_manager_id", 4, "string", {"sfdc": "owner.manager_id"}),
        ColumnSpec("creator_name", 5, "string", {"sfdc": "creator.full_name"}),
        ColumnSpec("country_raw", 6, "string", {"sfdc": "leads.COUNTRY"}),
        ColumnSpec("country_iso2", 7, "string", {"sfdc": "country.iso2"}),
        ColumnSpec("country_region", 8, "string", {"sfdc": "country.sales_region"}),
        ColumnSpec("lead_status", 9, "string", {"sfdc": "leads.STATUS"}),
        ColumnSpec("landing_updated_date_time", 10, "timestamp_ntz", {"sfdc": "leads.landing_updated_date_time"}),
    ],
    branches=[Branch("sfdc", driving="leads", lookups=[
        Lookup("users", "owner", "owner.user_id = leads.OWNERID", "LEFT JOIN"),
        Lookup("users", "creator", "creator.user_id = leads.CREATEDBYID", "LEFT JOIN"),
        Lookup("countries", "country", "country.country_name = leads.COUNTRY", "LEFT JOIN"),
    ])],
)


def enriched_leads(landing: DataFrame, users: DataFrame, countries: DataFrame,
                   target: DataFrame | None = None, run: Run = DEFAULT_RUN) -> DataFrame:
    """Latest leads with owner, creator and country lookups and zone audit columns."""
    bound = named_inputs({
        "leads": stage_leads(landing).where(F.col("ID").isNotNull()),
        "users": users,
        "countries": countries,
    })
    return build_model(ENRICHED_LEAD_SPEC, bound, target, run)


def lead_enriched_build(spark: SparkSession, root: str) -> DataFrame:
    """Builds and writes the enriched lead table."""
    landing, users, countries = inputs(spark, root, "lead_landing", "crm_users", "country_lookup")
    return job_store(spark, "enriched_lead").write("enriched_lead", enriched_leads(landing, users, countries))


LEAD_ENRICHED_BUILD_SQL = "WITH" + oracle.LEAD_STAGING_CTE + """
SELECT l.ID AS lead_id, l.OWNERID AS owner_id, o.full_name AS owner_name, o.manager_id AS owner_manager_id,
       c.full_name AS creator_name, l.COUNTRY AS country_raw, k.iso2 AS country_iso2,
       k.sales_region AS country_region, l.STATUS AS lead_status, l.landing_updated_date_time,
       'run-20250101' AS enriched_created_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS enriched_created_date_time,
       'run-20250101' AS enriched_updated_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS enriched_updated_date_time,
       CAST(1 AS BIGINT) AS enriched_record_version, 'I' AS change_type
FROM lead_staging l LEFT JOIN crm_users o ON o.user_id = l.OWNERID
LEFT JOIN crm_users c ON c.user_id = l.CREATEDBYID LEFT JOIN country_lookup k ON k.country_name = l.COUNTRY
WHERE l.ID IS NOT NULL"""


CONFORMED_PERSON_TWO_RUNS_SQL = "WITH" + sanitized_rows_sql("2024-07-01 00:00:00", "_first") + "," + sanitized_rows_sql(None) + """,
first_keys AS (SELECT DISTINCT lower(trim(email)) AS k FROM mapped_first)
SELECT lower(trim(m.email)) AS email_key,
       """ + _tiered("m.first_name").replace("source_system_name", "m.source_system_name") + """ AS first_name,
       """ + _tiered("m.last_name").replace("source_system_name", "m.source_system_name") + """ AS last_name,
       """ + _tiered("m.company").replace("source_system_name", "m.source_system_name") + """ AS company,
       """ + _tiered("m.country").replace("source_system_name", "m.source_system_name") + """ AS country,
       """ + _tiered("m.annual_revenue_text").replace("source_system_name", "m.source_system_name") + """
         AS annual_revenue_text,
       """ + _tiered("m.lead_status", ("sfdc",)).replace("source_system_name", "m.source_system_name") + """
         AS lead_status,
       """ + _tiered("m.owner_id", ("sfdc",)).replace("source_system_name", "m.source_system_name") + """ AS owner_id,
       max(m.crm_lead_id) AS crm_lead_id, min(m.record_updated_at) AS first_seen_at,
       max(m.record_updated_at) AS last_seen_at,
       CASE WHEN bool_or(f.k IS NOT NULL) THEN 'run-20240701' ELSE 'run-20250101' END
         AS conformed_created_batch_id,
       CASE WHEN bool_or(f.k IS NOT NULL) THEN TIMESTAMP '2024-07-01 00:00:00'
            ELSE TIMESTAMP '2025-01-01 00:00:00' END AS conformed_created_date_time,
       'run-20250101' AS conformed_updated_batch_id, TIMESTAMP '2025-01-01 00:00:00' AS conformed_updated_date_time,
       CAST(CASE WHEN bool_or(f.k IS NOT NULL) THEN 2 ELSE 1 END AS BIGINT) AS conformed_record_version,
       CASE WHEN bool_or(f.k IS NOT NULL) THEN 'U' ELSE 'I' END AS change_type
FROM mapped m LEFT JOIN first_keys f ON f.k = lower(trim(m.email))
GROUP BY 1"""


def person_rows_sql(mapped: str) -> str:
    return f"""SELECT lower(trim(email)) AS email_key,
       {_tiered('first_name')} AS first_name, {_tiered('last_name')} AS last_name,
       {_tiered('company')} AS company, {_tiered('country')} AS country,
       {_tiered('annual_revenue_text')} AS annual_revenue_text,
       {_tiered('lead_status', ('sfdc',))} AS lead_status, {_tiered('owner_id', ('sfdc',))} AS owner_id,
       max(crm_lead_id) AS crm_lead_id, min(record_updated_at) AS first_seen_at, max(record_updated_at) AS last_seen_at
FROM {mapped} GROUP BY 1"""


LEAD_CONFORMED_FROM_SANITIZED_INCREMENTAL_SQL = (
    "WITH" + sanitized_rows_sql("2024-07-01 00:00:00", "_first") + "," + sanitized_rows_sql(None) + f""",
target AS ({person_rows_sql("mapped_first")}),
built AS ({person_rows_sql("mapped")}),
batch AS (SELECT b.*, EXISTS (SELECT 1 FROM target t WHERE t.email_key IS NOT DISTINCT FROM b.email_key) AS known
          FROM built b WHERE last_seen_at > (SELECT max(last_seen_at) FROM target))
SELECT t.*, 'run-20240701' AS conformed_created_batch_id, TIMESTAMP '2024-07-01 00:00:00' AS conformed_created_date_time,
       'run-20240701' AS conformed_updated_batch_id, TIMESTAMP '2024-07-01 00:00:00' AS conformed_updated_date_time,
       CAST(1 AS BIGINT) AS conformed_record_version
FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE t.email_key IS NOT DISTINCT FROM b.email_key)
UNION ALL
SELECT b.* EXCLUDE (known), CASE WHEN known THEN 'run-20240701' ELSE 'run-20250101' END,
       CASE WHEN known THEN TIMESTAMP '2024-07-01 00:00:00' ELSE TIMESTAMP '2025-01-01 00:00:00' END,
       'run-20250101', TIMESTAMP '2025-01-01 00:00:00', CASE WHEN known THEN 2 ELSE 1 END
FROM batch b""")
