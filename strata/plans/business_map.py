"""Full-width staged leads under the business names of the conformed lead table.

Staging keeps every column of the full extract. The business map is a model of its own
on top of it: it reads the stored staging table by name, so any conformed column with a
source in the extract is filled, and the conformed load can take its rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.keys import surrogate_key
from strata.functions.numbers import round_plain_decimal
from strata.operators.projection import apply_contract
from strata.plans.common import inputs, job_store
from strata.plans.people import OWNER_HIERARCHY_LEVELS_SQL, hierarchy_levels
from strata.plans.staging import staging_model
from strata.sources.sinks import register_table
from strata.sources.tables import model_scan

#: Conformed column and the extract column that it copies.
BUSINESS_COLUMNS = {
    "lead_id": "ID",
    "source_system_created_by_id": "CREATEDBYID",
    "source_system_created_date": "CREATEDDATE",
    "source_system_updated_by_id": "LASTMODIFIEDBYID",
    "source_system_updated_date": "LASTMODIFIEDDATE",
    "region": "REGION__C",
    "sales_person_id": "SALESPERSON__C",
    "converted_account_id": "CONVERTEDACCOUNTID",
    "owner_source_id": "OWNERID",
    "owner_id": "OWNERID",
    "lead_status": "STATUS",
    "isdeleted": "ISDELETED",
    "country": "COUNTRY",
    "isconverted": "ISCONVERTED",
    "mal_date": "MALDATE__C",
    "new_mql_date": "MQLDATE__C",
    "sal_date": "SALDATE__C",
    "converted_date": "CONVERTEDDATE",
    "lead_last_modified_date": "LASTMODIFIEDDATE",
    "lead_last_source_update_date": "SFK_RECORD_UPDATE_DT",
    "duns_number": "DNBCONNECTDUNS__C",
    "last_activity_date": "LASTACTIVITYDATE",
    "lead_source": "LEADSOURCE",
    "created_by_source_id": "CREATEDBYID",
    "channel_partner": "CHANNELPARTNERACCOUNT__C",
    "channel_partner_type": "CHANNELPARTNERTYPE__C",
    "leader_segment": "LEADERSEGMENT__C",
    "sub_segment": "SUBSEGMENT__C",
    "strategic_segment": "STRATEGICSEGMENT__C",
    "landing_updated_date_time": "landing_updated_date_time",
}


def stage_full_leads(landing: DataFrame) -> DataFrame:
    """The latest version of each lead in all columns of the extract, with lineage; NULL IDs share one row.

    ``SYSTEMMODSTAMP`` tells versions with equal times apart: only copies are equal in it.
    """
    return staging_model(landing, landing.columns, "sfdc", "salesforce_lead", "ID", "SFK_RECORD_UPDATE_DT", "LOAD_DATETIME",
                         then_by=["SYSTEMMODSTAMP"])


def lead_full_width_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stages the full-width lead extract and stores the staging table."""
    (landing,) = inputs(spark, root, "lead_landing_full")
    return job_store(spark, "lead_full_width").write("staging_lead_full", stage_full_leads(landing))


def business_map(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Staged leads under the columns of the conformed contract; those without a source are NULL."""
    levels = hierarchy_levels(users).select(F.col("user_id").alias("__uid"), F.col("level_4_manager_name").alias("__manager"))
    filled = {name: F.col(source) for name, source in BUSINESS_COLUMNS.items()} | {
        "annual_revenue": round_plain_decimal("ANNUALREVENUE"),
        "owner_l4_manager": F.col("__manager"),
        "sales_lead_row_id": surrogate_key(F.lit("sfdc"), "ID"),
    }
    named = staged.join(levels, staged["OWNERID"] == levels["__uid"], "left").select(
        *[filled.get(name, F.lit(None).cast(kind or "string")).alias(name) for name, kind in schemas.CONFORMED_LEAD_CONTRACT])
    return apply_contract(named, schemas.CONFORMED_LEAD_CONTRACT)


def lead_business_map_build(spark: SparkSession, root: str) -> DataFrame:
    """Stores the full-width staging table and, from it by name, the mapped model that feeds the conformed leads."""
    landing, users = inputs(spark, root, "lead_landing_full", "crm_users")
    store = job_store(spark, "sales_lead_map")
    store.write("staging_lead_full", stage_full_leads(landing))
    register_table(spark, "staging_lead_full", store.location("staging_lead_full"))
    store.write("sales_lead_map", business_map(model_scan(spark, "staging_lead_full"), users))
    register_table(spark, "sales_lead_map", store.location("sales_lead_map"))
    return model_scan(spark, "sales_lead_map")


_STAGED = """SELECT *, 'sfdc' AS source_system_name, 'salesforce_lead' AS source_system_primary_table_name,
       ID AS source_system_primary_key, SFK_RECORD_UPDATE_DT AS landing_updated_date_time, CAST(1 AS BIGINT) AS rnk
FROM lead_landing_full
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST, LOAD_DATETIME DESC NULLS LAST,
                           SYSTEMMODSTAMP DESC) = 1"""

LEAD_FULL_WIDTH_STAGING_SQL = _STAGED


def _source_sql(name: str, kind: str | None) -> str:
    special = {
        "annual_revenue": "CASE WHEN regexp_matches(trim(ANNUALREVENUE), '^-?[0-9]+(\\.[0-9]+)?$') "
                          "THEN round(CAST(trim(ANNUALREVENUE) AS DECIMAL(38,10)), 0) END",
        "owner_l4_manager": "h.level_4_manager_name",
        "sales_lead_row_id": "md5('sfdc-' || coalesce(ID, '<null>'))",
    }
    sql_type = (kind or "string").replace("string", "VARCHAR").replace("timestamp_ntz", "TIMESTAMP")
    return f"CAST({special.get(name) or BUSINESS_COLUMNS.get(name, 'NULL')} AS {sql_type}) AS {name}"


LEAD_BUSINESS_MAP_BUILD_SQL = f"""WITH staged AS ({_STAGED}), h AS ({OWNER_HIERARCHY_LEVELS_SQL})
SELECT {", ".join(_source_sql(*c) for c in schemas.CONFORMED_LEAD_CONTRACT)}
FROM staged LEFT JOIN h ON h.user_id = staged.OWNERID"""
