"""Declared schemas of the lead warehouse tables.

Nothing is inferred: extracts are read under these types, and a file whose
columns do not cast to them fails the read.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# CRM lead extract, in landing order (the columns the extract carries).
LANDING_DDL = """
ID string, ISDELETED boolean, SALUTATION string, FIRSTNAME string, LASTNAME string,
COMPANY string, CITY string, COUNTRY string, LATITUDE decimal(38,16), LONGITUDE decimal(38,16),
PHONE string, EMAIL string, DESCRIPTION string, LEADSOURCE string, STATUS string,
INDUSTRY string, RATING string, CURRENCYISOCODE string, ANNUALREVENUE string,
NUMBEROFEMPLOYEES decimal(38,0), OWNERID string, ISCONVERTED boolean, CONVERTEDDATE timestamp_ntz,
CONVERTEDACCOUNTID string, CREATEDDATE timestamp_ntz, CREATEDBYID string,
LASTMODIFIEDDATE timestamp_ntz, LASTMODIFIEDBYID string, LASTACTIVITYDATE timestamp_ntz,
PI__SCORE__C decimal(38,16), PI__GRADE__C string, PI__UTM_SOURCE__C string,
MALDATE__C timestamp_ntz, MQLDATE__C timestamp_ntz, SALDATE__C timestamp_ntz,
LEADERSEGMENT__C string, SUBSEGMENT__C string, STRATEGICSEGMENT__C string,
DUNS_NUMBER__C string, ANNUAL_SALES__C string, SALES_PERSON__C string,
CHANNELPARTNERACCOUNT__C string, PARTITION_YEAR decimal(38,0), PARTITION_MONTH decimal(38,0),
PARTITION_DAY decimal(38,0), LOAD_DATETIME timestamp_ntz, SFK_RECORD_CREATE_DT timestamp_ntz,
SFK_RECORD_UPDATE_DT timestamp_ntz, INPUT_FILE_NAME string, IS_ACTIVE string
"""

PROSPECT_DDL = """
prospect_id bigint, email string, first_name string, last_name string, company string,
country string, job_title string, score bigint, grade string, crm_lead_fid string,
annual_revenue string, campaign string, utm_source string, opted_out boolean,
is_deleted boolean, created_at timestamp_ntz, updated_at timestamp_ntz, synced_at timestamp_ntz
"""

WEB_FORM_DDL = """
submission_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, form_name string,
page_url string, email string, first_name string, last_name string, company string,
country string, utm_source string, utm_campaign string, lead_id string, prospect_id bigint,
payload string
"""

CORRECTIONS_DDL = """
ID string, STATUS string, LEADSOURCE string, COUNTRY string, ANNUALREVENUE string,
EMAIL string, OWNERID string, CORRECTED_AT timestamp_ntz, CORRECTED_BY string, REASON string
"""

CRM_USERS_DDL = """
user_id string, full_name string, email string, user_role string, sales_region string,
manager_id string, l4_manager_name string, leader_segment string, is_active boolean,
created_date timestamp_ntz
"""

COUNTRY_LOOKUP_DDL = """
country_name string, iso2 string, sales_region string, sub_region string, is_canonical boolean
"""

# The conformed lead contract: 38 business columns in stored order, keyed on
# sales_lead_row_id. A type of None passes the column through uncast.
CONFORMED_LEAD_CONTRACT: list[tuple[str, str | None]] = [
    ("lead_id", "string"),
    ("source_system_created_by_id", "string"),
    ("source_system_created_date", "timestamp_ntz"),
    ("source_system_updated_by_id", "string"),
    ("source_system_updated_date", "timestamp_ntz"),
    ("lead_source_id", "string"),
    ("region", "string"),
    ("converted_account_source_id", "string"),
    ("sales_person_id", "string"),
    ("converted_account_id", "string"),
    ("owner_source_id", "string"),
    ("owner_id", "string"),
    ("lead_status", "string"),
    ("isdeleted", "boolean"),
    ("country", "string"),
    ("isconverted", "boolean"),
    ("mal_date", "timestamp_ntz"),
    ("new_mql_date", "timestamp_ntz"),
    ("sal_date", "timestamp_ntz"),
    ("converted_date", "timestamp_ntz"),
    ("lead_type", "string"),
    ("lead_last_modified_date", "timestamp_ntz"),
    ("lead_last_source_update_date", "timestamp_ntz"),
    ("annual_sales", "decimal(38,0)"),
    ("annual_revenue", "decimal(38,0)"),
    ("duns_number", "string"),
    ("last_activity_date", "timestamp_ntz"),
    ("lead_source", "string"),
    ("lead_source_name", "string"),
    ("created_by_source_id", "string"),
    ("channel_partner", "string"),
    ("channel_partner_type", "string"),
    ("leader_segment", None),
    ("sub_segment", None),
    ("strategic_segment", None),
    ("landing_updated_date_time", "timestamp_ntz"),
    ("owner_l4_manager", None),
    ("sales_lead_row_id", None),
]

# Curated consumer view of the conformed lead table: (output name, source column).
CURATED_LEAD_COLUMNS: list[tuple[str, str]] = [
    ("gdw_lead_id", "lead_id"),
    ("lead_type", "lead_type"),
    ("lead_created_date", "source_system_created_date"),
    ("lead_last_modified_date", "lead_last_modified_date"),
    ("lead_last_source_update_date", "lead_last_source_update_date"),
    ("lead_source_id", "lead_source_id"),
    ("annual_sales", "annual_sales"),
    ("annual_revenue", "annual_revenue"),
    ("duns_number", "duns_number"),
    ("last_activity_date", "last_activity_date"),
    ("lead_source", "lead_source"),
    ("lead_source_name", "lead_source_name"),
    ("region", "region"),
    ("converted_account_source_id", "converted_account_source_id"),
    ("sales_person_id", "sales_person_id"),
    ("converted_account_id", "converted_account_id"),
    ("owner_source_id", "owner_source_id"),
    ("owner_id", "owner_id"),
    ("created_by_source_id", "created_by_source_id"),
    ("created_by_id", "source_system_created_by_id"),
    ("lead_status", "lead_status"),
    ("isdeleted", "isdeleted"),
    ("country", "country"),
    ("isconverted", "isconverted"),
    ("channel_partner", "channel_partner"),
    ("partner_type", "channel_partner_type"),
    ("sub_segment", "sub_segment"),
    ("strategic_segment", "strategic_segment"),
    ("mal_date", "mal_date"),
    ("new_mql_date", "new_mql_date"),
    ("sal_date", "sal_date"),
    ("converted_date", "converted_date"),
    ("owner_l4_manager", "owner_l4_manager"),
    ("leader_segment", "leader_segment"),
]

CLOSED_STATUSES = ("Closed - Converted", "Closed - Not Converted")


_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}
_DECIMAL = re.compile(r"^decimal\((\d+),(\d+)\)$")


def spark_type(name: str) -> DataType:
    """The Spark type of a simple type name such as ``string`` or ``decimal(38,0)``."""
    name = name.strip().lower()
    match = _DECIMAL.match(name)
    if match:
        return DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[name]


def schema(ddl: str) -> StructType:
    """A nullable StructType from ``name type, name type, ...``."""
    fields = []
    for part in re.split(r",(?![^(]*\))", " ".join(ddl.split())):
        name, dtype = part.strip().split(" ", 1)
        fields.append(StructField(name, spark_type(dtype), True))
    return StructType(fields)


LANDING_SCHEMA = schema(LANDING_DDL)
PROSPECT_SCHEMA = schema(PROSPECT_DDL)
WEB_FORM_SCHEMA = schema(WEB_FORM_DDL)
CORRECTIONS_SCHEMA = schema(CORRECTIONS_DDL)
CRM_USERS_SCHEMA = schema(CRM_USERS_DDL)
COUNTRY_LOOKUP_SCHEMA = schema(COUNTRY_LOOKUP_DDL)
