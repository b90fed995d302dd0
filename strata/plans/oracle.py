"""SQL building blocks shared by the DuckDB statements of the queries.

Each query's SQL states its result over the raw input tables; these common
table expressions define the staging rows the queries start from.
"""

# Latest version of each lead ID (NULL IDs form one group), with lineage.
LEAD_STAGING_CTE = """
lead_staging AS (
  SELECT *, 'sfdc' AS source_system_name, 'salesforce_lead' AS source_system_primary_table_name,
         ID AS source_system_primary_key, SFK_RECORD_UPDATE_DT AS landing_updated_date_time,
         CAST(1 AS BIGINT) AS rnk
  FROM lead_landing
  QUALIFY row_number() OVER (PARTITION BY ID
                             ORDER BY SFK_RECORD_UPDATE_DT DESC NULLS LAST, LOAD_DATETIME DESC NULLS LAST) = 1
),
current_leads AS (
  SELECT * FROM lead_staging WHERE ID IS NOT NULL AND NOT coalesce(ISDELETED, false)
)"""

# Latest version of each prospect, with lineage.
PROSPECT_STAGING_CTE = """
prospect_staging AS (
  SELECT *, 'mkt' AS source_system_name, 'prospect' AS source_system_primary_table_name,
         CAST(prospect_id AS VARCHAR) AS source_system_primary_key,
         updated_at AS landing_updated_date_time, CAST(1 AS BIGINT) AS rnk
  FROM prospect_landing
  QUALIFY row_number() OVER (PARTITION BY prospect_id
                             ORDER BY updated_at DESC NULLS LAST, synced_at DESC NULLS LAST) = 1
)"""

# Web-form submissions, one per submission_id (retries are identical copies).
WEB_SUBMISSIONS_CTE = """
submissions AS (
  SELECT DISTINCT * FROM web_form_submissions
)"""
