"""Reports over the lead tables agree with their SQL statements at sf0.01."""

import pytest

from strata.plans import reports, staging
from tests.conftest import assert_same_rows

CASES = [
    (reports.conversion_rate_by_source, reports.CONVERSION_RATE_BY_SOURCE_SQL),
    (reports.lead_funnel_monthly, reports.LEAD_FUNNEL_MONTHLY_SQL),
    (reports.cohort_conversion, reports.COHORT_CONVERSION_SQL),
    (reports.lead_country_standardize, reports.LEAD_COUNTRY_STANDARDIZE_SQL),
    (reports.lead_source_region_counts, reports.LEAD_SOURCE_REGION_COUNTS_SQL),
    (reports.owner_open_workload, reports.OWNER_OPEN_WORKLOAD_SQL),
    (reports.owner_leaderboard, reports.OWNER_LEADERBOARD_SQL),
    (reports.owner_region_mismatch, reports.OWNER_REGION_MISMATCH_SQL),
    (reports.stale_open_leads, reports.STALE_OPEN_LEADS_SQL),
    (reports.conversion_time_percentiles, reports.CONVERSION_TIME_PERCENTILES_SQL),
    (reports.lead_revenue_parse, reports.LEAD_REVENUE_PARSE_SQL),
    (reports.crm_duplicate_emails, reports.CRM_DUPLICATE_EMAILS_SQL),
    (reports.load_volume_monitor, reports.LOAD_VOLUME_MONITOR_SQL),
    (reports.lead_data_quality_report, reports.LEAD_DATA_QUALITY_REPORT_SQL),
    (reports.layer_reconciliation, reports.LAYER_RECONCILIATION_SQL),
    (reports.prospect_link_validation, reports.PROSPECT_LINK_VALIDATION_SQL),
    (reports.prospect_score_movers, reports.PROSPECT_SCORE_MOVERS_SQL),
    (reports.campaign_performance, reports.CAMPAIGN_PERFORMANCE_SQL),
    (reports.web_touch_attribution, reports.WEB_TOUCH_ATTRIBUTION_SQL),
    (staging.lead_staging_build, staging.LEAD_STAGING_BUILD_SQL),
    (staging.prospect_staging_build, staging.PROSPECT_STAGING_BUILD_SQL),
    (staging.landing_exact_dedup, staging.LANDING_EXACT_DEDUP_SQL),
    (staging.lead_day_backfill, staging.LEAD_DAY_BACKFILL_SQL),
    (staging.late_arriving_versions, staging.LATE_ARRIVING_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)
