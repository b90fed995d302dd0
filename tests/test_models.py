"""Sanitized, conformed and enriched models and the conformed lead loads agree with their SQL."""

import pytest

from strata.plans import lead_loads, lead_tests, person_models
from tests.conftest import assert_same_rows

CASES = [
    (person_models.lead_sanitized_build, person_models.LEAD_SANITIZED_BUILD_SQL),
    (person_models.lead_sanitized_two_runs, person_models.LEAD_SANITIZED_TWO_RUNS_SQL),
    (person_models.lead_conformed_build, person_models.LEAD_CONFORMED_BUILD_SQL),
    (person_models.lead_enriched_build, person_models.LEAD_ENRICHED_BUILD_SQL),
    (person_models.conformed_person_two_runs, person_models.CONFORMED_PERSON_TWO_RUNS_SQL),
    (lead_loads.lead_conformed_incremental_load, lead_loads.LEAD_CONFORMED_INCREMENTAL_LOAD_SQL),
    (lead_loads.lead_curated_view, lead_loads.LEAD_CURATED_VIEW_SQL),
    (lead_loads.lead_full_refresh_chain, lead_loads.LEAD_FULL_REFRESH_CHAIN_SQL),
    (lead_loads.lead_incremental_restart, lead_loads.LEAD_INCREMENTAL_RESTART_SQL),
    (lead_loads.lead_schema_evolution_load, lead_loads.LEAD_SCHEMA_EVOLUTION_LOAD_SQL),
    (lead_loads.incremental_replay_by_load_day, lead_loads.INCREMENTAL_REPLAY_BY_LOAD_DAY_SQL),
    (lead_loads.lead_change_capture, lead_loads.LEAD_CHANGE_CAPTURE_SQL),
    (lead_loads.lead_late_version_repair, lead_loads.LEAD_LATE_VERSION_REPAIR_SQL),
    (lead_tests.conformed_lead_tests, lead_tests.CONFORMED_LEAD_TESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)


def test_one_pass_replay_equals_daily_loop(spark, sf001):
    one_pass = lead_loads.incremental_replay_by_load_day(spark, sf001, first_day="2024-12-10")
    loop = lead_loads.replay_loop(spark, sf001, first_day="2024-12-10")
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, loop.collect()))


def test_loads_do_not_depend_on_the_session_time_zone(spark, duck, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        out = lead_loads.lead_conformed_incremental_load(spark, sf001)
        assert_same_rows(out, lead_loads.LEAD_CONFORMED_INCREMENTAL_LOAD_SQL, duck)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_second_repair_changes_nothing(spark, sf001):
    from strata.plans.staging import stage_leads
    from strata.sources.tables import read_table

    repaired = lead_loads.lead_late_version_repair(spark, sf001)
    again = lead_loads.repair_late_versions(stage_leads(read_table(spark, sf001, "lead_landing")), repaired)
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))


def test_each_data_test_catches_its_fault(spark):
    # Made-up conformed rows: one sound, the others each with one or more faults.
    import datetime as dt
    import hashlib

    def key(lead):
        return hashlib.md5(f"sfdc-{lead}".encode()).hexdigest()

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", key("a"), "u", "Spain", t0, t1, 1), ("b", key("b"), "u", None, t0, t0, 2),
            ("b", key("b"), None, None, t0, t0, 2), (None, None, None, None, t0, t0, 1),
            ("c", "0", "queue", "spain", t1, t0, 1), (None, key("<null>"), None, None, t0, t0, 0)]
    table = spark.createDataFrame(rows, "lead_id string, sales_lead_row_id string, owner_source_id string, "
                                  "country string, conformed_created_date_time timestamp_ntz, "
                                  "conformed_updated_date_time timestamp_ntz, conformed_record_version bigint")
    failures = lead_tests.failing_rows(table, spark.createDataFrame([("u",)], "user_id string"),
                                       spark.createDataFrame([("Spain",)], "country_name string"))
    got = {r["test_name"]: r["rows_failed"] for r in lead_tests.summary(failures, len(rows)).collect()}
    assert got == {"lead_missing": 2, "key_missing": 1, "key_repeated": 2, "key_mismatch": 1, "owner_unknown": 1,
                   "country_unknown": 1, "audit_disorder": 2}
