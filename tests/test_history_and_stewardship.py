"""Steward corrections, status history and landing loads agree with their SQL at sf0.01."""

import pytest

from strata.plans import history, landing, stewardship
from tests.conftest import assert_same_rows

CASES = [
    (stewardship.lead_overlay_precedence, stewardship.LEAD_OVERLAY_PRECEDENCE_SQL),
    (stewardship.lead_steward_overrides, stewardship.LEAD_STEWARD_OVERRIDES_SQL),
    (stewardship.correction_asof_versions, stewardship.CORRECTION_ASOF_VERSIONS_SQL),
    (stewardship.lead_pii_erasure, stewardship.LEAD_PII_ERASURE_SQL),
    (history.lead_scd2_history, history.LEAD_SCD2_HISTORY_SQL),
    (history.lead_status_transitions, history.LEAD_STATUS_TRANSITIONS_SQL),
    (history.daily_status_snapshot, history.DAILY_STATUS_SNAPSHOT_SQL),
    (landing.landing_table_reset, landing.LANDING_TABLE_RESET_SQL),
    (landing.lead_landing_env_read, landing.LEAD_LANDING_ENV_READ_SQL),
    (landing.lead_landing_ingest, landing.LEAD_LANDING_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)


def test_bucketed_periods_equal_one_window_per_key(spark):
    import os

    from pyspark.sql import functions as F

    from strata.operators.windows import change_periods
    from strata.sources.tables import read_table

    landing = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "lead_landing")
    versions = landing.where(F.col("ID").isNotNull() & F.col("SFK_RECORD_UPDATE_DT").isNotNull()).distinct()
    order = ["SFK_RECORD_UPDATE_DT", "LOAD_DATETIME", *history.STATE]
    by_day = change_periods(versions, "ID", order, history.STATE, "SFK_RECORD_UPDATE_DT",
                            bucket=F.to_date("SFK_RECORD_UPDATE_DT"))
    whole = change_periods(versions, "ID", order, history.STATE, "SFK_RECORD_UPDATE_DT")
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, whole.collect()))


def test_periods_across_days_with_returning_state(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.operators.windows import change_periods

    t = dt.datetime(2024, 1, 1)
    # Made-up versions of one lead over four days: A, A, B (same day), A again, then NULL status twice.
    rows = [("L", t, "A"), ("L", t + dt.timedelta(hours=5), "A"), ("L", t + dt.timedelta(hours=6), "B"),
            ("L", t + dt.timedelta(days=1), "A"), ("L", t + dt.timedelta(days=2), None),
            ("L", t + dt.timedelta(days=3), None)]
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz, s string")
    got = change_periods(df, "id", ["ts", "s"], ["s"], "ts", bucket=F.to_date("ts")).orderBy("version_no").collect()
    assert [(r["version_no"], r["s"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, "A", t, t + dt.timedelta(hours=6), False),
        (2, "B", t + dt.timedelta(hours=6), t + dt.timedelta(days=1), False),
        (3, "A", t + dt.timedelta(days=1), t + dt.timedelta(days=2), False),
        (4, None, t + dt.timedelta(days=2), None, True),
    ]


def test_loading_an_extract_again_replaces_its_partitions(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from strata.sources.tables import read_table

    extract = read_table(spark, sf001, "lead_landing")
    table, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    landing.ingest(extract, table, quarantine)
    once = landing.read_landing(spark, table).count()
    landing.ingest(extract, table, quarantine)
    assert landing.read_landing(spark, table).count() == once
    one_day = extract.where(F.col("PARTITION_DAY") == 1).limit(3)
    landing.ingest(one_day, table, quarantine)
    touched = one_day.select(*landing.PARTITIONS).distinct().count()
    after = landing.read_landing(spark, table)
    kept = extract.join(one_day.select(*landing.PARTITIONS).distinct(), landing.PARTITIONS, "left_anti") \
        .where(F.col("ID").isNotNull() & F.col("PARTITION_YEAR").isNotNull() & F.col("PARTITION_MONTH").isNotNull()
               & F.col("PARTITION_DAY").isNotNull()).count()
    assert touched >= 1 and after.count() == kept + 3
    rejected = spark.read.parquet(quarantine)
    assert set(r[0] for r in rejected.select("reject_reason").distinct().collect()) <= {"missing_id", "missing_partition"}


def test_erasure_leaves_no_file_with_personal_data(spark, sf001):
    from pyspark.sql import functions as F

    from strata.sources.tables import read_table

    written = stewardship.lead_pii_erasure(spark, sf001).inputFiles()[0]
    every_version = spark.read.option("recursiveFileLookup", "true").parquet(written.rsplit("/", 3)[0])
    asked = read_table(spark, sf001, "lead_corrections").where(F.col("REASON") == stewardship.ERASURE_REASON).select("ID")
    erased = every_version.join(asked.distinct(), "ID")
    assert erased.count() > 0
    assert erased.where(F.coalesce(*[F.col(c).cast("string") for c in stewardship.PII_COLUMNS]).isNotNull()).count() == 0
