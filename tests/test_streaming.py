"""Streaming jobs: final states agree with their SQL; split arrival and restarts change nothing."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from strata.streaming import landing_stream, web_forms
from tests.conftest import TABLES, assert_same_rows

CASES = [
    (web_forms.web_form_stream_ingest, web_forms.WEB_FORM_STREAM_INGEST_SQL),
    (web_forms.web_form_hourly_counts, web_forms.WEB_FORM_HOURLY_COUNTS_SQL),
    (web_forms.burst_submitters_daily, web_forms.BURST_SUBMITTERS_DAILY_SQL),
    (web_forms.web_contact_latest, web_forms.WEB_CONTACT_LATEST_SQL),
    (web_forms.web_form_sessions, web_forms.WEB_FORM_SESSIONS_SQL),
    (web_forms.web_lead_match_stream, web_forms.WEB_LEAD_MATCH_STREAM_SQL),
    (landing_stream.landing_stream_staging, landing_stream.LANDING_STREAM_STAGING_SQL),
    (landing_stream.lead_status_live_counts, landing_stream.LEAD_STATUS_LIVE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)


@pytest.fixture(scope="module")
def split_root(sf001):
    """The sf0.01 tables with the two streamed tables cut into four arrival files each."""
    root = tempfile.mkdtemp(prefix="strata-split-")
    for t in TABLES:
        src = f"{sf001}/{t}.parquet"
        if t in ("web_form_submissions", "lead_landing"):
            table = pq.read_table(src)
            os.makedirs(f"{root}/{t}.parquet")
            step = (table.num_rows + 3) // 4
            for i in range(4):
                pq.write_table(table.slice(i * step, step), f"{root}/{t}.parquet/part-{i:02d}.parquet")
        else:
            os.symlink(src, f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_arrival_gives_same_state(spark, duck, split_root, job, sql):
    assert_same_rows(job(spark, split_root, max_files=1), sql, duck)


@pytest.fixture(scope="module")
def newest_first_root(split_root):
    """The same tables with the web submissions' files arriving in reverse order."""
    root = tempfile.mkdtemp(prefix="strata-reversed-")
    for t in TABLES:
        if t == "web_form_submissions":
            os.makedirs(f"{root}/{t}.parquet")
            for i, name in enumerate(sorted(os.listdir(f"{split_root}/{t}.parquet"), reverse=True)):
                pq.write_table(pq.ParquetFile(f"{split_root}/{t}.parquet/{name}").read(), f"{root}/{t}.parquet/{name}")
                os.utime(f"{root}/{t}.parquet/{name}", (1_700_000_000 + 60 * i,) * 2)
        else:
            os.symlink(f"{split_root}/{t}.parquet", f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_files_out_of_arrival_order_lose_nothing(spark, duck, newest_first_root, job, sql):
    assert_same_rows(job(spark, newest_first_root, max_files=1), sql, duck)


def test_payload_must_be_one_json_object(spark):
    from strata.functions.payload import parse_payload

    texts = ['{"budget": 5}', '{"budget": 5} trailing', '{"budget": 5}, {"budget": 6}', "[1]", "5", '{"budget"', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    got = [r["p"]["payload_status"] for r in df.select("i", parse_payload("payload").alias("p")).orderBy("i").collect()]
    assert got == ["ok"] + ["invalid"] * 6 + ["missing"]


def test_sessions_part_after_more_than_thirty_minutes(spark):
    rows = [(1, "a", "2024-01-01 10:00:00"), (2, "a", "2024-01-01 10:30:00"), (3, "a", "2024-01-01 11:00:00.000001")]
    df = spark.createDataFrame(rows, "submission_id long, email string, t string").selectExpr(
        "submission_id", "email", "cast(t as timestamp_ntz) AS submitted_at", "'f' AS form_name")
    assert sorted(r["submissions"] for r in web_forms.merge_sessions(web_forms.sessionize(df)).collect()) == [1, 2]


def test_ingest_restart_neither_loses_nor_duplicates(spark, duck, sf001):
    base = tempfile.mkdtemp(prefix="strata-ingest-")
    first = web_forms.run_ingest(spark, sf001, base)
    n = first.read_all("web_submissions").count()
    again = web_forms.run_ingest(spark, sf001, base)
    assert again.read_all("web_submissions").count() == n
    assert n == duck.sql("SELECT count(DISTINCT submission_id) FROM web_form_submissions").fetchall()[0][0]


@pytest.fixture(scope="module")
def odd_split_root():
    """The odd tables (NULLs, repeated rows and keys, full ties) with the lead extract cut into five files."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = tempfile.mkdtemp(prefix="strata-odd-")
    for t in TABLES:
        src = f"{odd}/{t}.parquet"
        if t == "lead_landing":
            table = pq.read_table(src)
            os.makedirs(f"{root}/{t}.parquet")
            step = (table.num_rows + 4) // 5
            for i in range(5):
                pq.write_table(table.slice(i * step, step), f"{root}/{t}.parquet/part-{i:02d}.parquet")
        else:
            os.symlink(src, f"{root}/{t}.parquet")
    return root


def test_streamed_staging_equals_batch_staging_with_ties(spark, odd_split_root):
    from strata.plans import staging

    batch = staging.lead_staging_build(spark, odd_split_root)
    streamed = landing_stream.landing_stream_staging(spark, odd_split_root, max_files=1)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_backfill_equals_batch_staging_with_ties(spark):
    from pyspark.sql import functions as F

    from strata.plans import staging
    from strata.sources.tables import read_table

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = read_table(spark, odd, "lead_landing")
    backfilled = staging.lead_day_backfill(spark, odd)
    direct = staging.stage_leads(landing.where(F.col("LOAD_DATETIME") < F.lit("2024-07-02").cast("timestamp_ntz")),
                                 settle_ties=True)
    assert sorted(map(repr, backfilled.collect())) == sorted(map(repr, direct.collect()))


@pytest.mark.parametrize("job,sql,table", [
    (web_forms.web_contact_latest, web_forms.WEB_CONTACT_LATEST_SQL, "web_form_submissions"),
    (landing_stream.lead_status_live_counts, landing_stream.LEAD_STATUS_LIVE_COUNTS_SQL, "lead_landing"),
], ids=["contacts", "status"])
def test_a_later_call_reads_only_new_files(spark, duck, sf001, tmp_path, job, sql, table):
    rows = pq.read_table(f"{sf001}/{table}.parquet")
    folder, half = tmp_path / f"{table}.parquet", rows.num_rows // 2
    folder.mkdir()
    for start in (0, half):
        pq.write_table(rows.slice(start, half + 1 if start else half), folder / f"part-{start}.parquet")
        got = job(spark, str(tmp_path), folder=str(tmp_path / "state"))
        os.truncate(folder / f"part-{start}.parquet", 0)  # reading it again would fail
    assert_same_rows(got, sql, duck)
