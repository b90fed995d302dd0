"""The full-width lead models and the delivery report, against their SQL and over several micro-batches."""

from __future__ import annotations

from strata.plans import business_map
from strata.streaming import deliveries
from tests.conftest import assert_same_rows


def test_full_width_staging(spark, sf001, duck):
    assert_same_rows(business_map.lead_full_width_staging(spark, sf001), business_map.LEAD_FULL_WIDTH_STAGING_SQL, duck)


def test_business_map(spark, sf001, duck):
    assert_same_rows(business_map.lead_business_map_build(spark, sf001), business_map.LEAD_BUSINESS_MAP_BUILD_SQL, duck)


def test_deliveries(spark, sf001, duck, tmp_path):
    expected = deliveries.WEB_FORM_STREAM_WATERMARK_LIMITS_SQL
    assert_same_rows(deliveries.web_form_stream_watermark_limits(spark, sf001), expected, duck)
    # The same rows in files that part the copies of a submission; the second call finds only what came since.
    web = spark.read.parquet(f"{sf001}/web_form_submissions.parquet")
    part, landed, base = "pmod(xxhash64(monotonically_increasing_id()), 2)", f"{tmp_path}/web_form_submissions.parquet", f"{tmp_path}/state"
    halves = web.repartition(3).selectExpr("*", f"{part} AS half").persist()
    for half in (0, 1):
        halves.where(f"half = {half}").drop("half").write.mode("append").parquet(landed)
        got = deliveries.web_form_stream_watermark_limits(spark, str(tmp_path), max_files=2, folder=base)
    assert_same_rows(got, expected, duck)
    halves.unpersist()
