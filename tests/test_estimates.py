"""Approximations within their error bounds, exact brute-force checks, seeded samples and the model."""

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.numbers import parse_revenue
from strata.plans import estimates, propensity
from strata.plans.staging import LANDING_COLUMNS, current_leads
from strata.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_suppression_matches_sql(spark, duck, sf001):
    assert_same_rows(estimates.email_suppression_list(spark, sf001), estimates.EMAIL_SUPPRESSION_LIST_SQL, duck)


def test_distinct_leads_within_bound(spark, duck, sf001):
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_leads_monthly(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck.sql(estimates.APPROX_DISTINCT_LEADS_MONTHLY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.15 * n


def test_revenue_quantiles_rank_error(spark, sf001):
    landing = read_table(spark, sf001, "lead_landing")
    lookup = read_table(spark, sf001, "country_lookup")
    got = {r["sales_region"]: r for r in estimates.approx_revenue_quantiles(spark, sf001).collect()}
    leads = current_leads(landing, include_deleted=False).withColumn("r", parse_revenue("ANNUALREVENUE"))
    vals = estimates.region_of_country(
        leads.where(F.col("r.parse_status").isin("ok", "millions")), lookup).select(
        "sales_region", F.col("r.annual_revenue").cast("double").alias("v")).collect()
    groups = defaultdict(list)
    for r in vals:
        groups[r["sales_region"]].append(r["v"])
    assert got.keys() == groups.keys()
    for region, values in groups.items():
        n = len(values)
        assert got[region]["leads_with_revenue"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            v = got[region][col]
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= max(1, 0.01 * n)


def test_top_companies_error(spark, sf001):
    web = read_table(spark, sf001, "web_form_submissions").dropDuplicates(["submission_id"])
    keys = [r[0] for r in web.select(F.lower(F.trim("company"))).collect() if r[0]]
    exact = Counter(keys)
    n = len(keys)
    got = {r[0]: r[1] for r in estimates.approx_top_companies(spark, sf001).collect()}
    assert len(got) <= 20
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for k, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert k in got


def test_review_sample_counts_and_seed(spark, sf001):
    a = estimates.review_sample_per_country(spark, sf001, seed=1).collect()
    b = estimates.review_sample_per_country(spark, sf001, seed=1).collect()
    c = estimates.review_sample_per_country(spark, sf001, seed=2).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
    landing = read_table(spark, sf001, "lead_landing")
    lookup = read_table(spark, sf001, "country_lookup")
    from strata.plans.reports import standardize_country
    std = standardize_country(current_leads(landing, include_deleted=False), lookup).collect()
    groups = defaultdict(set)
    for r in std:
        iso = "??" if r["match_type"] in ("missing", "none") else r["country_iso2"]
        groups[iso].add(r["lead_id"])
    picked = defaultdict(list)
    for r in a:
        picked[r["country_iso2"]].append(r["lead_id"])
    assert picked.keys() == groups.keys()
    for iso, members in groups.items():
        assert len(picked[iso]) == len(set(picked[iso])) == min(50, len(members))
        assert set(picked[iso]) <= members


def _grams(name):
    return {name} if len(name) < 3 else {name[i:i + 3] for i in range(len(name) - 2)}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_fuzzy_pairs_equal_brute_force(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landing = read_table(spark, root, "lead_landing")
    lookup = read_table(spark, root, "country_lookup")
    leads = current_leads(landing, include_deleted=False)
    from strata.plans.reports import standardize_country
    std = {r["lead_id"]: r["country_iso2"] for r in standardize_country(leads, lookup).collect()
           if r["country_iso2"] is not None}

    names = {r["ID"]: _collapse(r["COMPANY"]) for r in leads.collect()}
    by_country = defaultdict(list)
    for lead, iso in std.items():
        by_country[iso].append(lead)
    expected = set()
    for iso, ids in by_country.items():
        for x, y in itertools.combinations(sorted(ids), 2):
            gx, gy = _grams(names[x]), _grams(names[y])
            if len(gx & gy) / len(gx | gy) >= 0.8:
                expected.add((x, y))
    got = {(r[0], r[1]): r[3] for r in estimates.fuzzy_company_pairs(leads, lookup).collect()}
    assert set(got) == expected
    for (x, y), sim in got.items():
        gx, gy = _grams(names[x]), _grams(names[y])
        assert abs(sim - len(gx & gy) / len(gx | gy)) < 1e-9


def _collapse(text):
    import re

    return re.sub(" +", " ", text.lower()).strip(" ")


def test_fuzzy_pairs_on_made_up_names(spark):
    # Made-up leads: near-identical company spellings, one far name, a short name, another country.
    leads = spark.createDataFrame([
        ("L1", "Acme  Logistics Ltd", "Germany", False),
        ("L2", "acme logistics ltd.", "Germany", False),
        ("L3", "Zeta Holdings", "Germany", False),
        ("L4", "Acme Logistics Ltd", "France", False),
        ("L5", "ab", "Germany", False),
        ("L6", "AB", "Germany", False),
    ], "ID string, COMPANY string, COUNTRY string, ISDELETED boolean")
    lookup = spark.createDataFrame([("Germany", "DE", "EMEA", "Western Europe", True),
                                    ("France", "FR", "EMEA", "Western Europe", True)],
                                   "country_name string, iso2 string, sales_region string, sub_region string, "
                                   "is_canonical boolean")
    got = {(r[0], r[1]) for r in estimates.fuzzy_company_pairs(leads, lookup).collect()}
    assert got == {("L1", "L2"), ("L5", "L6")}


def test_common_company_names_are_paired_without_moving_pairs(spark, capsys, monkeypatch):
    # Made-up leads: 40 of one company, 5 with another spelling of it, and two names of one and the same gram.
    names = ["Northern Mill Works"] * 40 + ["Northern Mill Works."] * 5 + ["aaa", "aaaa"]
    leads = spark.createDataFrame([(f"L{i:02}", name, "Germany") for i, name in enumerate(names)], "ID string, COMPANY string, COUNTRY string")
    lookup = spark.createDataFrame([("Germany", "DE", "EMEA")], "country_name string, iso2 string, sales_region string")
    monkeypatch.setattr(estimates, "LEADS_TOGETHER", 7, raising=False)
    pairs = estimates.fuzzy_company_pairs(leads, lookup)
    got = [(r[0], r[1]) for r in pairs.collect()]
    assert sorted(got) == [*itertools.combinations([f"L{i:02}" for i in range(45)], 2), ("L45", "L46")]
    capsys.readouterr()
    pairs.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert moved and not any("lead_id_a" in line for line in moved)


def test_anomalies_flag_volume_and_duplicates(spark):
    # Made-up loads on 40 Mondays: ten different rows each, but for one large load and one with repeated rows.
    rows = [(f"{week}-{i % 5 if week == 7 else i}", 7 * week) for week in range(40) for i in range(100 if week == 20 else 10)]
    loads = spark.createDataFrame(rows, "ID string, day int").withColumn(
        "LOAD_DATETIME", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")).cast("timestamp"))
    landing = loads.select(*(F.col(c) if c in loads.columns else F.lit(None).cast("string").alias(c) for c in LANDING_COLUMNS))
    found = {str(r["load_date"]): r for r in estimates.volume_anomalies(landing).collect()}
    assert len(found) == 40
    assert {day for day, r in found.items() if r["is_anomaly"]} == {"2024-02-19", "2024-05-20"}
    assert found["2024-02-19"]["duplicate_share"] == 0.5 and found["2024-02-19"]["rows_score"] == 0


def test_propensity_scores_open_leads(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    landing = read_table(spark, root, "lead_landing")
    _, auc, scores = propensity.fit_and_score(landing)
    assert auc >= 0.6
    rows = scores.collect()
    assert all(0.0 <= r["propensity"] <= 1.0 for r in rows)
    assert len({r["lead_id"] for r in rows}) == len(rows)


def test_saved_model_scores_the_same(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    landing = read_table(spark, sf001, "lead_landing")
    model, _, scores = propensity.fit_and_score(landing)
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    features = propensity.first_versions(landing)
    reloaded = again.transform(scores.select("lead_id").join(features, "lead_id")).select(
        "lead_id", propensity.vector_to_array("probability")[1].alias("propensity"))
    got = {r[0]: r[1] for r in reloaded.collect()}
    for r in scores.collect():
        assert abs(got[r[0]] - r[1]) < 1e-12
