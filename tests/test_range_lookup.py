"""Range lookups equal the plain join on the same condition and plan no nested loop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import range_lookup
from strata.plans.models import source_branch
from strata.plans.spec import Branch, ColumnSpec, Lookup
from strata.sources.tables import named_inputs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sides(spark):
    """Values in a dense and a wide part, with ties and gaps; ranges from a point to all values."""
    values = spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE CAST(pow(id, 1.7) % 9973 AS DECIMAL(12,2)) END AS v")
    ranges = spark.range(300).selectExpr(
        "id AS band", "CASE WHEN id % 50 = 1 THEN NULL ELSE CAST(id * 37 % 9000 AS DECIMAL(12,2)) END AS lo",
        "CASE WHEN id % 50 = 2 THEN NULL WHEN id % 7 = 0 THEN id * 37 % 9000 WHEN id % 11 = 0 THEN 9000 WHEN id % 13 = 0 THEN -1 "
        "ELSE id * 37 % 9000 + id END AS hi")
    return values, ranges


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("kind", ["number", "date", "time"])
def test_equals_the_plain_join(spark, sides, how, kind):
    form = {"number": "{0}", "date": "date_add(DATE'2020-01-01', CAST({0} AS INT))",
            "time": "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, {0} * 1000)"}[kind]
    values = sides[0].withColumn("v", F.expr(form.format("v")))
    ranges = sides[1].withColumns({c: F.expr(form.format(c)) for c in ("lo", "hi")})
    got = range_lookup(values, ranges, "v", "lo", "hi", on="id % 5 <> band % 5", how=how, bins=64)
    rule = "(lo IS NULL OR v >= lo) AND (hi IS NULL OR v <= hi) AND v IS NOT NULL AND id % 5 <> band % 5"
    if how == "inner":
        rule += " AND (lo IS NULL OR hi IS NULL OR lo <= hi)"
    expected = values.join(ranges, F.expr(rule), how)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert "NestedLoop" not in plan(got) and "Cartesian" not in plan(got)


def test_no_values_or_no_ranges(sides):
    values, ranges = sides
    assert range_lookup(values.limit(0), ranges, "v", "lo", "hi").collect() == []
    assert range_lookup(values, ranges.limit(0), "v", "lo", "hi").count() == values.count()


def test_a_model_looks_up_bands(spark):
    leads = spark.createDataFrame([("a", 5), ("b", 50), ("c", None)], "ID string, employees int")
    bands = spark.createDataFrame([("small", 0, 9), ("large", 10, None)], "name string, least int, most int")
    branch = Branch("sfdc", "leads", lookups=[
        Lookup("bands", "band", None, "LEFT JOIN", within=("leads.employees", "band.least", "band.most"))])
    columns = [ColumnSpec("lead_id", 1, "string", {"sfdc": "leads.ID"}), ColumnSpec("size", 2, "string", {"sfdc": "band.name"})]
    got = source_branch(named_inputs({"leads": leads, "bands": bands}), branch, columns)
    assert sorted(map(tuple, got.collect())) == [("a", "small"), ("b", "large"), ("c", None)]
