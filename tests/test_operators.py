"""Operator edge cases on small hand-built rows: ordering, survivorship, overlay, marks, audit, names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.operators.audit import Run, audit_columns, upsert
from strata.operators.projection import after_high_water_mark, apply_contract, normalize_names
from strata.operators.survivorship import Tier, merge_precedence, merge_with_overlay
from strata.operators.windows import latest_per_key, newest_first
from strata.sources.sinks import publish_view, register_table
from strata.sources.store import TableStore
from strata.sources.tables import env_scan, filter_input


def day(n):
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_latest_per_key(spark):
    rows = [("a", 1, 9, "new"), ("a", 2, 2, "working"), ("a", 2, 3, "won"), ("b", None, 5, "undated"),
            ("b", 1, 1, "new"), (None, 1, 1, "x"), (None, 2, 2, "y")]
    df = spark.createDataFrame([(k, day(u), day(l), s) for k, u, l, s in rows],
                               "id string, updated timestamp_ntz, loaded timestamp_ntz, status string")
    got = {r["id"]: r["status"] for r in latest_per_key(df, ["id"], newest_first("updated", "loaded")).collect()}
    assert got == {"a": "won", "b": "new", None: "y"}
    first = latest_per_key(df, ["id"], newest_first("updated", "loaded", nulls_first=True)).collect()
    assert {r["id"]: r["status"] for r in first}["b"] == "undated"
    assert all(r["rnk"] == 1 for r in first)


def test_latest_per_key_plans_a_partial_limit(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest_per_key(df, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


E2_ROWS = [(1, "crm", "a"), (1, "crm", "b"), (1, "erp", "z"), (2, "crm", None), (2, "erp", "c"),
           (2, "erp", "d"), (3, "web", "e")]
# Listed out of order on purpose: precedence decides, not list position.
E2_TIERS = [Tier("erp", "sys", "min", 2), Tier("crm", "sys", "max", 1)]


def test_precedence_tiers(spark):
    df = spark.createDataFrame(E2_ROWS, "pk int, sys string, email string")
    got = {r["pk"]: r["email"] for r in merge_precedence(df, ["pk"], {"email": ("email", E2_TIERS)}).collect()}
    assert got == {1: "b", 2: "c", 3: None}


def test_precedence_ignores_row_order(spark):
    df = spark.createDataFrame(E2_ROWS, "pk int, sys string, email string")
    shuffled = df.orderBy(F.rand(7)).repartition(3)
    a = merge_precedence(df, ["pk"], {"email": ("email", E2_TIERS)}).collect()
    b = merge_precedence(shuffled, ["pk"], {"email": ("email", E2_TIERS)}).collect()
    assert sorted(a) == sorted(b)


def test_overlay_precedence(spark):
    df = spark.createDataFrame(E2_ROWS, "pk int, sys string, email string")
    overlay = spark.createDataFrame([(1, "erp", None), (2, None, "q"), (3, "crm", None), (4, "crm", "r")],
                                    "pk int, sys string, email string")
    rules = {"email": ("email", E2_TIERS)}
    got = {r["pk"]: r["email"] for r in merge_with_overlay(df, overlay, "pk", ["pk"], rules).collect()}
    assert got == {1: "a", 2: "q", 3: "e"}
    empty = overlay.limit(0)
    assert sorted(merge_with_overlay(df, empty, "pk", ["pk"], rules).collect()) == sorted(
        merge_precedence(df, ["pk"], rules).collect())


def test_high_water_mark(spark):
    df = spark.createDataFrame([(day(4),), (day(5),), (day(6),), (None,)], "t timestamp_ntz")
    target = spark.createDataFrame([(day(5),), (day(1),)], "t timestamp_ntz")
    assert [r["t"] for r in after_high_water_mark(df, target, "t").collect()] == [day(6)]
    assert after_high_water_mark(df, None, "t").count() == 4
    assert after_high_water_mark(df, target.limit(0), "t").count() == 4


def test_audit_tag_and_upsert_over_two_runs(spark):
    schema = "key string, value string"
    b1 = spark.createDataFrame([("k1", "x"), ("k2", "y"), ("k3", "z")], schema)
    run1, run2 = Run("b1", dt.datetime(2024, 1, 1)), Run("b2", dt.datetime(2024, 1, 2))
    stored = upsert(None, audit_columns(b1, None, "key", "z", run1, tag=None), ["key"])
    b2 = spark.createDataFrame([("k1", "x2", "gold"), ("k2", "y", "gold"), ("k4", "w", "gold")],
                               "key string, value string, tier string")
    tagged = audit_columns(b2, stored, "key", "z", run2, tag="change_type")
    tags = {r["key"]: r["change_type"] for r in tagged.collect()}
    assert tags == {"k1": "U", "k2": "U", "k4": "I"}
    merged = upsert(stored, tagged.drop("change_type"), ["key"])
    assert merged.columns[-1] == "tier"
    got = {r["key"]: (r["value"], r["tier"], r["z_created_batch_id"], r["z_updated_batch_id"], r["z_record_version"])
           for r in merged.collect()}
    assert got == {"k1": ("x2", "gold", "b1", "b2", 2), "k2": ("y", "gold", "b1", "b2", 2),
                   "k3": ("z", None, "b1", "b1", 1), "k4": ("w", "gold", "b2", "b2", 1)}


def test_upsert_rejects_duplicate_batch_keys(spark):
    target = spark.createDataFrame([("k1", "x")], "key string, value string")
    batch = spark.createDataFrame([("k1", "a"), ("k1", "b"), (None, "c"), (None, "d")], "key string, value string")
    with pytest.raises(ValueError):
        upsert(target, batch, ["key"])
    nulls = spark.createDataFrame([(None, "c"), (None, "d")], "key string, value string")
    assert upsert(target, nulls, ["key"]).count() == 3


def test_names_casts_and_keys(spark):
    df = spark.createDataFrame([("1", "2", "3")], "`Lead ID` string, `Amount ($)` string, `MAL__C` string")
    assert normalize_names(df).columns == ["lead_id", "amount_", "mal__c"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([("1", "2")], "`a b` string, `a-b` string"))
    nums = spark.createDataFrame([("2.5",), ("-2.5",)], "v string")
    assert [r["v"] for r in apply_contract(nums, [("v", "decimal(38,0)")]).collect()] == [3, -3]
    with pytest.raises(Exception):
        apply_contract(spark.createDataFrame([("n/a",)], "v string"), [("v", "decimal(38,0)")]).collect()
    keys = spark.createDataFrame([("crm", "1"), ("crm", None), ("crm", "")], "s string, r string")
    got = [r[0] for r in keys.select(surrogate_key("s", "r")).collect()]
    assert got == ["c8448ce67cb1fc6acc251b7355e75dee", "fcddd84ddc781d3f29af30a4418d36d6",
                   "8fb679a9902e3a5f28e50a1223ac52a3"]


def test_environment_scan_and_filters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    got = env_scan(spark, "{Environment}_landing.crm.lead", "dev", bindings={"dev_landing.crm.lead": df},
                   filter_text="WHERE s = 'b'")
    assert [r["n"] for r in got.collect()] == [2]
    assert filter_input(df, "  ").count() == 2
    with pytest.raises(Exception):
        env_scan(spark, "{Environment}_landing.crm.lead", "nowhere").collect()


def test_published_view_follows_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([(1, "a")], "n int, s string"))
    register_table(spark, "strata_test_table", store.location("t"))
    view = publish_view(spark, "strata_test_view", "strata_test_table", [("number", "n")])
    assert view.columns == ["number"] and [r[0] for r in view.collect()] == [1]
    store.write("t", spark.createDataFrame([(2, "b", 0.5), (3, "c", 1.5)], "n int, s string, x double"))
    register_table(spark, "strata_test_table", store.location("t"))
    assert sorted(r[0] for r in spark.table("strata_test_view").collect()) == [2, 3]
    assert spark.table("strata_test_table").agg({"x": "sum"}).first()[0] == 2.0


def test_renamed_source_column_raises(spark, tmp_path):
    from pyspark.sql.types import StructType

    from strata.sources.tables import landing_scan

    where = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id int, state string").write.parquet(where)
    declared = StructType.fromDDL("ID int, STATUS string")
    with pytest.raises(ValueError, match="STATUS"):
        landing_scan(spark, where, declared)
    assert [tuple(r) for r in landing_scan(spark, where, declared, missing="null").collect()] == [(1, None)]


def test_derived_inputs_from_sql_and_callables(spark):
    from strata.operators.projection import derive_inputs

    base = {"orders": spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 7.0)], "cust int, price double")}
    got = derive_inputs(base, {
        "totals": "SELECT cust, sum(price) AS total FROM {orders} GROUP BY cust",
        "big": lambda b: b["totals"].where("total > 8"),
    })
    assert sorted(tuple(r) for r in got["big"].collect()) == [(1, 15.0)]


def test_target_scan_first_run_and_existing(spark, tmp_path):
    from strata.sources.tables import target_scan

    assert target_scan(spark, str(tmp_path / "absent")) is None
    where = str(tmp_path / "target")
    spark.createDataFrame([("k1",)], "key string").limit(0).write.parquet(where)
    found = target_scan(spark, where)
    assert found is not None and found.count() == 0


def test_mapping_filling_overlay_grouping_tags_and_union(spark):
    from strata.operators.audit import tag_changes
    from strata.operators.joins import overlay
    from strata.operators.projection import fill_unmapped, map_columns
    from strata.operators.setops import union_sources
    from strata.operators.survivorship import merge_group_by

    df = spark.createDataFrame([(1, "x", None), (2, "y", "b"), (None, "z", "c")], "pk int, a string, b string")
    mapped = map_columns(df, [("key", "pk"), ("upper_a", "upper(a)"), ("missing", None)], {"missing": "bigint"})
    assert mapped.dtypes == [("key", "int"), ("upper_a", "string"), ("missing", "bigint")]
    filled = fill_unmapped(df.select("pk"), {"pk": "int", "extra": "date"})
    assert filled.dtypes == [("pk", "int"), ("extra", "date")]

    fixes = spark.createDataFrame([(1, "fixed", None), (1, None, "q"), (9, "nope", "n")], "pk int, a string, b string")
    got = sorted(map(repr, overlay(df, fixes, "pk", ["a", "b"]).collect()))
    assert len(got) == 4 and "Row(pk=1, a='fixed', b=None)" in got and "Row(pk=1, a='x', b='q')" in got

    dup = df.unionByName(df)
    assert merge_group_by(dup, ["pk"]).count() == 3

    target = spark.createDataFrame([(1,), (None,)], "pk int")
    tags = {r["pk"]: r["change_type"] for r in tag_changes(df, target, ["pk"]).collect()}
    assert tags == {1: "U", 2: "I", None: "I"}
    assert {r["change_type"] for r in tag_changes(df, None, ["pk"]).collect()} == {"I"}

    assert union_sources([df, df.select("b", "a", "pk")]).count() == 6
    with pytest.raises(ValueError):
        union_sources([])


def test_conformed_model_merges_inside_each_branch(spark):
    from strata.plans.models import conformed_model
    from strata.plans.spec import Branch, ColumnSpec, ModelSpec

    rows = spark.createDataFrame(E2_ROWS, "pk int, sys string, email string")
    spec = ModelSpec("people", "conformed", "pk", [
        ColumnSpec("pk", 1, "int", {"all": "pk"}, "group by"),
        ColumnSpec("email", 2, "string", {"all": "email"}, E2_TIERS),
        ColumnSpec("first_email", 3, "string", {"all": "email"}, "min")], [Branch("all", driving="rows")])
    out = conformed_model(spec, {"rows": rows}, None, Run("b1", dt.datetime(2024, 1, 1)))
    got = {r["pk"]: (r["email"], r["first_email"]) for r in out.collect()}
    assert got == {1: ("b", "a"), 2: ("c", "c"), 3: (None, "e")}
    assert out.columns[-6:] == ["conformed_created_batch_id", "conformed_created_date_time",
                                "conformed_updated_batch_id", "conformed_updated_date_time",
                                "conformed_record_version", "change_type"]
    with pytest.raises(ValueError):
        bad = ModelSpec("people", "conformed", "pk", [ColumnSpec("pk", 1, "int", {"all": "pk"}, "group by"),
                                                      ColumnSpec("email", 2, "string", {"all": "email"}, "median?")],
                        [Branch("all", driving="rows")])
        conformed_model(bad, {"rows": rows}, None, Run("b1", dt.datetime(2024, 1, 1)))
