"""The generic operators and spec-driven models on the order/customer tables, with known counts at sf0.01."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.audit import Run, audit_columns, upsert
from strata.operators.joins import inner_lookup, left_lookup, lookup_chain
from strata.operators.projection import after_high_water_mark, derive_inputs
from strata.operators.survivorship import Tier, merge_extremes, merge_precedence, merge_with_overlay
from strata.operators.windows import latest_per_key
from strata.plans.models import build_model, mapped_model, sanitized_model
from strata.plans.spec import Branch, ColumnSpec, Lookup, ModelSpec
from strata.sources.tables import named_inputs

RUN = Run("b1", dt.datetime(2024, 1, 1))


@pytest.fixture(scope="module")
def t(spark, sf001):
    names = ["orders", "customer", "supplier", "nation", "lineitem"]
    return {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in names}


def latest_orders(orders, before, after=None):
    rows = orders.where(F.col("o_orderdate") < F.lit(before).cast("timestamp_ntz"))
    if after is not None:
        rows = rows.where(F.col("o_orderdate") > F.lit(after))
    return latest_per_key(rows, ["o_custkey"], [F.col("o_orderdate").desc(), F.col("o_orderkey").desc()],
                          rank_col=None)


def test_filtered_lookups(t):
    inputs = named_inputs({"o": t["orders"], "c": t["customer"]}, {"c": "WHERE c_mktsegment = 'BUILDING'"})
    on = "o.o_custkey = c.c_custkey"
    assert inner_lookup(inputs["o"], inputs["c"], on).count() == 2958
    left = left_lookup(inputs["o"], inputs["c"], on)
    assert left.count() == 15000 and left.where("c.c_custkey IS NOT NULL").count() == 2958


def test_theta_lookup(t):
    c, s = t["customer"].alias("c"), t["supplier"].alias("s")
    assert inner_lookup(c, s, "c.c_nationkey = s.s_nationkey AND c.c_acctbal > s.s_acctbal").count() == 3000


def test_lookup_chain_with_roles(t):
    inputs = named_inputs({"l": t["lineitem"], "o": t["orders"], "c": t["customer"], "s": t["supplier"],
                           "n": t["nation"]})
    chain = [Lookup("o", "ord", "ord.o_orderkey = l.l_orderkey", "JOIN"),
             Lookup("c", "cus", "cus.c_custkey = ord.o_custkey", "LEFT JOIN"),
             Lookup("s", "sup", "sup.s_suppkey = l.l_suppkey", "LEFT JOIN"),
             Lookup("n", "cust_nation", "cust_nation.n_nationkey = cus.c_nationkey", "LEFT JOIN"),
             Lookup("n", "supp_nation", "supp_nation.n_nationkey = sup.s_nationkey", "LEFT JOIN")]
    out = lookup_chain(inputs["l"], inputs, chain).select("l.l_orderkey", "cust_nation.n_name", "supp_nation.n_name")
    assert out.count() == 60000
    with pytest.raises(ValueError):
        lookup_chain(inputs["l"], inputs, [Lookup("o", "x", "x.o_orderkey = l.l_orderkey", "FULL JOIN")])


def test_override_branch_from_derived_relation(t):
    inputs = derive_inputs(named_inputs({"orders": t["orders"]}),
                           {"t_latest": lambda b: latest_orders(b["orders"], "1996-01-01")})
    spec = ModelSpec("latest_orders", "mapped", "custkey", [
        ColumnSpec("custkey", 1, "bigint", {"erp": "t_latest.o_custkey"}),
        ColumnSpec("Order Key", 2, "bigint", {"erp": "t_latest.o_orderkey"})],
        [Branch("erp", driving="orders", override="t_latest")])
    out = mapped_model(spec, inputs, None, RUN)
    assert out.count() == 1174 and out.columns[:2] == ["custkey", "order_key"]


def test_two_system_sanitized_model(t):
    spec = ModelSpec("party", "sanitized", "party_key", [
        ColumnSpec("source_system_name", 1, "string", {"cust": "'cust'", "supp": "'supp'"}),
        ColumnSpec("source_system_record_id", 2, "string", {"cust": "c.c_custkey", "supp": "s.s_suppkey"}),
        ColumnSpec("Name", 3, "string", {"cust": "c.c_name", "supp": "s.s_name"}),
        ColumnSpec("Segment", 4, "string", {"cust": "c.c_mktsegment"}),
        ColumnSpec("Balance", 5, "decimal(38,0)", {"cust": "c.c_acctbal", "supp": "s.s_acctbal"})],
        [Branch("cust", driving="c"), Branch("supp", driving="s")])
    out = sanitized_model(spec, named_inputs({"c": t["customer"], "s": t["supplier"]}), None, RUN)
    assert out.count() == 1600 and out.select("party_key").distinct().count() == 1600
    assert out.select("source_system_record_id").distinct().count() == 1500
    assert out.columns[0] == "party_key" and out.columns[-1] == "change_type"
    assert out.where("source_system_name = 'supp' AND segment IS NOT NULL").count() == 0


def test_customer_mapped_model(t):
    spec = ModelSpec("customer", "mapped", "c_custkey", [
        ColumnSpec("c_custkey", 1, "bigint", {"crm": "c.c_custkey"}),
        ColumnSpec("c_name", 2, "string", {"crm": "c.c_name"})], [Branch("crm", driving="c")])
    assert mapped_model(spec, named_inputs({"c": t["customer"]}), None, RUN).count() == 1500


def test_group_keys_and_extremes(t):
    out = merge_extremes(t["orders"], ["o_custkey", "o_orderstatus"],
                         {"max_price": ("max", "o_totalprice"), "first_date": ("min", "o_orderdate")})
    assert out.count() == 4324


TIERS = [Tier("1-URGENT", "o_orderpriority", "max", 1), Tier("2-HIGH", "o_orderpriority", "min", 2)]


def test_precedence_counts(t):
    out = merge_precedence(t["orders"], ["o_custkey"], {"price": ("o_totalprice", TIERS)})
    urgent = t["orders"].where("o_orderpriority = '1-URGENT'").groupBy("o_custkey").agg(
        F.max("o_totalprice").alias("u"))
    joined = out.join(urgent, "o_custkey", "left")
    assert joined.where("u IS NOT NULL AND price = u").count() == 1297
    assert joined.where("u IS NULL AND price IS NOT NULL").count() == 175
    assert out.where("price IS NULL").count() == 28


def test_overlay_counts_and_conformed_model(t):
    overlay = latest_orders(t["orders"], "9999-01-01", after=dt.datetime(2000, 12, 31, 23, 59, 59, 999999))
    overlay = overlay.withColumn("o_totalprice", F.when(F.col("o_orderkey") % 3 != 0, F.col("o_totalprice")))
    assert overlay.count() == 885
    rules = {"price": ("o_totalprice", TIERS)}
    a3 = merge_precedence(t["orders"], ["o_custkey"], rules).withColumnRenamed("price", "plain")
    a4 = merge_with_overlay(t["orders"], overlay, "o_custkey", ["o_custkey"], rules)
    assert a4.count() == 1500 and a4.where("price IS NOT NULL").count() == 951
    assert a4.join(a3, "o_custkey").where("NOT (price <=> plain)").count() == 790
    spec = ModelSpec("customer_price", "conformed", "o_custkey", [
        ColumnSpec("o_custkey", 1, "bigint", {"erp": "o_custkey"}, "group by"),
        ColumnSpec("price", 2, "double", {"erp": "o_totalprice"}, TIERS)],
        [Branch("erp", driving="orders", existing="orders_existing")])
    m3 = build_model(spec, {"orders": t["orders"], "orders_existing": overlay}, None, RUN)
    assert sorted(m3.select("o_custkey", "price").collect()) == sorted(a4.select("o_custkey", "price").collect())


def test_mark_audit_tag_and_upsert(t):
    target = latest_orders(t["orders"], "1996-01-01")
    assert after_high_water_mark(t["orders"], target, "o_orderdate").count() == 12714
    mark = target.agg(F.max("o_orderdate")).first()[0]
    batch = latest_orders(t["orders"], "1997-01-01", after=mark)
    assert batch.count() == 1168
    stored = upsert(None, audit_columns(target, None, "o_custkey", "z", RUN, tag=None), ["o_custkey"])
    tagged = audit_columns(batch.withColumn("channel", F.lit("web")), stored, "o_custkey", "z",
                           Run("b2", dt.datetime(2024, 1, 2)), tag="change_type")
    counts = {r[0]: r[1] for r in tagged.groupBy("change_type").count().collect()}
    assert counts == {"I": 255, "U": 913}
    merged = upsert(stored, tagged.drop("change_type"), ["o_custkey"])
    assert merged.count() == 1429 and merged.columns[-1] == "channel"
    assert merged.where("z_updated_batch_id = 'b1'").count() == 261


@pytest.mark.parametrize("source", ["email", "EMAIL", "d.email", "D.Email"])
def test_overlay_applies_however_the_column_is_written(spark, source):
    # Made-up contacts and one correction.
    rows = spark.createDataFrame([("a", "old", "Y"), ("b", "kept", "Y")], "k string, email string, live string")
    fixes = spark.createDataFrame([("a", "new")], "k string, email string")
    spec = ModelSpec("contact", "conformed", "k", [
        ColumnSpec("k", 1, "string", {"crm": "k"}, "group by"),
        ColumnSpec("email", 2, "string", {"crm": source}, [Tier("Y", "LIVE", "max", 1)])],
        [Branch("crm", driving="d", existing="fixes")])
    out = build_model(spec, {"d": rows, "fixes": fixes}, None, RUN)
    assert {r["k"]: r["email"] for r in out.collect()} == {"a": "new", "b": "kept"}


def test_overlay_over_an_expression_raises(spark):
    rows = spark.createDataFrame([("a", "old", "Y")], "k string, email string, live string")
    spec = ModelSpec("contact", "conformed", "k", [
        ColumnSpec("k", 1, "string", {"crm": "k"}, "group by"),
        ColumnSpec("email", 2, "string", {"crm": "lower(email)"}, [Tier("Y", "live", "max", 1)])],
        [Branch("crm", driving="d", existing="fixes")])
    with pytest.raises(ValueError, match="email"):
        build_model(spec, {"d": rows, "fixes": rows}, None, RUN)
