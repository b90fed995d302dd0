"""Laws of the core operators on generated rows: idempotence and independence of row order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.audit import upsert
from strata.operators.windows import latest_per_key
from strata.plans.staging import version_order

SCHEMA = "id string, updated timestamp_ntz, loaded timestamp_ntz, status string"
T0 = dt.datetime(2024, 1, 1)

keys = st.sampled_from(["a", "b", "c", None])
times = st.one_of(st.none(), st.integers(0, 3).map(lambda d: T0 + dt.timedelta(days=d)))
loads = st.integers(0, 3).map(lambda d: T0 + dt.timedelta(hours=d))
versions = st.lists(st.tuples(keys, times, loads, st.sampled_from(["new", "won", None])), min_size=1, max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def latest(df):
    return latest_per_key(df, ["id"], version_order("updated", "loaded", ["id", "updated", "loaded", "status"]),
                          rank_col=None)


def rows(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(versions)
def test_latest_is_idempotent_and_order_free(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = latest(df)
    assert rows(latest(once)) == rows(once)
    assert rows(latest(df.orderBy(F.rand(3)).repartition(3))) == rows(once)
    assert once.count() == len({r[0] for r in data})


@SETTINGS
@given(st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 9), min_size=1),
       st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 9), min_size=1))
def test_upsert_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(sorted(target.items()), "k string, v int")
    b = spark.createDataFrame(sorted(batch.items()), "k string, v int")
    once = upsert(t, b, ["k"])
    assert rows(upsert(once, b, ["k"])) == rows(once)
    assert {r["k"]: r["v"] for r in once.collect()} == {**target, **batch}


batches = st.lists(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 9)), min_size=1, max_size=5,
                            unique_by=lambda r: r[0]), min_size=1, max_size=4)


@SETTINGS
@given(batches)
def test_incremental_batches_equal_one_batch_of_latest_rows(spark, data):
    from strata.operators.audit import Run
    from strata.plans.models import incremental_model

    contract = [("key", "string"), ("value", "bigint"), ("ts", "timestamp_ntz")]
    stamped = [[(k, v, T0 + dt.timedelta(days=i)) for k, v in batch] for i, batch in enumerate(data)]
    target = None
    for i, batch in enumerate(stamped):
        df = spark.createDataFrame(batch, "key string, value bigint, ts timestamp_ntz")
        target = incremental_model(df, target, contract, "key", "ts", Run(f"b{i}", T0)).cache()
    everything = spark.createDataFrame([r for b in stamped for r in b], "key string, value bigint, ts timestamp_ntz")
    latest_rows = latest_per_key(everything, ["key"], [F.col("ts").desc()], rank_col=None)
    once = incremental_model(latest_rows, None, contract, "key", "ts", Run("once", T0))
    assert rows(target.select("key", "value", "ts")) == rows(once.select("key", "value", "ts"))
    versions = {r["key"]: r["conformed_record_version"] for r in target.collect()}
    for key in versions:
        assert versions[key] == sum(1 for b in stamped for r in b if r[0] == key)
