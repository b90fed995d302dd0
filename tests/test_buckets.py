"""Bucketed tables: merges equal a plain upsert, touch only their buckets, survive stops and widen without rewriting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.audit import upsert
from strata.plans import person_models
from strata.plans.common import job_store
from strata.sources.buckets import BucketTable
from tests.conftest import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def table(spark):
    return BucketTable(job_store(spark, "test_buckets"), "leads", ["id"], buckets=8)


def test_merge_equals_upsert_and_writes_only_touched_buckets(spark, table):
    first = spark.createDataFrame([(i, f"v{i}") for i in range(200)] + [(None, "n")], "id long, v string")
    assert table.read() is None
    assert table.merge(first, "a").rows_stored == 201
    before = table.files()
    batch = spark.createDataFrame([(7, "new")], "id int, v string")
    run = table.merge(batch, "b")
    assert (run.inserted, run.updated, run.kept) == (0, 1, 200)
    assert rows(table.read()) == rows(upsert(first, batch, ["id"]))
    after = table.files()
    assert len(before) == 8 and sum(after[b] != before[b] for b in before) == 1


def test_null_keys_match_only_if_told(spark, table):
    batch = spark.createDataFrame([(None, "n"), (1, "a")], "id long, v string")
    table.merge(batch, "a")
    assert table.merge(batch, "b").inserted == 1 and table.read().count() == 3
    equal = BucketTable(table.store, "persons", ["id"], buckets=4, null_equal=True)
    equal.merge(batch, "a")
    assert equal.merge(batch, "b").updated == 2 and equal.read().count() == 2


def test_a_finished_run_is_not_repeated_and_a_stopped_one_leaves_no_trace(spark, table, monkeypatch):
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], "id long, n int"), "a")
    batch = spark.createDataFrame([(2, 5), (3, 5)], "id long, n int")
    write = table.store.write

    def stop_before_commit(name, *args, **kw):
        if name == "leads_log":
            raise RuntimeError("stopped")
        return write(name, *args, **kw)

    monkeypatch.setattr(table.store, "write", stop_before_commit)
    with pytest.raises(RuntimeError):
        table.merge(batch, "b")
    monkeypatch.undo()
    assert rows(table.read()) == [(1, 1), (2, 1)]
    done = table.merge(batch, "b")
    assert table.merge(batch.withColumn("n", F.lit(9)), "b") == done
    assert rows(table.read()) == [(1, 1), (2, 5), (3, 5)]


def test_new_columns_leave_old_files_in_place(spark, table):
    table.merge(spark.createDataFrame([(i, "x") for i in range(50)], "id long, v string"), "a")
    before = table.files()
    table.merge(spark.createDataFrame([(3, "y", 1.5)], "id long, v string, score double"), "b")
    got = {r["id"]: (r["v"], r["score"]) for r in table.read().collect()}
    assert got[3] == ("y", 1.5) and got[4] == ("x", None) and len(got) == 50
    assert sum(path in before.values() for path in table.files().values()) == len(before) - 1
    table.merge(spark.createDataFrame([(3,), (99,)], "id long"), "c")  # absent columns keep their values
    got = {r["id"]: (r["v"], r["score"]) for r in table.read().collect()}
    assert got[3] == ("y", 1.5) and got[99] == (None, None)


def test_repeated_keys_raise_and_empty_batches_change_nothing(spark, table):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    with pytest.raises(ValueError):
        table.merge(df, "a")
    assert table.merge(df.limit(0), "a").rows_stored == 0 and table.read().collect() == []
    table.merge(df.limit(1), "b")
    assert table.merge(df.limit(0), "c").kept == 1


def test_incremental_persons(spark, sf001, duck):
    out = person_models.lead_conformed_from_sanitized_incremental(spark, sf001)
    assert_same_rows(out, person_models.LEAD_CONFORMED_FROM_SANITIZED_INCREMENTAL_SQL, duck)


def test_incremental_persons_run_again_changes_nothing(spark, sf001):
    store = job_store(spark, "test_persons")
    out = person_models.lead_conformed_from_sanitized_incremental(spark, sf001, store.root)
    before = rows(out)
    persons = BucketTable(store, "conformed_person", ["email_key"], null_equal=True)
    later = person_models.Run("run-20250102")
    again = person_models.merge_newer_persons(store.read("sanitized_lead"), persons, later)
    assert (again.inserted, again.updated) == (0, 0) and rows(persons.read()) == before
