"""Files are loaded once each, also after a stop; destroyed keys close every stored copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import lead_keys
from strata.plans.common import job_store
from strata.sources.file_ledger import FileLedger
from tests.conftest import assert_same_rows

SCHEMA = schemas.schema("id bigint, updated timestamp_ntz")


def land(spark, folder, name, *rows):
    """One extract file, with rows made up for the test."""
    df = spark.createDataFrame([(i, t) for i, t in rows], "id bigint, t string").selectExpr("id", "CAST(t AS TIMESTAMP_NTZ) AS updated")
    df.coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.fixture
def ledger(spark):
    return FileLedger(job_store(spark, "test_ledger"), "leads", SCHEMA, "updated")


def entries(ledger):
    keep = ["batch_id", "rows_loaded", "rows_below_mark"]
    return sorted(tuple(r[c] for c in keep) for r in ledger.entries().collect())


def test_each_file_is_loaded_once_and_old_ones_stay_unopened(spark, ledger, tmp_path):
    folder = str(tmp_path / "arrived here")
    ledger.load(folder, "none")
    assert entries(ledger) == [] and ledger.rows().collect() == []
    land(spark, folder, "june", (1, "2024-06-01"), (2, "2024-06-02"))
    land(spark, folder, "nothing")
    ledger.load(folder, "a")
    for file in (tmp_path / "arrived here" / "june").glob("*.parquet"):
        os.chmod(file, 0o600)
        file.write_bytes(b"no parquet")  # opening it again would fail
    land(spark, folder, "may", (3, "2024-05-01"), (4, None), (5, "2024-06-03"))
    ledger.load(folder, "b")
    ledger.load(folder, "c")
    assert entries(ledger) == [("a", 0, 0), ("a", 2, 0), ("b", 3, 2)]
    assert sorted(r["id"] for r in ledger.rows().collect()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("step", ["leads_files", "leads", "leads_ledger"])
def test_a_stopped_load_neither_loses_nor_repeats_a_file(spark, ledger, tmp_path, monkeypatch, step):
    folder, write = str(tmp_path / "in"), ledger.store.write
    land(spark, folder, "one", (1, "2024-06-01"))

    def stop(name, *args, **kw):
        if name == step:
            raise RuntimeError("stopped")
        return write(name, *args, **kw)

    monkeypatch.setattr(ledger.store, "write", stop)
    with pytest.raises(RuntimeError):
        ledger.load(folder, "a")
    monkeypatch.undo()
    land(spark, folder, "two", (2, "2024-06-02"))
    ledger.load(folder, "b")
    assert sorted(r["id"] for r in ledger.rows().collect()) == [1, 2] and len(entries(ledger)) == 2


def test_erasure_report(spark, sf001, duck):
    assert_same_rows(lead_keys.lead_erasure_all_copies(spark, sf001), lead_keys.LEAD_ERASURE_ALL_COPIES_SQL, duck)


def test_keys_open_what_they_sealed_until_they_are_destroyed(spark, sf001, tmp_path):
    rows = spark.read.schema(schemas.LANDING_SCHEMA).parquet(f"{sf001}/lead_landing.parquet")
    keys = lead_keys.LeadKeys(spark, str(tmp_path / "keys"))
    keys.issue(rows)
    lead_keys.seal(rows, keys.read()).write.parquet(str(tmp_path / "copy"))
    copy = spark.read.parquet(str(tmp_path / "copy"))
    assert lead_keys.unseal(copy, keys.read(), rows.schema).exceptAll(rows).isEmpty()
    gone = rows.where("ID IS NOT NULL").orderBy("ID").limit(1).select("ID")
    lead = gone.first()["ID"]
    keys.destroy(gone)
    opened = lead_keys.unseal(copy, keys.read(), rows.schema)
    erased = rows.select(*[F.when(~F.col("ID").eqNullSafe(lead), F.col(c)).cast(rows.schema[c].dataType).alias(c)
                           if c in lead_keys.PII_COLUMNS else F.col(c) for c in rows.columns])
    assert opened.exceptAll(erased).isEmpty() and opened.count() == rows.count()
    assert len(os.listdir(tmp_path / "keys")) == 1


def test_long_texts_are_sealed_small_and_rows_are_not_sorted(spark, sf001, tmp_path, capsys):
    rows = spark.read.schema(schemas.LANDING_SCHEMA).parquet(f"{sf001}/lead_landing.parquet")
    keys = lead_keys.LeadKeys(spark, str(tmp_path / "keys"))
    keys.issue(rows)
    sealed = lead_keys.seal(rows, keys.read())
    size = lambda table: table.agg(F.sum(F.octet_length("DESCRIPTION"))).first()[0]
    assert size(sealed) < size(rows) / 2
    capsys.readouterr()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more keys than fit a broadcast
    try:
        lead_keys.still_readable(sealed, keys.read()).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
