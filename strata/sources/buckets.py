"""Stored tables in hash buckets: a merge writes only the buckets that its keys fall into.

The rows of a table lie in one folder per bucket. A small log says which folders make
up the table now, which columns it has and which runs have changed it. A merge writes
the changed buckets to new folders and then commits a new log in one step, so readers
see the table before the merge or after it, never between. A merge that stopped halfway
has changed nothing and can simply be run again; one that had finished is recognized by
its run id and skipped. New columns are an entry in the log: rows stored earlier read
them as NULL and are not written again. Nothing is deleted.

One writer at a time per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.audit import assert_unique_keys, tag_changes, upsert
from strata.sources.store import TableStore

BUCKET = "__bucket"


@dataclass(frozen=True)
class MergeCounts:
    """What one run did to a table: keys added, replaced and left alone."""

    run_id: str
    inserted: int
    updated: int
    kept: int

    @property
    def rows_stored(self) -> int:
        return self.inserted + self.updated + self.kept


class BucketTable:
    """Table ``name`` of a store, keyed on ``keys``.

    ``buckets`` is fixed when the table is first written: enough for buckets of about
    100 MB at the size that the table will reach. With ``null_equal`` a NULL key is a
    key like any other; else it matches nothing and its rows are always added.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], buckets: int = 16, null_equal: bool = False):
        self.store, self.name, self.keys, self.null_equal = store, name, list(keys), null_equal
        self._new = {"buckets": buckets, "schema": None, "parts": {}, "rows": {}, "runs": []}

    def _log(self) -> dict:
        stored = self.store.read(f"{self.name}_log")
        return self._new if stored is None else json.loads(stored.first()[0])

    def _rows(self, log: dict, buckets: Sequence[str] | None = None) -> DataFrame:
        """The rows of the listed buckets (default: all), in all the columns that the log knows."""
        parts = [path for b, path in log["parts"].items() if buckets is None or b in buckets]
        schema = StructType.fromJson(log["schema"])
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    def bucket(self, buckets: int) -> Column:
        """The bucket of a row; keys of different types but equal text share one."""
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(buckets)).cast("int")

    def read(self) -> DataFrame | None:
        """The table as the last finished merge left it, or None before the first."""
        log = self._log()
        return None if log["schema"] is None else self._rows(log)

    def files(self) -> dict[int, str]:
        """The folder of each bucket."""
        return {int(b): path for b, path in self._log()["parts"].items()}

    def runs(self) -> list[MergeCounts]:
        """The finished merges, oldest first."""
        return [MergeCounts(**run) for run in self._log()["runs"]]

    def finished(self, run_id: str) -> MergeCounts | None:
        """What run ``run_id`` did, if it has finished."""
        return next((run for run in self.runs() if run.run_id == run_id), None)

    def merge(self, batch: DataFrame, run_id: str, tag: str = "change_type", check_unique: bool = True) -> MergeCounts:
        """Replaces the rows whose keys are in ``batch``, adds its new keys and keeps all other rows.

        The batch is stored first, as ``<name>_changes``, each row tagged ``U`` or ``I`` in
        column ``tag`` (taken from the batch if it has one), so it is computed once. The
        table doesn't keep the tag. Calling it again with a finished ``run_id`` does nothing.
        """
        log = self._log()
        done = next((run for run in log["runs"] if run["run_id"] == run_id), None)
        if done:
            return MergeCounts(**done)
        known = None if log["schema"] is None else self._rows(log)
        tagged = batch if tag in batch.columns else tag_changes(batch, known, self.keys, tag, self.null_equal)
        changes = self.store.write(f"{self.name}_changes", tagged.withColumn(BUCKET, self.bucket(log["buckets"])))
        if check_unique:
            assert_unique_keys(changes, self.keys, self.null_equal)
        counts = {(str(b), t): n for b, t, n in changes.groupBy(BUCKET, tag).count().collect()}
        touched = sorted({b for b, _ in counts})
        old = None if known is None else self._rows(log, touched)
        merged = upsert(old, changes.drop(tag, BUCKET), self.keys, check_unique=False, null_equal=self.null_equal)
        folder = f"{self.store.root}/{self.name}_rows/{uuid.uuid4().hex}"
        (merged.withColumn(BUCKET, self.bucket(log["buckets"])).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(folder))
        if touched:
            sizes = self.store.spark.read.parquet(folder).groupBy(BUCKET).count().collect()
            log["rows"] |= {str(b): n for b, n in sizes}
            log["parts"] |= {str(b): f"{folder}/{BUCKET}={b}" for b, _ in sizes}
        changed = {t: sum(n for (_, tag_), n in counts.items() if tag_ == t) for t in "IU"}
        run = MergeCounts(run_id, changed["I"], changed["U"], sum(log["rows"].values()) - sum(changed.values()))
        log |= {"schema": merged.schema.jsonValue(), "runs": log["runs"] + [run.__dict__]}
        self.store.write(f"{self.name}_log", self.store.spark.createDataFrame([(json.dumps(log),)], "log string").coalesce(1))
        return run
