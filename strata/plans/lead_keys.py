"""Erasing personal data from every stored copy at once, by destroying the key of its lead.

Copies of the lead history keep personal columns encrypted, each lead under a key of its
own. The keys lie apart from the copies. Without its key, no copy yields a lead's data
any more, old backups included, and none has to be written again. Counts and all other
columns stay readable.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from strata.plans.common import DEFAULT_RUN, inputs, job_store
from strata.plans.person_models import FIRST_RUN
from strata.plans.stewardship import ERASURE_REASON, PII_COLUMNS
from strata.session import run_dir


def _random_keys(ids: pd.Series) -> pd.Series:
    """A new 256-bit key from the system's secure source for each row."""
    return pd.Series([os.urandom(32) for _ in ids])


_random_key = F.pandas_udf(_random_keys, BinaryType()).asNondeterministic()

#: Columns of long texts. They are deflated before they are sealed, since sealed bytes can't be compressed any more.
LONG_TEXTS = ["DESCRIPTION"]


def _deflate(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text, 1), na_action="ignore")


def _inflate(texts: pd.Series) -> pd.Series:
    return texts.map(zlib.decompress, na_action="ignore")


_deflated, _inflated = F.pandas_udf(_deflate, BinaryType()), F.pandas_udf(_inflate, BinaryType())


class LeadKeys:
    """One key per lead ID, in a folder of its own; all NULL IDs share one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self._made = spark, folder, []

    def _write(self, keys: DataFrame) -> None:
        path = f"{self.folder}/keys-{len(self._made)}"
        keys.write.parquet(path)
        self._made.append(path)

    def issue(self, ids: DataFrame) -> None:
        """Makes a key for each distinct ID."""
        self._write(ids.select("ID").distinct().withColumn("lead_key", _random_key("ID")))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._made[-1])

    def destroy(self, ids: DataFrame) -> None:
        """Keeps the keys of all other leads and deletes the file that holds these, which this object wrote.

        The other keys are stored before anything is deleted, so a stop in between loses none.
        """
        old = self._made[-1]
        self._write(self.read().join(ids.select("ID").distinct(), "ID", "left_anti"))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True):
            raise OSError(f"the keys in {old} could not be deleted")


def _with_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with ``__key``, NULL if it is gone. The narrow keys are hashed, so the wide rows are never sorted."""
    known = keys.select(F.col("ID").alias("__id"), F.col("lead_key").alias("__key")).hint("shuffle_hash")
    return rows.join(known, rows["ID"].eqNullSafe(known["__id"]), "left").drop("__id")


def seal(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with their personal columns encrypted; NULL stays NULL. A row without a key raises."""
    key = F.coalesce("__key", F.raise_error(F.lit("a lead has no key")).cast("binary"))
    sealed = lambda c: F.when(F.col(c).isNotNull(), F.aes_encrypt(F.col(c), key)).alias(c)
    plain = lambda c: F.col(c).cast("string").cast("binary")
    packed = rows.select(*[(_deflated(plain(c)) if c in LONG_TEXTS else plain(c)).alias(c) if c in PII_COLUMNS else F.col(c)
                           for c in rows.columns])
    return _with_key(packed, keys).select(*[sealed(c) if c in PII_COLUMNS else F.col(c) for c in rows.columns])


def _opened(c: str) -> Column:
    return F.try_aes_decrypt(F.col(c), F.col("__key"))


def unseal(copy: DataFrame, keys: DataFrame, schema) -> DataFrame:
    """A stored copy in the types of ``schema``; personal values whose key is gone are NULL."""
    text = lambda c: (_inflated(_opened(c)) if c in LONG_TEXTS else _opened(c)).cast("string")
    return _with_key(copy, keys).select(*[
        text(c).cast(schema[c].dataType).alias(c) if c in PII_COLUMNS else F.col(c) for c in copy.columns])


def still_readable(copy: DataFrame, keys: DataFrame) -> DataFrame:
    """Per lead of a stored copy: its versions, its personal values and those that the keys still open."""
    held = lambda value: sum(value(c).isNotNull().cast("long") for c in PII_COLUMNS)
    return _with_key(copy, keys).groupBy(F.col("ID").alias("lead_id")).agg(
        F.count("*").alias("versions"), F.sum(held(F.col)).alias("personal_values"), F.sum(held(_opened)).alias("readable_values"))


def lead_erasure_all_copies(spark: SparkSession, root: str) -> DataFrame:
    """Stores two copies of the lead history, destroys the keys of leads whose owners asked for it, and reports what is left.

    The later copy takes over the rows that the earlier one has sealed, so each row is sealed once.
    """
    landing, corrections = inputs(spark, root, "lead_landing", "lead_corrections")
    store, keys = job_store(spark, "lead_history_copies"), LeadKeys(spark, run_dir(spark, "lead_keys"))
    keys.issue(landing)
    early = F.coalesce(F.col("LOAD_DATETIME") < FIRST_RUN.ts(), F.lit(False))
    first = store.write(FIRST_RUN.batch_id, seal(landing.where(early), keys.read()))
    whole = store.write(DEFAULT_RUN.batch_id, first.unionByName(seal(landing.where(~early), keys.read())))
    stored = {FIRST_RUN.batch_id: first, DEFAULT_RUN.batch_id: whole}
    keys.destroy(corrections.where(F.col("REASON") == ERASURE_REASON))
    reports = [still_readable(copy, keys.read()).select(F.lit(name).alias("copy_id"), "*") for name, copy in stored.items()]
    return reports[0].unionByName(reports[1])


_HELD = " + ".join(f"({c} IS NOT NULL)::BIGINT" for c in PII_COLUMNS)

LEAD_ERASURE_ALL_COPIES_SQL = f"""
WITH copies AS (
  SELECT 'run-20240701' AS copy_id, * FROM lead_landing WHERE LOAD_DATETIME < '2024-07-01'
  UNION ALL SELECT 'run-20250101', * FROM lead_landing)
SELECT copy_id, ID AS lead_id, count(*) AS versions, sum({_HELD})::BIGINT AS personal_values,
       CASE WHEN ID IN (SELECT ID FROM lead_corrections WHERE REASON = '{ERASURE_REASON}') THEN 0
            ELSE sum({_HELD})::BIGINT END AS readable_values
FROM copies GROUP BY copy_id, ID"""
