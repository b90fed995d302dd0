"""Shared pieces of the lead jobs: inputs, the run stamp and where outputs go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.audit import Run
from strata.session import run_dir
from strata.sources.store import TableStore
from strata.sources.tables import read_table

# The run stamp of a standard load: batch id and clock reading.
DEFAULT_RUN = Run("run-20250101", dt.datetime(2025, 1, 1))


def inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Input tables under ``root``, each read under its declared schema."""
    return [read_table(spark, root, n) for n in names]


def job_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of ``job`` under the cluster's shared folder."""
    return TableStore(spark, run_dir(spark, job))
