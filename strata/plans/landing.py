"""Landing tables: reset, environment-templated reads and partitioned ingest with quarantine."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata import schemas
from strata.plans.common import inputs, job_store
from strata.plans.staging import LANDING_COLUMNS
from strata.session import run_dir
from strata.sources.sinks import append_rows, create_or_replace
from strata.sources.tables import env_scan

PARTITIONS = ["PARTITION_YEAR", "PARTITION_MONTH", "PARTITION_DAY"]


def landing_table_reset(spark: SparkSession, root: str) -> DataFrame:
    """Recreates the landing table empty under its declared schema, then appends one extract."""
    (landing,) = inputs(spark, root, "lead_landing")
    store = job_store(spark, "landing_reset")
    create_or_replace(store, "lead_landing", schemas.LANDING_SCHEMA)
    return append_rows(store, "lead_landing", landing)


def lead_landing_env_read(spark: SparkSession, root: str, template: str = "{Environment}_landing.crm.lead",
                          environment: str = "dev") -> DataFrame:
    """Resolves an environment-templated name and reads that environment's lead landing table.

    The resolved name is bound to the extract under ``root``; an environment
    whose table is neither bound nor in the catalog fails.
    """
    (landing,) = inputs(spark, root, "lead_landing")
    return env_scan(spark, template, environment, bindings={"dev_landing.crm.lead": landing})


def split_for_ingest(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (ID and partition values present) and quarantined rows with a reason."""
    ok = F.col("ID").isNotNull()
    for p in PARTITIONS:
        ok = ok & F.col(p).isNotNull()
    accepted = extract.where(ok)
    reason = F.when(F.col("ID").isNull(), "missing_id").otherwise("missing_partition")
    rejected = extract.where(~ok).withColumn("reject_reason", reason)
    return accepted, rejected


def _committed_loads(spark: SparkSession, table: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith("load=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def ingest(extract: DataFrame, table: str, quarantine: str) -> str:
    """Loads an extract into the landing table partitioned by load date; returns the load id.

    Each load is written to its own ``load=<id>`` folder (ids sort by load
    time), partitioned by PARTITION_YEAR, PARTITION_MONTH and PARTITION_DAY;
    nothing already stored is touched. :func:`read_landing` shows, for every
    date partition, only the rows of the newest load that wrote it, so loading
    the same extract again replaces the partitions it touches instead of
    adding rows twice. Rejected rows go with their reason to the quarantine
    table under the same load id.
    """
    load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    accepted, rejected = split_for_ingest(extract)
    # Range-partitioning on the partition columns plus load time gives each
    # task a few whole days (few files per directory) while still splitting a
    # heavy day across tasks.
    accepted = accepted.repartitionByRange(*PARTITIONS, "LOAD_DATETIME")
    accepted.write.partitionBy(*PARTITIONS).parquet(f"{table}/load={load_id}")
    rejected.write.parquet(f"{quarantine}/load={load_id}")
    return load_id


def read_landing(spark: SparkSession, table: str) -> DataFrame:
    """The partitioned landing table: per date partition the newest committed load, in landing column order."""
    loads = _committed_loads(spark, table)
    if not loads:
        return spark.createDataFrame([], schemas.LANDING_SCHEMA)
    schema = StructType([*schemas.LANDING_SCHEMA.fields, StructField("load", StringType())])
    rows = spark.read.schema(schema).option("basePath", table).parquet(*loads)
    newest = rows.select("load", *PARTITIONS).distinct().groupBy(*PARTITIONS).agg(F.max("load").alias("load"))
    return rows.join(newest, [*PARTITIONS, "load"], "left_semi").select(*LANDING_COLUMNS)


def lead_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the lead extract into a partitioned landing table and returns the accepted rows."""
    (landing,) = inputs(spark, root, "lead_landing")
    base = run_dir(spark, "landing_ingest")
    ingest(landing, f"{base}/lead_landing", f"{base}/lead_landing_quarantine")
    return read_landing(spark, f"{base}/lead_landing")


LANDING_TABLE_RESET_SQL = "SELECT * FROM lead_landing"
LEAD_LANDING_ENV_READ_SQL = "SELECT * FROM lead_landing"
LEAD_LANDING_INGEST_SQL = """
SELECT * FROM lead_landing
WHERE ID IS NOT NULL AND PARTITION_YEAR IS NOT NULL AND PARTITION_MONTH IS NOT NULL AND PARTITION_DAY IS NOT NULL"""
