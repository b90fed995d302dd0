"""Streaming reads of extract tables and the exactly-once sinks the jobs write to."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.joins import same_key
from strata.sources.buckets import BucketTable
from strata.sources.store import TableStore
from strata.sources.tables import DECLARED, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of a table in arrival (file) order under a declared schema.

    A folder is streamed file by file as files land; a single file is
    streamed through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams input table ``name`` under ``root`` with its declared schema."""
    return read_stream(spark, table_path(root, name), DECLARED[name], max_files_per_trigger)


def run_to_end(writer, checkpoint: str) -> None:
    """Runs a streaming write over everything available now, then stops.

    Progress is kept in ``checkpoint`` on the shared file system: running
    again resumes after the last committed micro-batch, so rows are neither
    lost nor processed twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_batch(store: TableStore, name: str, df: DataFrame, batch_id: int) -> None:
    """Stores one micro-batch's rows as its own part of an append-only table.

    The part is numbered by the batch: a batch replayed after a restart finds
    its part already committed and writes nothing, so rows are never doubled.
    """
    if not store.has_version(name, batch_id + 1):
        store.write(name, df, version=batch_id + 1)


def read_batches(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Every committed part of an append-only table; empty before the first batch."""
    df = store.read_all(name)
    if df is None:
        return store.spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def folded_batch(table: BucketTable, batch_id: int, part: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Folds one micro-batch's rows into the stored rows of the same keys; all other keys stay as they are.

    ``merge`` makes the new rows of the touched keys from their stored ones and ``part``
    together. Only the buckets of these keys are written. A batch replayed after a
    restart is recognized by its number, so every batch applies exactly once.
    """
    run = f"batch-{batch_id}"
    if table.finished(run):
        return
    known = table.read()
    if known is not None:
        part = part.unionByName(rows_of_keys(known, part, table.keys, table.null_equal))
    table.merge(merge(part), run, check_unique=False)


def rows_of_keys(rows: DataFrame, like: DataFrame, keys: Sequence[str], null_equal: bool = False) -> DataFrame:
    """The rows whose keys occur in ``like``."""
    wanted = like.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [same_key(rows[k], wanted[f"__{k}"], null_equal) for k in keys])
    return rows.join(wanted, same, "left_semi")
