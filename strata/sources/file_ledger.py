"""Loads every extract file once, however late it arrives, and keeps a ledger of the loads.

A high-water mark skips rows that arrive late. The ledger goes by file instead: a load
takes all files of a folder that no earlier load took, whole, and opens no other.

A load has three steps, each committed on its own: the list of its files, their rows,
and their ledger entries. One that was stopped is finished from its list before the next
begins, so no file is lost or loaded twice. Files are known by path; a file must not
change after it has landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.store import TableStore

LEDGER = "file string, batch_id string, rows_loaded bigint, rows_below_mark bigint, newest timestamp_ntz"


def _plain(path: Column) -> Column:
    """A path with one slash after its scheme, as listings and scans write it differently."""
    return F.regexp_replace(path, "^([A-Za-z0-9.+-]+):/+", "$1:/")


def list_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> DataFrame:
    """Every file under ``folder``, from the file system's listing: ``path`` to read it by and ``file``, its URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], system.listFiles(path, True) if system.exists(path) else None
    while files is not None and files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(suffix):
            found.append((file.toString(), file.toUri().toString()))
    return spark.createDataFrame(found, "path string, file string").withColumn("file", _plain(F.col("file")))


class FileLedger:
    """The landing table ``name`` of a store, with the ledger of the files in it."""

    def __init__(self, store: TableStore, name: str, schema: StructType, updated: str):
        """``updated`` is the column that a high-water mark would go by."""
        self.store, self.name, self.schema, self.updated = store, name, schema, updated

    def entries(self) -> DataFrame:
        """One row per loaded file: its load, its rows, and how many of them a high-water mark would have skipped."""
        stored = self.store.read_all(f"{self.name}_ledger")
        return self.store.spark.createDataFrame([], LEDGER) if stored is None else stored

    def rows(self) -> DataFrame:
        """The landing table: the rows of all loaded files."""
        stored = self.store.read_all(self.name)
        return self.store.spark.createDataFrame([], self.schema) if stored is None else stored.select(*self.schema.names)

    def load(self, folder: str, batch_id: str) -> DataFrame:
        """Loads the files under ``folder`` that the ledger lacks and returns the ledger."""
        self._finish()
        found = list_files(self.store.spark, folder).join(self.entries().select("file"), "file", "left_anti")
        if not found.isEmpty():
            self.store.write(f"{self.name}_files", found.withColumn("batch_id", F.lit(batch_id)))
            self._finish()
        return self.entries()

    def _finish(self) -> None:
        """Takes the last listed load through the steps that it still lacks."""
        files, number = self.store.read(f"{self.name}_files"), self.store.latest(f"{self.name}_files")
        if files is None or self.store.has_version(f"{self.name}_ledger", number):
            return
        if not self.store.has_version(self.name, number):
            paths = [row[0] for row in files.select("path").toLocalIterator()]
            extract = self.store.spark.read.schema(self.schema).parquet(*paths)
            self.store.write(self.name, extract.select("*", _plain(F.col("_metadata.file_path")).alias("source_file")), version=number)
        mark = self.entries().agg(F.max("newest").alias("mark"))
        loaded = self.store.read_version(self.name, number).select("source_file", F.col(self.updated).alias("updated")).crossJoin(mark)
        skipped = F.col("mark").isNotNull() & (F.col("updated").isNull() | (F.col("updated") <= F.col("mark")))
        counts = loaded.groupBy(F.col("source_file").alias("file")).agg(
            F.count("*").alias("rows_loaded"), F.count_if(skipped).alias("rows_below_mark"), F.max("updated").alias("newest"))
        self.store.write(f"{self.name}_ledger", files.join(counts, "file", "left").select(
            "file", "batch_id", F.coalesce("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded"),
            F.coalesce("rows_below_mark", F.lit(0).cast("long")).alias("rows_below_mark"), "newest"), version=number)
