"""Sinks: full-build writes, incremental merges and published views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.operators.audit import append_new_columns, upsert
from strata.sources.store import TableStore

__all__ = ["append_new_columns", "append_rows", "create_or_replace", "publish_view", "register_table", "upsert",
           "write_table"]


def write_table(df: DataFrame, store: TableStore, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full build: stores the whole result as a new version of table ``name`` and returns it read back."""
    return store.write(name, df, partition_by=partition_by)


def create_or_replace(store: TableStore, name: str, schema) -> DataFrame:
    """Replaces table ``name`` with an empty table of ``schema``.

    The empty table is a new version; earlier versions stay on disk and
    readers of the table see only the new one.
    """
    return store.write(name, store.spark.createDataFrame([], schema))


def append_rows(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Appends rows to table ``name``: the next version holds the current rows and the new ones."""
    current = store.read(name)
    return store.write(name, df if current is None else current.unionByName(df))


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Names the Parquet table at ``location`` in the catalog, or moves the name there.

    Call it after each new version of a stored table: views over the name then
    show the new rows. No files are copied or removed, and columns that the new
    version adds are added to the catalog's table.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{location}'")
        return
    known = {c.lower() for c in spark.table(name).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema.fields
             if f.name.lower() not in known]
    if added:
        spark.sql(f"ALTER TABLE `{name}` ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")


def publish_view(spark: SparkSession, name: str, table: str, columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Publishes a view named ``name`` over catalog table ``table`` without storing rows.

    ``columns`` lists ``(output, source)`` pairs to rename and reorder; by
    default every column is shown. The view keeps a query over the table's
    name, so it shows the table's content at the time it is read.
    """
    cols = "*" if not columns else ", ".join(f"`{src}` AS `{out}`" for out, src in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {cols} FROM `{table}`")
    return spark.table(name)
