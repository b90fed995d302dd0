"""Reading inputs: declared-schema scans, environment templates, named inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import schemas

ENV_TOKEN = "{Environment}"

# Declared schema per known input table; other tables are read as stored.
DECLARED = {
    "lead_landing": schemas.LANDING_SCHEMA,
    "prospect_landing": schemas.PROSPECT_SCHEMA,
    "web_form_submissions": schemas.WEB_FORM_SCHEMA,
    "lead_corrections": schemas.CORRECTIONS_SCHEMA,
    "crm_users": schemas.CRM_USERS_SCHEMA,
    "country_lookup": schemas.COUNTRY_LOOKUP_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landing_scan(spark: SparkSession, path: str, schema: StructType, missing: str = "error") -> DataFrame:
    """Every row of a landing table, read under its declared types.

    Declared columns that the stored table lacks raise, since a renamed source
    column would otherwise read as all NULL; ``missing="null"`` fills them with
    NULLs. The stored columns come from one file's footer.
    """
    if missing == "error":
        stored = {c.lower() for c in spark.read.parquet(path).columns}
        absent = [c for c in schema.names if c.lower() not in stored]
        if absent:
            raise ValueError(f"{path} lacks the declared columns {absent}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` stored under ``root``, under its declared schema if any."""
    schema = DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return landing_scan(spark, table_path(root, name), schema)


def resolve_environment(text: str | None, environment: str) -> str | None:
    """Replaces every ``{Environment}`` token in a table name or filter text."""
    if text is None:
        return None
    return text.replace(ENV_TOKEN, environment)


def env_scan(
    spark: SparkSession,
    template: str,
    environment: str,
    bindings: Mapping[str, DataFrame] | None = None,
    filter_text: str | None = None,
) -> DataFrame:
    """Reads the table of one environment.

    The resolved name is looked up in ``bindings`` first (names bound to
    DataFrames by the caller), then in the catalog. A missing table raises
    instead of returning no rows.
    """
    name = resolve_environment(template, environment)
    if bindings is not None and name in bindings:
        df = bindings[name]
    else:
        df = spark.table(name)
    predicate = resolve_environment(filter_text, environment)
    if predicate and predicate.strip():
        df = filter_input(df, predicate)
    return df


def filter_input(df: DataFrame, predicate: str | Column | None) -> DataFrame:
    """Filters a driving or lookup input before any join; a blank predicate keeps all rows.

    A leading ``WHERE`` keyword in a text predicate is tolerated.
    """
    if predicate is None:
        return df
    if isinstance(predicate, str):
        text = predicate.strip()
        if not text:
            return df
        if text[:5].upper() == "WHERE" and (len(text) == 5 or not text[5].isalnum()):
            text = text[5:].strip()
        return df.where(F.expr(text))
    return df.where(predicate)


def model_scan(spark: SparkSession, name: str) -> DataFrame:
    """An upstream model's output registered in the catalog."""
    return spark.table(name)


def target_scan(source, name: str) -> DataFrame | None:
    """The model's previous output, or None on the first run.

    ``source`` is a table store (``name`` is a table in it) or a Spark
    session (``name`` is a catalog table or a Parquet folder). Only a missing
    table gives None, so the caller can tell a first run from an empty target.
    """
    if not isinstance(source, SparkSession):
        return source.read(name)
    if "/" not in name:
        return source.table(name) if source.catalog.tableExists(name) else None
    jvm = source.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(name)
    if path.getFileSystem(source.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return source.read.parquet(name)
    return None


def named_inputs(
    tables: Mapping[str, DataFrame],
    filters: Mapping[str, str | Column | None] | None = None,
) -> dict[str, DataFrame]:
    """Binds each input once under its alias, filtered, shared by every branch.

    The same lazy DataFrame object is reused wherever the alias is referenced,
    so Spark scans it once per query and reuses the exchange where it can.
    """
    filters = filters or {}
    bound = {}
    for alias, df in tables.items():
        bound[alias] = filter_input(df, filters.get(alias)).alias(alias)
    return bound
