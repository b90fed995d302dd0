"""Data tests of the conformed lead table: keys, references and audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.plans.common import inputs, job_store
from strata.plans.lead_loads import KEY, LEAD_CONFORMED_INCREMENTAL_LOAD_SQL, lead_conformed_incremental_load

TESTS = ["lead_missing", "key_missing", "key_repeated", "key_mismatch", "owner_unknown", "country_unknown",
         "audit_disorder"]


def failing_rows(conformed: DataFrame, users: DataFrame, countries: DataFrame) -> DataFrame:
    """Each row of the table once per test that it fails, with the test's name first."""
    repeated = conformed.groupBy(F.col(KEY).alias("__key")).count().where("count > 1 AND __key IS NOT NULL")
    joined = (conformed.join(repeated.drop("count"), F.col(KEY) == F.col("__key"), "left")
              .join(users.select(F.col("user_id").alias("__user")), F.col("owner_source_id") == F.col("__user"), "left")
              .join(countries.select(F.col("country_name").alias("__country")), F.col("country") == F.col("__country"),
                    "left"))
    fails = {
        "lead_missing": F.col("lead_id").isNull(),
        "key_missing": F.col(KEY).isNull(),
        "key_repeated": F.col("__key").isNotNull(),
        "key_mismatch": F.col(KEY) != surrogate_key(F.lit("sfdc"), "lead_id"),
        "owner_unknown": F.col("owner_source_id").isNotNull() & F.col("__user").isNull(),
        "country_unknown": F.col("country").isNotNull() & F.col("__country").isNull(),
        "audit_disorder": (F.col("conformed_updated_date_time") < F.col("conformed_created_date_time"))
        | (F.col("conformed_record_version") < 1),
    }
    failed = F.array_compact(F.array(*[F.when(fails[t], F.lit(t)) for t in TESTS]))
    return joined.select(F.explode(failed).alias("test_name"), *conformed.columns)


def summary(failures: DataFrame, rows_tested: int) -> DataFrame:
    """One row per test with its failing rows counted, also when nothing fails."""
    names = failures.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TESTS))).alias("test_name"))
    counts = failures.groupBy("test_name").agg(F.count(F.lit(1)).alias("n"))
    failed = F.coalesce("n", F.lit(0).cast("bigint"))
    return names.join(counts, "test_name", "left").select(
        "test_name", F.lit(rows_tested).cast("bigint").alias("rows_tested"), failed.alias("rows_failed"),
        (failed == 0).alias("passed"))


def conformed_lead_tests(spark: SparkSession, root: str) -> DataFrame:
    """Runs the incremental load, stores the rows that fail a test and returns the counts."""
    users, countries = inputs(spark, root, "crm_users", "country_lookup")
    conformed = lead_conformed_incremental_load(spark, root)
    failures = job_store(spark, "sales_lead_tests").write("test_failures", failing_rows(conformed, users, countries))
    return summary(failures, conformed.count())


CONFORMED_LEAD_TESTS_SQL = f"""
WITH loaded AS ({LEAD_CONFORMED_INCREMENTAL_LOAD_SQL}),
counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE lead_id IS NULL) AS lead_missing,
         count(*) FILTER (WHERE sales_lead_row_id IS NULL) AS key_missing,
         count(*) FILTER (WHERE sales_lead_row_id IN
           (SELECT sales_lead_row_id FROM loaded GROUP BY 1 HAVING count(*) > 1)) AS key_repeated,
         count(*) FILTER (WHERE sales_lead_row_id <> md5('sfdc-' || coalesce(lead_id, '<null>'))) AS key_mismatch,
         count(*) FILTER (WHERE owner_source_id NOT IN (SELECT user_id FROM crm_users)) AS owner_unknown,
         count(*) FILTER (WHERE country NOT IN (SELECT country_name FROM country_lookup)) AS country_unknown,
         count(*) FILTER (WHERE conformed_updated_date_time < conformed_created_date_time
                             OR conformed_record_version < 1) AS audit_disorder
  FROM loaded)
SELECT test_name, n AS rows_tested, rows_failed, rows_failed = 0 AS passed
FROM counts UNPIVOT (rows_failed FOR test_name IN ({", ".join(TESTS)}))"""
