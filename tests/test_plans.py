"""Plan shapes: work stays in the JVM, top-1 limits run before the shuffle, merges shuffle once."""

from pyspark.sql import functions as F

from strata.operators.survivorship import Tier, merge_precedence
from strata.plans import history, lead_loads, person_models, reports, stewardship
from strata.plans.staging import current_leads, stage_leads
from strata.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_evaluation(spark, sf001):
    landing = read_table(spark, sf001, "lead_landing")
    prospects = read_table(spark, sf001, "prospect_landing")
    web = read_table(spark, sf001, "web_form_submissions")
    users = read_table(spark, sf001, "crm_users")
    corrections = read_table(spark, sf001, "lead_corrections")
    target = read_table(spark, sf001, "lead_target_snapshot")
    sanitized = person_models.sanitized_leads(landing, prospects, web, users)
    frames = [
        stage_leads(landing),
        sanitized,
        person_models.conformed_persons(sanitized),
        lead_loads.incremental_load(stage_leads(landing), target, mark=None),
        stewardship.steward_overrides(current_leads(landing), corrections),
        history.status_history(landing),
        reports.column_profile(landing),
    ]
    for df in frames:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_staging_limits_before_the_shuffle(spark, sf001):
    text = plan(stage_leads(read_table(spark, sf001, "lead_landing")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_precedence_merge_shuffles_once(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("pk"),
                                  F.when(F.col("id") % 2 == 0, "crm").otherwise("erp").alias("sys"),
                                  F.col("id").cast("string").alias("email"))
    tiers = [Tier("crm", "sys", "max", 1), Tier("erp", "sys", "min", 2)]
    merged = merge_precedence(df, ["pk"], {"email": ("email", tiers), "other": ("email", tiers[::-1])})
    merged.collect()
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_report_scan_reads_only_needed_columns(spark, sf001):
    df = reports.conversion_rate_by_source(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "DESCRIPTION" not in text and "LEADSOURCE" in text
