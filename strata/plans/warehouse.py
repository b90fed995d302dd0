"""The whole warehouse in one run: named models in the order of their needs, each merged into its stored table.

A model names the models that it reads and gets their stored tables, so nothing is
built twice. One that fails stops only those that need it, directly or through others.
Every finished model is known by the run's id: a run that was stopped, or in which
a model failed, can be started again with the same id and does only what is left.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.audit import Run
from strata.plans.common import DEFAULT_RUN, inputs, job_store
from strata.plans.lead_loads import incremental_load
from strata.plans.models import build_model
from strata.plans.person_models import (
    CONFORMED_PERSON_SPEC,
    ENRICHED_LEAD_SPEC,
    FIRST_RUN,
    SANITIZED_LEAD_SPEC,
    arrived_before_first_run,
    person_rows_sql,
    sanitized_rows_sql,
)
from strata.plans.spec import ModelSpec
from strata.plans.staging import stage_leads, stage_prospects
from strata.sources.buckets import BucketTable, MergeCounts
from strata.sources.store import TableStore
from strata.sources.tables import named_inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseModel:
    """``build(read, target, run)`` returns the run's rows: ``read`` gives an input or needed model by name,
    ``target`` is the model's own stored table (None on the first run)."""

    name: str
    key: str
    build: Callable[[Callable[[str], DataFrame], DataFrame | None, Run], DataFrame]
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class Outcome:
    """What became of one model in a run: its counts, or why it has none."""

    model: str
    counts: MergeCounts | None = None
    error: str | None = None


def run_models(models: Sequence[WarehouseModel], sources: Mapping[str, DataFrame], store: TableStore, run: Run) -> list[Outcome]:
    """Builds every model and merges it into its stored table; returns one outcome per model, in the order given.

    NULL is a key like any other. An unknown or circular need raises before anything runs.
    """
    by_name = {m.name: m for m in models}
    unknown = {n for m in models for n in m.needs} - set(by_name)
    if unknown:
        raise ValueError(f"models need {sorted(unknown)}, which are not among them")
    tables = {m.name: BucketTable(store, m.name, [m.key], null_equal=True) for m in models}
    done: dict[str, Outcome] = {}
    for name in TopologicalSorter({m.name: m.needs for m in models}).static_order():
        model, missing = by_name[name], [n for n in by_name[name].needs if done[n].counts is None]
        if missing:
            done[name] = Outcome(name, error=f"needs {', '.join(missing)}")
            continue
        counts = tables[name].finished(run.batch_id)
        if counts is None:
            read = lambda n, allowed=model.needs: tables[n].read() if n in allowed else sources[n]
            try:
                counts = tables[name].merge(model.build(read, tables[name].read(), run), run.batch_id)
            except Exception as error:  # any failure of this model; the outcome carries it
                log.exception("model %s failed", name)
                done[name] = Outcome(name, error=str(error) or type(error).__name__)
                continue
        done[name] = Outcome(name, counts)
    return [done[m.name] for m in models]


def _from_spec(spec: ModelSpec, needs: tuple[str, ...], bind: Callable) -> WarehouseModel:
    return WarehouseModel(spec.name, spec.key, lambda read, target, run: build_model(
        spec, named_inputs(bind(read)), target, run, null_equal=True), needs)


LEAD_WAREHOUSE = [
    WarehouseModel("staging_lead", "ID", lambda read, target, run: stage_leads(read("lead_landing"), settle_ties=True)),
    WarehouseModel("staging_prospect", "prospect_id", lambda read, target, run: stage_prospects(read("prospect_landing"))),
    _from_spec(SANITIZED_LEAD_SPEC, ("staging_lead", "staging_prospect"), lambda read: {
        "leads": read("staging_lead"),
        "prospects": read("staging_prospect").where(~F.coalesce("is_deleted", F.lit(False))),
        "web": read("web_form_submissions").dropDuplicates(["submission_id"]),
        "users": read("crm_users")}),
    _from_spec(ENRICHED_LEAD_SPEC, ("staging_lead",), lambda read: {
        "leads": read("staging_lead").where("ID IS NOT NULL"), "users": read("crm_users"), "countries": read("country_lookup")}),
    _from_spec(CONFORMED_PERSON_SPEC, ("sanitized_lead",), lambda read: {"sanitized": read("sanitized_lead")}),
    WarehouseModel("conformed_lead", "sales_lead_row_id", lambda read, target, run: incremental_load(
        read("staging_lead"), target, run, with_tag=True), ("staging_lead",)),
]


def warehouse_run_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Runs the lead warehouse on the first run's extracts, then on all, and reports what the second run changed.

    One row per model: keys inserted, updated and kept, and the rows now stored. If a
    model fails, the others still run and then the job raises. ``folder`` is where the
    tables lie; given that of a stopped job, it goes on from there.
    """
    landing, prospects, web, users, countries = inputs(spark, root, "lead_landing", "prospect_landing",
                                                       "web_form_submissions", "crm_users", "country_lookup")
    store = TableStore(spark, folder) if folder else job_store(spark, "warehouse")
    outcomes = []
    for run, extracts in ((FIRST_RUN, arrived_before_first_run(landing, prospects, web)), (DEFAULT_RUN, (landing, prospects, web))):
        named = dict(zip(("lead_landing", "prospect_landing", "web_form_submissions"), extracts))
        outcomes = run_models(LEAD_WAREHOUSE, named | {"crm_users": users, "country_lookup": countries}, store, run)
        failed = [f"{o.model}: {o.error}" for o in outcomes if o.counts is None]
        if failed:
            raise RuntimeError(f"{run.batch_id} left out {'; '.join(failed)}")
    rows = [(o.model, o.counts.inserted, o.counts.updated, o.counts.kept, o.counts.rows_stored) for o in outcomes]
    return spark.createDataFrame(rows, "model_name string, inserted bigint, updated bigint, kept bigint, rows_stored bigint")


_FIRST = "2024-07-01 00:00:00"
_ROW_ID = "md5(source_system_name || '-' || coalesce(source_system_record_id, '<null>'))"

#: Keys (as text, NULL as a key) that each model has stored after the first run and that the second run brings.
WAREHOUSE_RUN_REPORT_SQL = "WITH" + sanitized_rows_sql(_FIRST, "_first") + "," + sanitized_rows_sql(None) + f""",
sanitized_after AS (
  SELECT * FROM mapped UNION ALL
  SELECT * FROM mapped_first WHERE {_ROW_ID} NOT IN (SELECT {_ROW_ID} FROM mapped)),
persons_after AS ({person_rows_sql("sanitized_after")}),
stored(m, k) AS (
  SELECT 'staging_lead', ID FROM leads_first UNION ALL
  SELECT 'staging_prospect', prospect_id::VARCHAR FROM prospects_first UNION ALL
  SELECT 'sanitized_lead', {_ROW_ID} FROM mapped_first UNION ALL
  SELECT 'enriched_lead', ID FROM leads_first WHERE ID IS NOT NULL UNION ALL
  SELECT DISTINCT 'conformed_person', lower(trim(email)) FROM mapped_first UNION ALL
  SELECT 'conformed_lead', ID FROM leads_first),
batch(m, k) AS (
  SELECT 'staging_lead', ID FROM leads UNION ALL
  SELECT 'staging_prospect', prospect_id::VARCHAR FROM prospects UNION ALL
  SELECT 'sanitized_lead', {_ROW_ID} FROM mapped UNION ALL
  SELECT 'enriched_lead', ID FROM leads WHERE ID IS NOT NULL UNION ALL
  SELECT 'conformed_person', email_key FROM persons_after UNION ALL
  SELECT 'conformed_lead', ID FROM leads
  WHERE SFK_RECORD_UPDATE_DT > (SELECT max(SFK_RECORD_UPDATE_DT) FROM leads_first)),
joined AS (
  SELECT coalesce(s.m, b.m) AS model_name, s.m IS NOT NULL AS old, b.m IS NOT NULL AS new
  FROM stored s FULL JOIN batch b ON s.m = b.m AND coalesce(s.k, '<null>') = coalesce(b.k, '<null>'))
SELECT model_name, count(*) FILTER (WHERE new AND NOT old) AS inserted, count(*) FILTER (WHERE new AND old) AS updated,
       count(*) FILTER (WHERE old AND NOT new) AS kept, count(*) AS rows_stored
FROM joined GROUP BY 1"""
