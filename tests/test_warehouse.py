"""The warehouse run: its report, models that fail, and runs that are started again."""

from __future__ import annotations

import pytest

from strata.operators.audit import Run
from strata.plans.common import job_store
from strata.plans.warehouse import WAREHOUSE_RUN_REPORT_SQL, WarehouseModel, run_models, warehouse_run_report
from tests.conftest import assert_same_rows


def test_report(spark, sf001, duck):
    assert_same_rows(warehouse_run_report(spark, sf001), WAREHOUSE_RUN_REPORT_SQL, duck)


def test_a_failing_model_stops_only_those_that_need_it(spark):
    built, broken = [], [True]

    def model(name, needs=(), fails=False):
        def build(read, target, run):
            built.append(name)
            if fails and broken[0]:
                raise ValueError("no such column")
            parts = [read(n) for n in needs] or [read("rows")]
            return parts[0].select("id")
        return WarehouseModel(name, "id", build, needs)

    # Listed out of order on purpose: "last" needs "middle", which needs "first".
    models = [model("last", ("middle",)), model("apart"), model("middle", ("first",), fails=True), model("first")]
    sources, store, run = {"rows": spark.range(5)}, job_store(spark, "test_warehouse"), Run("run-1")
    got = {o.model: o for o in run_models(models, sources, store, run)}
    assert got["first"].counts.inserted == got["apart"].counts.inserted == 5
    assert got["middle"].error == "no such column" and got["last"].error == "needs middle"
    built.clear()
    broken[0] = False
    again = run_models(models, sources, store, run)
    assert built == ["middle", "last"] and all(o.counts.inserted == 5 for o in again)


def test_unknown_and_circular_needs_raise(spark):
    store = job_store(spark, "test_warehouse")
    with pytest.raises(ValueError):
        run_models([WarehouseModel("a", "id", None, ("b",))], {}, store, Run("r"))
    with pytest.raises(ValueError):
        run_models([WarehouseModel("a", "id", None, ("b",)), WarehouseModel("b", "id", None, ("a",))], {}, store, Run("r"))
