"""Management chains and identity resolution agree with recursive SQL at sf0.01."""

import pytest

from strata.plans import people
from tests.conftest import assert_same_rows

CASES = [
    (people.owner_hierarchy_levels, people.OWNER_HIERARCHY_LEVELS_SQL),
    (people.lead_owner_l4_manager, people.LEAD_OWNER_L4_MANAGER_SQL),
    (people.lead_identity_graph, people.LEAD_IDENTITY_GRAPH_SQL),
    (people.lead_golden_record, people.LEAD_GOLDEN_RECORD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)


def test_loop_and_deep_chain(spark):
    # Made-up users: a chain u1 <- u2 <- u3 <- u4 <- u5, a two-user loop x1 <-> x2 with y below it,
    # and a manager id that names no user.
    rows = [("u1", "A", None), ("u2", "B", "u1"), ("u3", "C", "u2"), ("u4", "D", "u3"), ("u5", "E", "u4"),
            ("x1", "X1", "x2"), ("x2", "X2", "x1"), ("y", "Y", "x1"), ("z", "Z", "nobody")]
    users = spark.createDataFrame(rows, "user_id string, full_name string, manager_id string")
    got = {r["user_id"]: r.asDict() for r in people.hierarchy_levels(users).collect()}
    assert got["u1"]["level"] == 1 and got["u5"]["level"] == 5
    assert got["u5"]["top_manager_id"] == "u1"
    assert got["u4"]["level_4_manager_id"] == "u4" and got["u5"]["level_4_manager_name"] == "D"
    assert got["u3"]["level_4_manager_id"] is None
    assert all(got[u]["in_loop"] and got[u]["level"] is None for u in ("x1", "x2", "y"))
    assert got["z"]["level"] == 1 and not got["z"]["in_loop"]
