"""Merged leads, disclosure of personal data and account matches, against their SQL and on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from strata.plans import accounts, disclosure, merges
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (merges.lead_merge_resolution, merges.LEAD_MERGE_RESOLUTION_SQL),
    (disclosure.personal_data_disclosure, disclosure.PERSONAL_DATA_DISCLOSURE_SQL),
    (accounts.lead_account_match, accounts.LEAD_ACCOUNT_MATCH_SQL),
], ids=["merges", "disclosure", "accounts"])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck)


def test_chains_end_at_survivors_outside_or_in_loops(spark):
    # Made-up leads: a long chain to l0, one that leaves the table, a loop of two with a lead below it, and a lead that is its own master.
    rows = [("l0", None)] + [(f"l{i}", f"l{i - 1}") for i in range(1, 40)]
    rows += [("a", "b"), ("b", "gone"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")]
    survivors = merges.merge_survivors(spark.createDataFrame(rows, "ID string, MASTERRECORDID string")).persist()
    got = {r["lead_id"]: tuple(r)[1:] for r in survivors.collect()}
    assert got == {f"l{i}": ("l0", "found", i) for i in range(1, 40)} | {
        "a": ("gone", "outside", 2), "b": ("gone", "outside", 1)} | {k: (None, "loop", None) for k in "xyzs"}
    named = spark.createDataFrame([(1, "l7"), (1, "l7"), (2, "x"), (3, None), (4, "l0"), (5, "a")], "id int, lead string")
    moved = merges.point_at_survivors(named, "lead", survivors)
    assert sorted(map(tuple, moved.collect()), key=str) == [(1, "l0"), (1, "l0"), (2, "x"), (3, None), (4, "l0"), (5, "gone")]
    survivors.unpersist()


def test_no_merged_leads(spark):
    assert merges.merge_survivors(spark.createDataFrame([("l0", None)], "ID string, MASTERRECORDID string")).count() == 0


def test_rows_found_by_lead_and_by_email_count_once(spark):
    # Made-up people: two requests share an address; one row names a lead and has its address, one has the address only.
    rows = spark.createDataFrame(
        [(1, "r1", " A@x.org", Decimal("0")), (1, "r1", " A@x.org", Decimal("0")), (2, None, "a@X.org ", None), (3, None, None, None), (4, "r2", "", None)],
        "id int, lead string, email string, place decimal(38,16)")
    requests = spark.createDataFrame([("r1",), ("r2",)], "request_lead_id string")
    emails = spark.createDataFrame([("r1", "a@x.org")], "request_lead_id string, __email string")
    got = disclosure.personal_values(rows, "id", "lead", "email", ["email", "place"], requests, emails)
    assert sorted(map(tuple, got.collect())) == [
        ("r1", "1", "email", " A@x.org", 2), ("r1", "1", "place", "0.0000000000000000", 2),
        ("r1", "2", "email", "a@X.org ", 1), ("r2", "4", "email", "", 1)]
