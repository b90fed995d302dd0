"""The conformed contact table agrees with its SQL at sf0.01."""

from strata.plans import contacts
from tests.conftest import assert_same_rows


def test_two_runs_match_sql(spark, duck, sf001):
    assert_same_rows(contacts.conformed_contact_two_branches(spark, sf001),
                     contacts.CONFORMED_CONTACT_TWO_BRANCHES_SQL, duck)
