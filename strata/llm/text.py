"""Column expressions over document text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the space and the control characters tab to carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
