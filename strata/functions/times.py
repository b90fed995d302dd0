"""Timestamp literals without time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime.

    Built from the value's text, so neither the Python process's nor the
    session's time zone can shift it (a plain ``lit`` of a datetime goes
    through the local zone).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
