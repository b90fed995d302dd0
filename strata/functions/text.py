"""Text normalization used for matching and grouping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(c: Column | str) -> Column:
    """Email with leading and trailing spaces removed, in lower case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def nonblank_email_key(c: Column | str) -> Column:
    """As :func:`email_key`, but an empty result becomes NULL."""
    key = email_key(c)
    return F.when(key != "", key)


def source_key(c: Column | str, missing: str = "unknown") -> Column:
    """Trimmed, lower-cased category text; ``missing`` when NULL or empty."""
    key = F.lower(F.trim(_col(c)))
    return F.when(key.isNull() | (key == ""), F.lit(missing)).otherwise(key)


def trimmed_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text (sales regions typed by hand)."""
    return F.upper(F.trim(_col(c)))


_NON_WORD = re.compile(r"\W+")


def normalize_name(name: str) -> str:
    """Lower-cases a column name and turns each run of non-word characters into ``_``.

    Underscores count as word characters and nothing is trimmed, so
    ``Amount ($)`` becomes ``amount_`` and ``MAL__C`` becomes ``mal__c``.
    """
    return _NON_WORD.sub("_", name.lower())
