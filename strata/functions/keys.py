"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"


def surrogate_key(*columns: Column | str, separator: str = "-", null_token: str = NULL_TOKEN) -> Column:
    """Lower-case MD5 hex of the inputs as text, joined by ``separator``.

    NULL inputs are written as ``null_token`` (``concat_ws`` alone would skip
    them, so ``('a', NULL)`` and ``('a',)`` would collide). Numbers are cast to
    their decimal text. Note that with the default separator ``('a-b', 'c')``
    and ``('a', 'b-c')`` give the same key.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
        for c in columns
    ]
    return F.md5(F.concat_ws(separator, *parts))
