"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(branches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of source branches by column name; duplicates are kept."""
    if not branches:
        raise ValueError("no branches to union")
    return reduce(lambda a, b: a.unionByName(b), branches)


def exact_dedup(df: DataFrame) -> DataFrame:
    """Distinct rows: all columns equal, NULL equal to NULL, text compared exactly.

    Spark deduplicates with a partial aggregation on every map task before the
    shuffle, so files loaded twice collapse where they are read.
    """
    return df.distinct()
