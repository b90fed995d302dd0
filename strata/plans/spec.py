"""Declarative mapping specification of a model.

The same information a mapping workbook carries (model sheet, table setup,
column mappings) as plain Python values. Expressions are Spark SQL text or
Columns, so any Spark built-in can appear in a mapping, filter or condition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

from strata.operators.survivorship import Tier


@dataclass(frozen=True)
class Lookup:
    """One join of a branch: shared input, role alias, condition and type (JOIN or LEFT JOIN).

    ``within`` gives a value and the two ends of the range that must hold it, as
    expressions over the aliases; ``on`` may then be None. Use it where the condition
    has no equality, so that rows and ranges meet by value instead of all with all.
    """

    input: str
    alias: str
    on: str | Column | None
    how: str = "left"
    within: tuple[str, str, str] | None = None


@dataclass(frozen=True)
class Branch:
    """One source system: its driving input, lookups and which mapping it reads.

    ``override`` drives the branch from another named relation (for example a
    derived one); ``existing`` names an overlay relation whose non-NULL values
    win in precedence rules.
    """

    name: str
    driving: str
    system: str | None = None
    lookups: Sequence[Lookup] = ()
    override: str | None = None
    existing: str | None = None

    @property
    def source(self) -> str:
        return self.override or self.driving

    @property
    def mapping_key(self) -> str:
        return self.system or self.name


@dataclass(frozen=True)
class ColumnSpec:
    """A target column: ordinal, type, one expression per source system, merge rule.

    ``rule`` matters in the conformed zone only: ``'group by'``, ``'max'``,
    ``'min'`` or a sequence of :class:`Tier`. A missing or None source
    expression is a typed NULL.
    """

    target: str
    ordinal: float
    dtype: str | None
    sources: Mapping[str, str | Column | None] = field(default_factory=dict)
    rule: str | Sequence[Tier] | None = None


@dataclass(frozen=True)
class ModelSpec:
    """A model: name, zone (also the audit prefix), key, columns and branches."""

    name: str
    zone: str
    key: str
    columns: Sequence[ColumnSpec]
    branches: Sequence[Branch]
    materialized: str = "table"
    key_inputs: tuple[str, str] = ("source_system_name", "source_system_record_id")
