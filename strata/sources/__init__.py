"""Scans, sinks and the versioned table store."""

from strata.sources.store import TableStore
from strata.sources.tables import (
    env_scan,
    landing_scan,
    model_scan,
    named_inputs,
    read_table,
    resolve_environment,
    target_scan,
)

__all__ = [
    "TableStore",
    "env_scan",
    "landing_scan",
    "model_scan",
    "named_inputs",
    "read_table",
    "resolve_environment",
    "target_scan",
]
