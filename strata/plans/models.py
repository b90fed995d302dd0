"""Model builders: sanitized, conformed, mapped and incremental models.

Each returns a DataFrame; nothing is collected. A model is a union of source
branches (lookups, mappings, and in the conformed zone merge rules), then a
surrogate key, audit columns from one join to the previous output, the typed
column contract and a change tag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.functions.text import normalize_name
from strata.operators.audit import Run, audit_columns, audit_names, upsert
from strata.operators.joins import lookup_chain
from strata.operators.projection import after_high_water_mark, apply_contract
from strata.operators.setops import union_sources
from strata.operators.survivorship import precedence, with_overlay
from strata.plans.spec import Branch, ColumnSpec, ModelSpec
from strata.sources.store import TableStore

AUDIT_ORDINAL = 1000


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _typed_null(c: ColumnSpec) -> Column:
    return F.lit(None).cast(c.dtype or "string")


def _mapped(c: ColumnSpec, branch: Branch) -> Column:
    e = c.sources.get(branch.mapping_key)
    if e is None:
        return _typed_null(c)
    out = _expr(e)
    return out.cast(c.dtype) if c.dtype else out


def source_branch(inputs: Mapping[str, DataFrame], branch: Branch, columns: Sequence[ColumnSpec]) -> DataFrame:
    """Drives from the override relation if set, else the primary input; applies lookups and mappings.

    Each branch is cast to the contract types before the union, so branches of
    different source types never meet as mixed types.
    """
    if not any(branch.mapping_key in c.sources for c in columns):
        raise ValueError(f"source system {branch.mapping_key!r} has no mapping column")
    driving = inputs.get(branch.source)
    if driving is None:
        raise KeyError(f"input {branch.source!r} is not bound")
    df = lookup_chain(driving.alias(branch.source), inputs, branch.lookups)
    return df.select(*[_mapped(c, branch).alias(normalize_name(c.target)) for c in columns])


def _driving_column(e: str | Column | None, alias: str, columns: Sequence[str]) -> str | None:
    """The driving relation's column that ``e`` plainly names, in any case and with or without the alias."""
    if not isinstance(e, str):
        return None
    prefix, _, name = e.strip().replace("`", "").rpartition(".")
    if prefix and prefix.lower() != alias.lower():
        return None
    return next((c for c in columns if c.lower() == name.lower()), None)


def _merged_branch(inputs: Mapping[str, DataFrame], branch: Branch, columns: Sequence[ColumnSpec], key: str) -> DataFrame:
    """A conformed branch: lookups, optional overlay and one aggregation by the merge rules."""
    if not any(branch.mapping_key in c.sources for c in columns):
        raise ValueError(f"source system {branch.mapping_key!r} has no mapping column")
    src = branch.source
    driving = inputs.get(src)
    if driving is None:
        raise KeyError(f"input {src!r} is not bound")
    df = lookup_chain(driving.alias(src), inputs, branch.lookups)

    def named(e: str | Column | None) -> str | None:
        return _driving_column(e, src, driving.columns)

    touched = set()
    for c in columns:
        e = c.sources.get(branch.mapping_key)
        if not isinstance(c.rule, (list, tuple)) or e is None:
            continue
        read = [t.column for t in c.rule] + ([e] if branch.existing is not None else [])
        unknown = [r for r in read if named(r) is None]
        if unknown:
            raise ValueError(f"precedence column {c.target!r} reads {unknown}, no plain column of {src!r}")
        touched |= {named(r) for r in read}
    star: dict[str, Column] = {}
    if branch.existing is not None:
        existing = inputs[branch.existing]
        stored = {c.lower() for c in existing.columns}
        df, star = with_overlay(df, existing, key, sorted(c for c in touched if c.lower() in stored), src)

    def value(c: ColumnSpec, e: str | Column | None) -> Column:
        if e is None:
            return _typed_null(c)
        return F.col(f"{src}.{named(e)}") if named(e) else _expr(e)

    groups, aggs, passthrough = [], [], []
    for c in columns:
        name = normalize_name(c.target)
        e = c.sources.get(branch.mapping_key)
        rule = c.rule
        if rule is None or (isinstance(rule, str) and not rule.strip()):
            passthrough.append(name)
            continue
        if isinstance(rule, str) and rule.strip().lower() == "group by":
            groups.append(value(c, e).alias(name))
        elif isinstance(rule, str) and rule.strip().lower() in ("max", "min"):
            aggs.append(getattr(F, rule.strip().lower())(value(c, e)).alias(name))
        elif isinstance(rule, (list, tuple)):
            if e is None:
                aggs.append(F.first(_typed_null(c)).alias(name))
                continue
            tested = {t.column: star.get(named(t.column), F.col(f"{src}.{named(t.column)}")) for t in rule}
            aggs.append(precedence(star.get(named(e), value(c, e)), rule, tested=tested).alias(name))
        else:
            raise ValueError(f"unknown merge rule {rule!r} for column {c.target!r}")
    if not groups and not aggs:
        return df.select(*[_mapped(c, branch).alias(normalize_name(c.target)) for c in columns])
    if passthrough:
        raise ValueError(f"columns {passthrough} need a merge rule in an aggregating branch")
    merged = df.groupBy(*groups).agg(*aggs) if aggs else df.select(*groups).distinct()
    out = []
    for c in columns:
        name = normalize_name(c.target)
        col = F.col(name)
        out.append((col.cast(c.dtype) if c.dtype else col).alias(name))
    return merged.select(*out)


def _contract(spec: ModelSpec) -> list[tuple[str, str | None]]:
    ordered = sorted(spec.columns, key=lambda c: c.ordinal)
    return [(normalize_name(c.target), c.dtype) for c in ordered]


def build_model(spec: ModelSpec, inputs: Mapping[str, DataFrame], target: DataFrame | None, run: Run,
                tag: str | None = "change_type", null_equal: bool = False) -> DataFrame:
    """Builds a model from its spec: branches, union, key, audit, contract and tag.

    ``sanitized`` generates the surrogate key from the system name and record
    id and ignores merge rules; ``conformed`` applies merge rules inside each
    branch before the union; any other zone maps columns and takes its key
    from a mapped column. ``target`` is the model's previous output, read once
    by the caller, or None on the first run. With ``null_equal`` a NULL key
    finds the target's row with a NULL key.
    """
    zone = spec.zone.strip().lower()
    if zone == "conformed":
        branches = [_merged_branch(inputs, b, spec.columns, spec.key) for b in spec.branches]
    else:
        branches = [source_branch(inputs, b, spec.columns) for b in spec.branches]
    combined = union_sources(branches)
    contract = _contract(spec)
    if zone == "sanitized":
        key_cols = [normalize_name(k) for k in spec.key_inputs]
        combined = combined.select(surrogate_key(*key_cols).alias(spec.key), *combined.columns)
        contract = [(spec.key, None)] + [c for c in contract if c[0] != spec.key]
    elif spec.key not in combined.columns:
        raise ValueError(f"model key {spec.key!r} must be a mapped column outside the sanitized zone")
    audited = audit_columns(combined, target, spec.key, spec.zone, run, tag=tag, null_equal=null_equal)
    audit = [(n, None) for n in audit_names(spec.zone)]
    tail = [(tag, None)] if tag else []
    return apply_contract(audited, contract + audit + tail)


def newer_groups(upstream: DataFrame, group: str | Column, watermark: str, mark) -> DataFrame:
    """All rows of the groups in which some row is newer than ``mark`` (None: all rows).

    A stored aggregate stays right if only these groups are merged anew, each from
    all of its rows. NULL is a group like any other; a NULL time is never newer. The
    groups are found from two columns, and Spark broadcasts them while they are few.
    """
    if mark is None:
        return upstream
    newer = upstream.where(F.col(watermark) > F.lit(mark).cast("timestamp_ntz"))
    touched = newer.select(_expr(group).alias("__group")).distinct()
    return upstream.join(touched, _expr(group).eqNullSafe(F.col("__group")), "left_semi")


def incremental_model(
    upstream: DataFrame,
    target: DataFrame | None,
    contract: Sequence[tuple[str, str | None]],
    key: str,
    watermark: str,
    run: Run,
    zone: str = "conformed",
    extra: Sequence[str] = (),
    mark=None,
    check_unique: bool = True,
    batch_only: bool = False,
) -> DataFrame:
    """One incremental load: high-water filter, typed contract, audit, upsert.

    ``upstream`` carries the contract columns (and any ``extra`` new ones).
    Rows newer than the target's greatest ``watermark`` form the batch; they
    are cast to the contract, stamped with audit columns from one join to the
    same target snapshot, tagged I/U (tag dropped before storing) and merged
    on ``key``: untouched target rows stay as they are, matched rows are
    replaced whole, new keys are added and new columns widen the table. The
    caller reads ``target`` once and writes the result to a new location.

    ``mark`` passes the target's greatest ``watermark`` if the caller knows it;
    ``check_unique=False`` is for batches whose keys are unique by construction.
    ``batch_only`` returns the batch with its tags in ``change_type``, to be
    merged by the caller.
    """
    batch = after_high_water_mark(upstream, target, watermark, mark=mark)
    typed = apply_contract(batch, list(contract) + [(c, None) for c in extra])
    audited = audit_columns(typed, target, key, zone, run, tag="change_type")
    return audited if batch_only else upsert(target, audited.drop("change_type"), [key], check_unique=check_unique)


def run_model(spec: ModelSpec, inputs: Mapping[str, DataFrame], store: TableStore, run: Run) -> DataFrame:
    """Builds a model against its stored table and stores the result as the spec's materialization says.

    ``table`` keeps this run's rows alone; ``incremental`` merges them into the
    stored table on the spec's key. The run's rows, each tagged ``I`` or ``U``
    in ``change_type``, are stored first, as ``<name>_changes``, so they are
    computed once.
    """
    kind = spec.materialized.strip().lower()
    if kind not in ("table", "incremental"):
        raise ValueError(f"model {spec.name!r} has unknown materialization {spec.materialized!r}")
    target = store.read(spec.name)
    rows = store.write(f"{spec.name}_changes", build_model(spec, inputs, target, run)).drop("change_type")
    return store.write(spec.name, upsert(target, rows, [spec.key]) if kind == "incremental" else rows)


def _with_zone(spec: ModelSpec, zone: str) -> ModelSpec:
    if spec.zone.strip().lower() != zone:
        raise ValueError(f"model {spec.name!r} is in zone {spec.zone!r}, not {zone!r}")
    return spec


def sanitized_model(spec: ModelSpec, inputs: Mapping[str, DataFrame], target: DataFrame | None, run: Run) -> DataFrame:
    """Sanitized zone: branches, union, surrogate key first, audit columns, contract, change tag."""
    return build_model(_with_zone(spec, "sanitized"), inputs, target, run)


def conformed_model(spec: ModelSpec, inputs: Mapping[str, DataFrame], target: DataFrame | None, run: Run) -> DataFrame:
    """Conformed zone: merge rules inside each branch, then union, audit columns, contract, change tag."""
    return build_model(_with_zone(spec, "conformed"), inputs, target, run)


def mapped_model(spec: ModelSpec, inputs: Mapping[str, DataFrame], target: DataFrame | None, run: Run) -> DataFrame:
    """Any other zone: mapped branches keyed on a mapped column, with audit columns and change tag."""
    if spec.zone.strip().lower() in ("sanitized", "conformed"):
        raise ValueError(f"model {spec.name!r} is in zone {spec.zone!r}; use its own builder")
    return build_model(spec, inputs, target, run)
