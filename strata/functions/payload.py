"""Web-form JSON payloads, parsed JVM-side with Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _member(v: Column, name: str, json_type: str, spark_type: str) -> Column:
    path = f"$.{name}"
    member = F.call_function("variant_get", v, F.lit(path))
    return F.when(F.call_function("schema_of_variant", member) == F.lit(json_type),
                  F.call_function("try_variant_get", v, F.lit(path), F.lit(spark_type)))


def parse_payload(payload: Column | str) -> Column:
    """Parses a JSON payload into ``(payload_status, budget, currency, consent)``.

    ``payload_status`` is ``missing`` for NULL, ``ok`` for a valid JSON
    object and ``invalid`` otherwise (truncated text, arrays, scalars).
    ``budget``, ``currency`` and ``consent`` are the object's top-level members
    when they hold a JSON integer, string and boolean respectively, else NULL;
    all three are NULL unless the status is ``ok``.
    """
    raw = F.col(payload) if isinstance(payload, str) else payload
    # The parser stops at the end of a value; inside brackets, text after it is an error or a second element.
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), raw, F.lit("]")))
    v = F.call_function("variant_get", listed, F.lit("$[0]"))
    alone = F.call_function("variant_get", listed, F.lit("$[1]")).isNull()
    is_object = F.coalesce(F.call_function("schema_of_variant", v).startswith("OBJECT") & alone, F.lit(False))
    status = F.when(raw.isNull(), "missing").when(is_object, "ok").otherwise("invalid")
    ok = status == "ok"
    return F.struct(
        status.alias("payload_status"),
        F.when(ok, _member(v, "budget", "BIGINT", "bigint")).alias("budget"),
        F.when(ok, _member(v, "currency", "STRING", "string")).alias("currency"),
        F.when(ok, _member(v, "consent", "BOOLEAN", "boolean")).alias("consent"),
    )
