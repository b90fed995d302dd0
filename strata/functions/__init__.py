"""Column expressions built from Spark's own functions (all JVM-side)."""

from strata.functions.keys import surrogate_key
from strata.functions.numbers import parse_revenue, round_plain_decimal
from strata.functions.payload import parse_payload
from strata.functions.text import email_key, nonblank_email_key, normalize_name, source_key, trimmed_upper
from strata.functions.times import ntz

__all__ = [
    "email_key",
    "nonblank_email_key",
    "normalize_name",
    "ntz",
    "parse_payload",
    "parse_revenue",
    "round_plain_decimal",
    "source_key",
    "surrogate_key",
    "trimmed_upper",
]
