"""Whole numbers from free text, rounded exactly (no floating point)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional '-', digits, and an optional '.' followed by digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
MILLIONS_NUMBER = r"^-?[0-9]+(\.[0-9]+)?[Mm]$"


def _round_unsigned(digits: Column, fraction: Column, shift: int) -> Column:
    """Rounds ``digits.fraction * 10**shift`` half up, from the text alone.

    The integer part and the first ``shift`` fraction digits form the scaled
    integer; the next fraction digit decides the rounding.
    """
    padded = F.rpad(F.coalesce(fraction, F.lit("")), shift + 1, "0")
    scaled = F.concat(digits, F.substring(padded, 1, shift)) if shift else digits
    whole = scaled.try_cast("decimal(38,0)")
    bump = F.when(F.substring(padded, shift + 1, 1) >= F.lit("5"), 1).otherwise(0)
    return (whole + bump).cast("decimal(38,0)")


def round_plain_decimal(c: Column | str) -> Column:
    """A plain decimal number in text (spaces trimmed), rounded half away from zero.

    Anything that is not an optional '-', digits and an optional fraction gives NULL.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_extract(text, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    magnitude = _round_unsigned(digits, fraction, 0)
    signed = F.when(text.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(text.rlike(PLAIN_NUMBER), signed.cast("decimal(38,0)"))


def parse_revenue(c: Column | str) -> Column:
    """Reads free-text annual revenue as a struct ``(annual_revenue, parse_status)``.

    The text is trimmed and its commas deleted. A number >= 0 gives status
    ``ok`` and its value rounded half away from zero; the same followed by
    ``M``/``m`` gives ``millions`` and the number times 1,000,000; a number
    below zero (with or without the suffix) gives ``negative``; NULL gives
    ``missing``; anything else, the empty text included, ``invalid``.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.trim(raw), ",", "")
    body = F.regexp_replace(text, "[Mm]$", "")
    digits = F.regexp_extract(body, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(body, r"\.([0-9]+)$", 1)
    is_plain = text.rlike(PLAIN_NUMBER)
    is_millions = text.rlike(MILLIONS_NUMBER)
    negative = body.startswith("-") & body.rlike("[1-9]")
    status = (
        F.when(raw.isNull(), "missing")
        .when((is_plain | is_millions) & negative, "negative")
        .when(is_plain, "ok")
        .when(is_millions, "millions")
        .otherwise("invalid")
    )
    value = (
        F.when(status == "ok", _round_unsigned(digits, fraction, 0))
        .when(status == "millions", _round_unsigned(digits, fraction, 6))
        .cast("decimal(38,0)")
    )
    return F.struct(value.alias("annual_revenue"), status.alias("parse_status"))
