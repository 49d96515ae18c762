"""Strict parsers from feed text to typed Staging values.

Blank text is null; anything that does not match the strict format is also
null, and the audit in ``operators.items.cast_failures`` reports it. All
parsers trim Unicode whitespace first, so ' -150 ' parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteyard.functions.text import strip_ws

DATE_PATTERN = r"\A[0-9]{8}\z"
BIGINT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_date(raw: Column) -> Column:
    """Eight ASCII digits yyyyMMdd naming a real calendar date."""
    t = strip_ws(raw)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def parse_bigint(raw: Column) -> Column:
    """Optional sign and ASCII digits within the bigint range."""
    t = strip_ws(raw)
    return F.when(t.rlike(BIGINT_PATTERN), t.try_cast("bigint"))


def parse_rate(raw: Column) -> Column:
    """A decimal (optional fraction and exponent) that fits decimal(18,6)
    exactly, without rounding away any digit.

    A cast rounds silently, so the decimal places are counted in the text:
    digits after the point, less trailing zeros, less the exponent.
    """
    t = strip_ws(raw)
    number = F.regexp_extract(t, r"\A[+-]?([0-9.]*)", 1)
    digits = F.replace(number, F.lit("."), F.lit(""))
    significant = F.regexp_replace(digits, "0+$", "")
    fraction = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    places = fraction - (F.length(digits) - F.length(significant)) - exponent
    exact = (significant == "") | (places <= 6)
    return F.when(t.rlike(DECIMAL_PATTERN) & exact, t.try_cast("decimal(18,6)"))
