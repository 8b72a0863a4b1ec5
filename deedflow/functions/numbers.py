"""Conversion of exported numeric text to typed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.functions.text import strip_whitespace

# A decimal numeral: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Anything else, such as '1,250' or '$5', is rejected.
NUMERAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_numeral(c: Column) -> Column:
    """The value of a decimal numeral as a double, ignoring surrounding whitespace; else null."""
    t, whole = strip_whitespace(c), c.try_cast("long")
    # Nearly all values are plain whole numbers, which come back as the same text.
    return F.when(whole.cast("string") == c, whole.cast("double")).when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def to_number(c: Column, target: str) -> Column:
    """Convert numeral text to ``target``.

    Integer targets take the value truncated toward zero, exactly, and are null when it
    is out of range; ``double`` keeps the value. Plain whole numbers, nearly all of the
    data, take one direct conversion. Only what that refuses is matched as a numeral.
    """
    if target == "double":
        return parse_numeral(c)
    t = strip_whitespace(c)
    whole = F.substring_index(t, ".", 1)
    exact = F.when(whole.isin("", "+", "-"), F.lit(0).cast(target)).otherwise(whole.try_cast(target))
    scaled = t.try_cast("decimal(38,18)")
    truncated = F.when(scaled < 0, F.ceil(scaled)).otherwise(F.floor(scaled)).try_cast(target)
    other = F.when(t.rlike(NUMERAL_PATTERN), F.when(F.lower(t).contains("e"), truncated).otherwise(exact))
    # The cast ignores whitespace around plain numbers by itself.
    return F.coalesce(c.try_cast(target), F.when(c.isNotNull(), F.coalesce(t.try_cast(target), other)))


def null_infinity(c: Column) -> Column:
    """Null for positive or negative infinity; finite values, NaN and null unchanged."""
    return F.when(~c.isin(float("inf"), float("-inf")) | c.isNull() | F.isnan(c), c)


def strip_trailing_point_zero(c: Column) -> Column:
    """Remove one trailing '.0' (a postal code read back as '11216.0')."""
    return F.regexp_replace(c, r"\.0\z", "")
