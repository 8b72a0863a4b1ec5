"""Text rules of the cleaning presets, as native Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.rules import NULL_TOKENS, WHITESPACE


def null_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens exactly, else the text."""
    return F.when(~c.isin(list(tokens)), c)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_token_of(name: str, strip_leading: bool = False, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``null_token`` of input column ``name`` (after ``ltrim`` when ``strip_leading``).

    Built from one SQL expression, so a wide row of fields costs one planner call
    per field instead of one per token.
    """
    ref = "`" + name.replace("`", "``") + "`"
    value = f"ltrim({ref})" if strip_leading else ref
    listed = ", ".join(_sql_text(t) for t in tokens)
    return F.expr(f"CASE WHEN {value} IN ({listed}) THEN NULL ELSE {value} END")


def strip_leading_spaces(c: Column) -> Column:
    """Remove leading U+0020 spaces only, as a reader that skips initial spaces does."""
    return F.ltrim(c)


def rstrip_whitespace(c: Column, chars: str = WHITESPACE) -> Column:
    """Remove every trailing whitespace code point (Python's ``str.rstrip()``)."""
    return F.rtrim(c, F.lit(chars))


def strip_whitespace(c: Column, chars: str = WHITESPACE) -> Column:
    """Remove leading and trailing whitespace code points (Python's ``str.strip()``)."""
    return F.btrim(c, F.lit(chars))


def replace_double_spaces(c: Column) -> Column:
    """Replace each non-overlapping pair of spaces by one, in a single left-to-right pass.

    Three spaces become two and four become two; the rule is deliberately not repeated.
    """
    return F.replace(c, F.lit("  "), F.lit(" "))


def strip_commas(c: Column) -> Column:
    """Remove every comma."""
    return F.translate(c, ",", "")


def replace_whole(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values, and null, pass through."""
    items = list(mapping.items())
    if not items:
        return c
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(c == F.lit(old), F.lit(new))
    return expr.otherwise(c)


def normalize_name(c: Column) -> Column:
    """Header cell to column name: trim whitespace, lower-case, spaces to underscores."""
    return F.replace(F.lower(strip_whitespace(c)), F.lit(" "), F.lit("_"))
