"""URL and file name helpers used to name landed and staged files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUFFIX = r"(?s)\A.+(\.[^.]+)\z"


def file_name(url: Column) -> Column:
    """Text after the last '/'; a query string stays in the name."""
    return F.substring_index(url, "/", -1)


def suffix(name: Column) -> Column:
    """From the last '.' to the end; empty when there is none, it ends the name, or it starts it."""
    return F.regexp_extract(name, _SUFFIX, 1)


def stem(name: Column) -> Column:
    """The name without its suffix."""
    return F.substring(name, F.lit(1), F.char_length(name) - F.char_length(suffix(name)))


def prefix_url(href: Column, host: str) -> Column:
    """Put ``host`` in front of ``href`` by plain concatenation, with no URL resolution."""
    return F.concat(F.lit(host), href)
