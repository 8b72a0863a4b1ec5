"""Sale date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.functions.text import strip_whitespace

ISO_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
US_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_sale_date(c: Column) -> Column:
    """Parse 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS' or 'M/D/YYYY' into a timestamp without zone.

    Surrounding whitespace is ignored. Text that does not name a real calendar date
    and time ('2019-02-30', '00/00/0000', 'TBD') gives null. The first two forms are
    matched once and cast directly; only other text is tried as the third.
    """
    t = strip_whitespace(c)
    parts = F.split(t, "/")
    year, month, day = (F.get(parts, i).try_cast("int") for i in (2, 0, 1))
    zero = F.lit(0)
    us = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero.cast("decimal(16,6)"))
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp_ntz")).when(t.rlike(US_PATTERN), us)


def sale_year(ts: Column) -> Column:
    """Four-digit year of a timestamp, as text; null for null."""
    return F.lpad(F.year(ts).cast("string"), 4, "0")
