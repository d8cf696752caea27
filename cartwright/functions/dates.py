"""Date parsing that gives NULL for bad text, whatever the session's ANSI or parser policy.

Both parsers pull the date out with a regular expression and build an ISO
``yyyy-MM-dd`` string that is then ``try_cast`` to a date. ``CAST(string AS DATE)``
does not consult ``spark.sql.legacy.timeParserPolicy``, and ``try_cast`` never
raises, so the result is the same under every session setting. Impossible calendar
days such as February 30 fail the cast and come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year text: optional leading white space, 1-2 digit month and day, a
# 4-digit year not followed by another digit; anything after that is ignored.
US_DATE_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)"

# ISO year-month-day text: surrounding blanks allowed, a time of day after a blank
# or a 'T' ignored.
ISO_DATE_PATTERN = r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ]|\s*$)"


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd_to_date(text: Column, pattern: str, year_group: int, month_group: int, day_group: int) -> Column:
    year = F.regexp_extract(text, pattern, year_group)
    month = F.regexp_extract(text, pattern, month_group)
    day = F.regexp_extract(text, pattern, day_group)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", iso).try_cast("date")


def parse_us_date(c: Column | str) -> Column:
    """Parse ``M/D/YYYY`` or ``MM/DD/YYYY`` text into a date; anything else gives NULL."""
    return _ymd_to_date(_to_col(c), US_DATE_PATTERN, 3, 1, 2)


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text (blanks around it, a time after it) into a date, else NULL."""
    return _ymd_to_date(_to_col(c), ISO_DATE_PATTERN, 1, 2, 3)


def first_of_month(c: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_to_col(c), "month")
