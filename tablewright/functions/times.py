"""Date and time parsing in column expressions.

Two parsers live here:

* ``device_time``: the device clock text of a position report, which comes in
  several forms; the result is a wall-clock ``timestamp_ntz`` or NULL.
* ``lenient_date``: a date in a given pattern read the way a lenient calendar reads
  it, where a month or day past its end rolls forward.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .date_patterns import read_date
from .text import col_of, let

# Device time forms, tried in this order.
#   yyyy-MM-dd HH:mm:ss, optionally followed by a dot and ignored digits
_DASHED = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]+)?\z"
#   yyyyMMddHHmmss
_COMPACT = r"\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-5][0-9])\z"
#   yyyy/M/d H:mm:ss, with one- or two-digit month, day and hour
_SLASHED = r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])\z"


def _timestamp_from(c: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(c, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def _fixed_width(c: Column, pattern: str, starts: tuple[int, ...], widths: tuple[int, ...]) -> Column:
    """A form whose fields sit at fixed positions: one match, then substrings."""
    parts = [F.substring(c, s, w).try_cast("int") for s, w in zip(starts, widths)]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def device_time(c: str | Column) -> Column:
    """Parse a report's device time; NULL when no form gives a real instant.

    ``try_make_timestamp_ntz`` rejects impossible calendar values (a 30
    February, hour 24, minute 60), so ``0000-00-00 00:00:00`` is NULL too.
    """
    c = col_of(c)
    return F.coalesce(
        _fixed_width(c, _DASHED, (1, 6, 9, 12, 15, 18), (4, 2, 2, 2, 2, 2)),
        _fixed_width(c, _COMPACT, (1, 5, 7, 9, 11, 13), (4, 2, 2, 2, 2, 2)),
        _timestamp_from(c, _SLASHED),
    )


def format_device_time(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss")


def load_day(dt: str | Column) -> Column:
    """A load-day partition value ``yyyyMMdd`` as a date."""
    return F.try_to_date(col_of(dt), "yyyyMMdd")


def lenient_date(c: str | Column, pattern: str = "yyyy-M-d") -> Column:
    """The date that a text starts with, read leniently in a pattern; see
    :mod:`.date_patterns`.  NULL when the text does not start so, or the date is
    after year 9999."""
    return let(read_date(c, pattern)["day"], lambda day: F.when(day < F.lit("9999-12-31").cast("date"), day))
