"""Day-first business dates as typed by hand into the ledgers.

Accepted forms are ``d/m/yy``, ``d/m/yyyy`` and ``d/Mon/yyyy`` (English
three-letter month, any case).  Two-digit years 69-99 are 19yy and 00-68
are 20yy, the pivot of C's ``%y``.  Dates that do not exist, such as
31/02/24, parse to null; so does anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col
from ledgerlens.vocab import MONTH_ABBREVIATIONS

DATE_PATTERN = r"^(\d{1,2})/(\d{1,2}|[A-Za-z]{3})/(\d{2}|\d{4})$"
STAMP_PATTERN = r"^\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2} EAT$"


def parse_day_first_date(c: Column | str) -> Column:
    """Parse a trimmed day-first date cell to ``DateType``; null when it fails.

    One anchored regex checks the shape; the parts then come from a split on
    ``/`` and the date is built from numbers, with no text formatting.
    """
    s = _col(c)
    parts = F.split(s, "/")
    day, mon, yr = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    numeric_month = F.length(mon) <= 2
    month_no = F.when(numeric_month, mon.try_cast("int")).otherwise(
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(mon)).cast("int"))
    yy = yr.try_cast("int")
    year = F.when(F.length(yr) == 2, F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)).otherwise(yy)
    shape_ok = s.rlike(DATE_PATTERN) & (numeric_month | (F.length(yr) == 4))
    made = F.try_make_timestamp_ntz(year, month_no, day.try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(shape_ok, made.cast("date"))


def parse_entry_stamp_date(c: Column | str) -> Column:
    """Local calendar date of an entry stamp ``dd-Mon-yyyy HH:MM:SS EAT``.

    The stamp is written in local time, so its date part is the local date.
    Null unless the whole stamp, time included, is valid.
    """
    s = _col(c)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])

    def num(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    month_no = F.array_position(months, F.lower(F.substring(s, 4, 3))).cast("int")
    stamp = F.try_make_timestamp_ntz(num(8, 4), month_no, num(1, 2), num(13, 2), num(16, 2), num(19, 2))
    return F.when(s.rlike(STAMP_PATTERN), stamp.cast("date"))
