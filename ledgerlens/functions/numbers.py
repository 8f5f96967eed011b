"""Amounts and weights typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.text import _col, trim_unicode

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction such as ".50".  No exponent, no currency, no units.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_NUMBER = r"^\d+$"
UNIT_SUFFIX = r"(?i)\s*kgs?\s*"


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2,
                  strip_commas: bool = True) -> Column:
    """Parse a trimmed cell as a plain decimal number; null when it is not one.

    Thousands commas are removed first unless ``strip_commas`` is false.
    A value too large for the decimal type is null as well.
    """
    s = _col(c)
    if strip_commas:
        s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(DecimalType(precision, scale)))


def parse_whole_number(c: Column | str) -> Column:
    """A whole number of digits (commas allowed) as ``bigint``; null otherwise."""
    s = F.regexp_replace(_col(c), ",", "")
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("bigint"))


def strip_units(c: Column | str) -> Column:
    """Remove a ``KG``/``KGS`` unit in any case, with its surrounding spaces."""
    return trim_unicode(F.regexp_replace(_col(c), UNIT_SUFFIX, ""))
