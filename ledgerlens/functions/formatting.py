"""Display text for report tables.

Numbers are rounded half to even, as ``format_number`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col


def date_text(c: Column | str) -> Column:
    """``05/Mar/2024``; the empty string for a null date."""
    return F.coalesce(F.date_format(_col(c), "dd/MMM/yyyy"), F.lit(""))


def money_text(c: Column | str) -> Column:
    """Whole shillings with thousands commas (50,000); a null amount is ``0``."""
    return F.coalesce(F.format_number(_col(c), 0), F.lit("0"))


def kg_text(c: Column | str) -> Column:
    """Kilograms to one decimal with thousands commas (1,234.5); a null weight is ``0``."""
    return F.coalesce(F.format_number(_col(c), 1), F.lit("0"))


def short_label(c: Column | str, width: int = 20) -> Column:
    """The first ``width`` characters followed by ``...`` when the text is longer."""
    s = _col(c)
    return F.when(F.length(s) > width, F.concat(F.substring(s, 1, width), F.lit("..."))).otherwise(s)


def count_label(n: Column | str, noun: str) -> Column:
    """``1 line item``, ``3 line items``: a count with its noun, plural unless 1."""
    c = _col(n)
    return F.concat(c.cast("string"), F.lit(" "), F.lit(noun), F.when(c == 1, F.lit("")).otherwise(F.lit("s")))
