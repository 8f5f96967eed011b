"""Calendar columns used for grouping and display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date, zero-padded (2024-03)."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name(c: Column | str) -> Column:
    """Full English month name of a date (March)."""
    return F.date_format(_col(c), "MMMM")


def add_calendar_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, month, month_name, year_month and month_label ("March 2024").

    All five are null when the date is null.
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "month_name": month_name(d),
            "year_month": year_month(d),
            "month_label": F.date_format(d, "MMMM yyyy"),
        }
    )
