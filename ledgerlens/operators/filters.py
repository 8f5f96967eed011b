"""Ledger filters.  An empty selection keeps every row.

Year and date filters compare the date column with date literals, so they
reach the Parquet scan as pushed filters; ``year(date) = ...`` would not.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.vocab import MONTH_NAMES


class InvalidDateRange(ValueError):
    """An end date without a start date, or a start after the end."""


def _years_predicate(years: Iterable[int], date_col: str) -> Column | None:
    d = F.col(date_col)
    pred = None
    for y in sorted(set(int(v) for v in years)):
        term = (d >= F.lit(_dt.date(y, 1, 1))) & (d < F.lit(_dt.date(y + 1, 1, 1)))
        pred = term if pred is None else pred | term
    return pred


def month_numbers(months: Iterable[int | str]) -> list[int]:
    """Month numbers from numbers 1-12 or English month names in any case."""
    by_name = {name.lower(): i + 1 for i, name in enumerate(MONTH_NAMES)}
    out = set()
    for m in months:
        if isinstance(m, str) and not m.strip().isdigit():
            key = m.strip().lower()
            if key not in by_name:
                raise ValueError(f"unknown month name: {m!r}")
            out.add(by_name[key])
        else:
            n = int(m)
            if not 1 <= n <= 12:
                raise ValueError(f"month out of range: {m!r}")
            out.add(n)
    return sorted(out)


def filter_years(df: DataFrame, years: Iterable[int] = (), date_col: str = "date") -> DataFrame:
    """Rows dated in one of ``years``; undated rows never pass."""
    pred = _years_predicate(years, date_col)
    return df if pred is None else df.where(pred)


def filter_months(df: DataFrame, months: Iterable[int | str] = (), date_col: str = "date") -> DataFrame:
    """Rows whose month of the year is chosen, in any year."""
    nums = month_numbers(months)
    return df.where(F.month(date_col).isin(nums)) if nums else df


def filter_categories(df: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    """Rows whose normalised category is one of ``categories``."""
    cats = sorted(set(categories))
    return df.where(F.col("category").isin(cats)) if cats else df


def filter_customers(df: DataFrame, customers: Iterable[str] = ()) -> DataFrame:
    """Rows whose customer equals a chosen name exactly; null never passes."""
    names = sorted(set(customers))
    return df.where(F.col("customer").isin(names)) if names else df


def filter_date_range(df: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None,
                      date_col: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end``; either bound may be left out only as
    described: an end without a start, or a start after the end, raises."""
    if end is not None and start is None:
        raise InvalidDateRange("an end date needs a start date")
    if start is not None and end is not None and start > end:
        raise InvalidDateRange("the start date is after the end date")
    d = F.col(date_col)
    if start is not None:
        df = df.where(d >= F.lit(start))
    if end is not None:
        df = df.where(d <= F.lit(end))
    return df


def filter_ledger(df: DataFrame, years: Iterable[int] = (), months: Iterable[int | str] = (),
                  categories: Iterable[str] = (), customers: Iterable[str] = (),
                  start: _dt.date | None = None, end: _dt.date | None = None,
                  date_col: str = "date") -> DataFrame:
    """All filters ANDed; category and customer apply where the ledger has them."""
    out = filter_years(df, years, date_col)
    out = filter_months(out, months, date_col)
    if "category" in df.columns:
        out = filter_categories(out, categories)
    if "customer" in df.columns:
        out = filter_customers(out, customers)
    return filter_date_range(out, start, end, date_col)
