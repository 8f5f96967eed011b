"""Filter jobs over the typed ledgers.  Every selection defaults to empty,
which keeps every row."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import filters as F
from ledgerlens.plans import inputs


def filter_years(spark: SparkSession, source_dir: str, years: Iterable[int] = ()) -> DataFrame:
    """Costs dated in the chosen years."""
    return F.filter_years(inputs.costs(spark, source_dir), years)


def filter_months(spark: SparkSession, source_dir: str, months: Iterable[int | str] = ()) -> DataFrame:
    """Sales lines in the chosen months of the year."""
    return F.filter_months(inputs.sales(spark, source_dir), months)


def filter_categories(spark: SparkSession, source_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    """Costs in the chosen categories."""
    return F.filter_categories(inputs.costs(spark, source_dir), categories)


def filter_customers(spark: SparkSession, source_dir: str, customers: Iterable[str] = ()) -> DataFrame:
    """Sales lines of the chosen customers."""
    return F.filter_customers(inputs.sales(spark, source_dir), customers)


def filter_date_range(spark: SparkSession, source_dir: str, start: _dt.date | None = None,
                      end: _dt.date | None = None) -> DataFrame:
    """Costs dated within an inclusive range."""
    return F.filter_date_range(inputs.costs(spark, source_dir), start, end)


def filter_ledger(spark: SparkSession, source_dir: str, years: Iterable[int] = (),
                  months: Iterable[int | str] = (), customers: Iterable[str] = (),
                  start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Sales lines passing every given filter."""
    return F.filter_ledger(inputs.sales(spark, source_dir), years=years, months=months,
                           customers=customers, start=start, end=end)
