"""Sales page jobs over the raw sales export.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sales as S
from ledgerlens.plans import inputs


def sales_overview(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Transactions, revenue, kilograms and customers."""
    return S.sales_overview(inputs.sales(spark, source_dir, **options)).select(
        "transactions", "revenue", "quantity", "customers")


def sales_kpis(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overview plus per-transaction and per-customer ratios."""
    return S.sales_kpis(inputs.sales(spark, source_dir, **options))


def revenue_by_month(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Revenue, kilograms and lines per month."""
    return S.revenue_by_month(inputs.sales(spark, source_dir, **options))


def profit_and_loss_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Revenue, costs, profit and margin per month."""
    return S.profit_and_loss_monthly(inputs.sales(spark, source_dir, **options), inputs.costs(spark, source_dir, **options))


def revenue_month_extremes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Best and worst revenue months."""
    return S.revenue_month_extremes(inputs.sales(spark, source_dir, **options))


def revenue_by_size_month(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Revenue and kilograms per month and size."""
    return S.revenue_by_size_month(inputs.sales(spark, source_dir, **options))


def revenue_year_over_year(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return S.revenue_year_over_year(inputs.sales(spark, source_dir, **options))


def sales_recent_days(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Daily revenue for the 30 latest dates with sales."""
    return S.sales_recent_days(inputs.sales(spark, source_dir, **options))


def sales_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Distinct customers of the sales ledger."""
    return S.sales_customers(inputs.sales(spark, source_dir, **options))


def calendar_columns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sales lines with calendar columns."""
    return S.calendar_columns(inputs.sales(spark, source_dir, **options))


def sales_register(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """All sales lines numbered newest first."""
    return S.sales_register(inputs.sales(spark, source_dir, **options))


def sales_register_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The sales register as display text."""
    return S.sales_register_report(inputs.sales(spark, source_dir, **options))
