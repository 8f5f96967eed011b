"""Cost page jobs over the raw cost export.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import costs as C
from ledgerlens.plans import inputs


def cost_kpis(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Headline cost figures."""
    return C.cost_kpis(inputs.costs(spark, source_dir, **options))


def cost_by_month(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Total cost per calendar month."""
    return C.cost_by_month(inputs.costs(spark, source_dir, **options))


def cost_month_extremes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Highest and lowest cost months."""
    return C.cost_month_extremes(inputs.costs(spark, source_dir, **options))


def cost_by_category(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Total cost and lines per category."""
    return C.cost_by_category(inputs.costs(spark, source_dir, **options))


def cost_statement(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per-category statement, newest first."""
    return C.cost_statement(inputs.costs(spark, source_dir, **options))


def cost_top_share(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Top five categories with their share of all costs."""
    return C.cost_top_share(inputs.costs(spark, source_dir, **options))


def cost_recent_days(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Daily cost for the 30 latest dates with costs."""
    return C.cost_recent_days(inputs.costs(spark, source_dir, **options))


def top_cost_categories(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ten categories with the highest cost."""
    return C.top_cost_categories(inputs.costs(spark, source_dir, **options))


def category_performance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ten largest categories with total, lines and mean."""
    return C.category_performance(inputs.costs(spark, source_dir, **options))


def cost_category_month_matrix(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Cost per month and category with the category's share of the month."""
    return C.cost_category_month_matrix(inputs.costs(spark, source_dir, **options))


def funding_source_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per month and funding source with each source's share of the month."""
    from ledgerlens.sources import ledgers as L

    classified = L.classify_costs(inputs.raw(spark, source_dir, "cost_entries"))
    return C.funding_source_monthly(L.kept(classified, ("date", "total_cost", "source_of_funds")))


def supplier_spend_by_item(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """What each category's money was spent on, by the words of its narratives."""
    return C.spend_by_word(inputs.costs(spark, source_dir, **options))
