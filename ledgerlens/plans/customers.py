"""Customer page jobs over the sales export and the customer book.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers as U
from ledgerlens.plans import inputs
from ledgerlens.sources import ledgers as L


def customer_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per-customer revenue, transactions, average order, kg and purchase dates."""
    return U.customer_summary(inputs.sales(spark, source_dir, **options))


def customer_subtotals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Kilograms and revenue per customer."""
    return U.customer_subtotals(inputs.sales(spark, source_dir, **options))


def top_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ten customers with the highest revenue."""
    return U.top_customers(inputs.sales(spark, source_dir, **options))


def customer_performance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Eight largest customers with priced lines, mean line value and kg."""
    return U.customer_performance(inputs.sales(spark, source_dir, **options))


def customer_kpis(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Headline customer figures."""
    return U.customer_kpis(inputs.sales(spark, source_dir, **options))


def customer_statement(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per-customer statement, newest first."""
    return U.customer_statement(inputs.sales(spark, source_dir, **options))


def customer_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, paid and outstanding per customer."""
    classified = L.classify_sales(inputs.raw(spark, source_dir, "sale_entries"))
    return U.customer_receivables(L.kept(classified, ("customer", "date", "total_price", "amount_paid")))


def customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct directory names in case-insensitive order."""
    return U.customer_names(inputs.raw(spark, source_dir, "customer_book"))


def customer_directory(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The directory by lower-cased name with its row count."""
    return U.customer_directory(inputs.directory(spark, source_dir, store))


def customer_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sales-only and directory-only customer names."""
    return U.customer_reconciliation(inputs.sales(spark, source_dir, **options), inputs.raw(spark, source_dir, "customer_book"))


def customer_cohort_retention(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """First-purchase cohorts and their repeat buying by month offset."""
    return U.customer_cohort_retention(inputs.sales(spark, source_dir, **options))


def customer_churn_watch(spark: SparkSession, source_dir: str, weeks: int = 8, **options) -> DataFrame:
    """Customers that haven't bought for more than ``weeks`` weeks, to call them."""
    return U.customer_churn_watch(inputs.sales(spark, source_dir, **options), weeks)


def payment_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, paid and outstanding per month and payment status."""
    classified = L.classify_sales(inputs.raw(spark, source_dir, "sale_entries"))
    return U.payment_status_summary(
        L.kept(classified, ("date", "total_price", "payment_status", "amount_paid")))
