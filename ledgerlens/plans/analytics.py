"""Customer identity and sketch-based sales analytics jobs.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx as A
from ledgerlens.operators import identity as I
from ledgerlens.plans import inputs
from ledgerlens.session import staged, store_root
from ledgerlens.sources.store import read_table, write_version


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory names grouped into identities via shared names, phones and e-mails."""
    return I.resolve_identities(inputs.directory(spark, source_dir))


def sales_customer_matching(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Every sales spelling mapped to its directory identity."""
    return I.match_sales_customers(inputs.sales(spark, source_dir, **options),
                                   I.resolve_identities(inputs.directory(spark, source_dir)))


def customer_master(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Write the directory merged into one record per customer, with its sales;
    returns the written table."""
    directory = inputs.directory(spark, source_dir)
    identities = staged(I.resolve_identities(directory), "identities")
    merged = I.merge_directory(directory, identities, I.match_sales_customers(inputs.sales(spark, source_dir), identities))
    return read_table(spark, write_version(merged, store_root(spark, store), "customer_master"), merged)


def approx_customers_by_month(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return A.approx_customers_by_month(inputs.sales(spark, source_dir, **options))


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Approximate line-value quantiles per month."""
    return A.approx_sale_value_quantiles(inputs.sales(spark, source_dir, **options))


def approx_heavy_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Customers holding at least 1% of all sales lines."""
    return A.heavy_customers(inputs.sales(spark, source_dir, **options))
