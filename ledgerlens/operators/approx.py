"""Approximate sales statistics from mergeable sketches.

Distinct customers use DataSketches HLL sketches (``hll_sketch_agg``):
small months are counted exactly, large ones within a fraction of a
percent, and sketches of days or partitions can be unioned later instead
of rescanning the ledger.  Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), which return values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_customers_by_month(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buying customers per calendar month."""
    named = sales.where(F.col("date").isNotNull() & F.col("customer").isNotNull())
    return named.groupBy(year_month("date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", lg_k)).cast("bigint").alias("customers_estimate"))


def approx_sale_value_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line value per calendar month."""
    priced = sales.where(F.col("date").isNotNull() & F.col("total_price").isNotNull())
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = priced.groupBy(year_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select("month", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_customers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all sales lines, with their line counts.

    Counts come from one grouped count with map-side partial aggregation, so
    a customer holding a large part of the ledger costs one partial row per
    task; the total line count, null customers included, is summed from
    that per-customer table.
    """
    per = sales.groupBy("customer").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = per.agg(F.sum("lines_estimate")).scalar()
    named = per.where(F.col("customer").isNotNull())
    return named.where(F.col("lines_estimate") >= F.lit(share) * total)
