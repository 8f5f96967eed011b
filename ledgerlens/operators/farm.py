"""Reports that take all ledgers of the farm together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month


def farm_monthly(sales: DataFrame, costs: DataFrame, deposits: DataFrame, withdrawals: DataFrame,
                 harvests: DataFrame) -> DataFrame:
    """Money, kilograms and number of dated entries per calendar month.

    Every ledger is summed by month before they are put together."""
    figures = {"revenue": (sales, "total_price", 2), "costs": (costs, "total_cost", 2), "deposits": (deposits, "amount", 2),
               "withdrawals": (withdrawals, "amount", 2), "harvested": (harvests, "quantity", 3)}
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        ledger.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
            F.sum(value).alias(name), F.count(F.lit(1)).alias("entries"))
        for name, (ledger, value, _) in figures.items()))
    return months.groupBy("month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(f"decimal(28,{scale})").alias(name)
          for name, (_, _, scale) in figures.items()],
        F.sum("entries").alias("entries"))
