"""The headline figures of all pages under one choice of filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.operators import costs as C
from ledgerlens.operators import customers as U
from ledgerlens.operators import harvests as H
from ledgerlens.operators import sales as S
from ledgerlens.plans import inputs


def _figures(report: str, row: DataFrame) -> DataFrame:
    """A report's single row as one row per column: numbers in ``value``, texts and dates in ``label``."""
    def cell(name: str, number: bool) -> Column:
        value, label = (F.col(name).cast("double"), F.lit(None)) if number else (F.lit(None), F.col(name).cast("string"))
        return F.struct(F.lit(name).alias("figure"), value.cast("double").alias("value"), label.cast("string").alias("label"))

    cells = [cell(f.name, isinstance(f.dataType, NumericType)) for f in row.schema]
    return row.select(F.lit(report).alias("report"), F.inline(F.array(*cells)))


def filtered_page_figures(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    """Every page's headline figures, computed after filtering as the pages do.

    ``filters`` are those of :mod:`ledgerlens.plans.inputs`.  Years, months and
    dates apply to every ledger, categories to costs, customers to sales and
    harvests.  The stock balance sets the filtered harvests against all sales.
    """
    sales = inputs.sales(spark, source_dir, store, **filters)
    harvests = inputs.harvests(spark, source_dir, store, **filters)
    reports = {
        "cost_kpis": C.cost_kpis(inputs.costs(spark, source_dir, store, **filters)),
        "sales_kpis": S.sales_kpis(sales),
        "customer_kpis": U.customer_kpis(sales),
        "harvest_kpis": H.harvest_kpis(harvests),
        "stock_balance": H.stock_balance(harvests, inputs.sales(spark, source_dir, store)),
    }
    for name, ledger in (("deposits", inputs.deposits), ("withdrawals", inputs.withdrawals)):
        reports[name] = ledger(spark, source_dir, store, **filters).agg(
            F.coalesce(F.sum("amount"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("entries"))
    return reduce(DataFrame.unionByName, (_figures(name, row) for name, row in reports.items()))
