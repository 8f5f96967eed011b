"""Sales page reports over the typed sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import add_calendar_columns, year_month
from ledgerlens.functions.formatting import date_text, kg_text, money_text, short_label
from ledgerlens.operators.aggregates import extremes, ratio, zero_if_null
from ledgerlens.operators.costs import cost_by_month
from ledgerlens.operators.numbering import newest_first, number_rows

_MONEY = "decimal(28,2)"
_KG = "decimal(28,3)"


def _per_customer(sales: DataFrame) -> DataFrame:
    """One row per customer value, null included: the only wide aggregation the
    headline figures need; the rest reads this table."""
    return sales.groupBy("customer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )


def sales_overview(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, kilograms and distinct customers."""
    return _per_customer(sales).agg(
        zero_if_null(F.sum("lines"), "bigint").cast("bigint").alias("transactions"),
        zero_if_null(F.sum("revenue"), _MONEY).cast(_MONEY).alias("revenue"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        F.count("customer").alias("customers"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Overview plus revenue and kilograms per transaction, mean price, revenue per customer."""
    o = sales_overview(sales)
    return o.select(
        "transactions", "revenue", "quantity", "customers",
        ratio(F.col("revenue"), F.col("transactions")).alias("revenue_per_transaction"),
        ratio(F.col("price_sum"), F.col("price_count")).alias("mean_unit_price"),
        ratio(F.col("quantity"), F.col("transactions")).alias("kg_per_transaction"),
        ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue, kilograms and lines per calendar month of the dated lines."""
    return sales.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        F.count(F.lit(1)).alias("transactions"),
    )


def profit_and_loss_monthly(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, costs, profit and margin of every month that has either.

    The margin is a percentage of revenue, null in months without revenue.
    Both sides are summed by month before they are joined.
    """
    both = revenue_by_month(sales).select("month", "revenue").join(
        cost_by_month(costs).select("month", "total_cost"), "month", "full_outer")
    profit = F.col("revenue") - F.col("costs")
    return both.select(
        "month",
        zero_if_null(F.col("revenue"), _MONEY).cast(_MONEY).alias("revenue"),
        zero_if_null(F.col("total_cost"), _MONEY).cast(_MONEY).alias("costs"),
    ).select("month", "revenue", "costs", profit.cast("decimal(29,2)").alias("profit"),
             F.when(F.col("revenue") > 0, 100 * profit.cast("double") / F.col("revenue").cast("double"))
             .alias("margin_pct"))


def revenue_month_extremes(sales: DataFrame) -> DataFrame:
    """Best and worst month by revenue; ties go to the earliest month."""
    return extremes(revenue_by_month(sales), "month", "revenue",
                    ("best_month", "best_revenue"), ("worst_month", "worst_revenue"))


def revenue_by_size_month(sales: DataFrame) -> DataFrame:
    """Revenue, kilograms, lines and price per kg per month and produce size."""
    cells = sales.where(F.col("date").isNotNull() & F.col("size").isNotNull()).groupBy(
        year_month("date").alias("month"), "size"
    ).agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return cells.withColumn("avg_price_per_kg", ratio(F.col("revenue"), F.col("quantity"), None))


def revenue_year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month one year earlier."""
    by_month = revenue_by_month(sales).select("month", "revenue")
    prior = by_month.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 12), "yyyy-MM")
        .alias("month"),
        F.col("revenue").alias("prior_revenue"),
    )
    joined = by_month.join(prior, "month", "left")
    change = F.when(F.col("prior_revenue") != 0,
                    F.lit(100.0) * (F.col("revenue").cast("double") - F.col("prior_revenue").cast("double"))
                    / F.col("prior_revenue").cast("double"))
    return joined.select("month", "revenue", "prior_revenue", change.alias("change_pct"))


def sales_recent_days(sales: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue and kilograms for the ``days`` latest dates with sales."""
    daily = sales.where(F.col("date").isNotNull()).groupBy("date").agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return daily.orderBy(F.col("date").desc()).limit(days)


def sales_customers(sales: DataFrame) -> DataFrame:
    """Distinct non-null customer values, exactly as cleaned."""
    return sales.where(F.col("customer").isNotNull()).select("customer").distinct()


def calendar_columns(sales: DataFrame) -> DataFrame:
    """Every line with year, month, month name, yyyy-MM and "March 2024"."""
    return add_calendar_columns(sales.select("row_id", "date"))


def sales_register(sales: DataFrame) -> DataFrame:
    """All lines numbered from 1: newest first, undated last, equal dates by row_id descending."""
    numbered = number_rows(sales, "line_number",
                           [F.col("date").desc_nulls_last(), F.col("row_id").desc()], newest_first())
    return numbered.select("line_number", "row_id", "date", "customer", "size", "quantity", "unit",
                           "unit_price", "total_price")


def sales_register_report(sales: DataFrame) -> DataFrame:
    """The register as display text (dd/Mon/yyyy, whole shillings, kg to 0.1)."""
    reg = sales_register(sales)
    return reg.select(
        "line_number",
        date_text("date").alias("date_text"),
        F.coalesce(F.col("customer"), F.lit("")).alias("customer"),
        F.coalesce(short_label("customer"), F.lit("")).alias("customer_label"),
        F.coalesce(F.col("size"), F.lit("")).alias("size"),
        kg_text("quantity").alias("quantity_text"),
        money_text("unit_price").alias("unit_price_text"),
        money_text("total_price").alias("total_price_text"),
    )
