"""Harvest page reports and harvest trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.operators.aggregates import ratio, running_sum, share_of, top_k, zero_if_null
from ledgerlens.operators.numbering import by_prefix, number_rows
from ledgerlens.sources.raw import LINE_COLUMNS

_KG = "decimal(28,3)"


def harvest_kpis(harvests: DataFrame) -> DataFrame:
    """Events, kilograms, mean kilograms per event and greenhouses in use."""
    per = harvests.groupBy("structure").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    k = per.agg(
        zero_if_null(F.sum("n"), "bigint").cast("bigint").alias("events"),
        zero_if_null(F.sum("q"), _KG).cast(_KG).alias("volume"),
        F.count("structure").alias("greenhouses"),
    )
    return k.select("events", "volume", ratio(F.col("volume"), F.col("events")).alias("mean_volume"),
                    "greenhouses")


def harvest_daily(harvests: DataFrame) -> DataFrame:
    """Kilograms and events per harvest date; undated events are left out."""
    return harvests.where(F.col("date").isNotNull()).groupBy("date").agg(
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("volume"),
        F.count(F.lit(1)).alias("events"),
    )


def unpivot_lines(lines: DataFrame) -> DataFrame:
    """One row per line harvest and growing line with a positive yield."""
    long = lines.select(
        "row_id", "date", "greenhouse",
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("line"), F.col(c).alias("kg"))
                            for i, c in enumerate(LINE_COLUMNS)])).alias("cell"),
    )
    return long.where(F.col("cell.kg") > 0).select(
        F.col("row_id").alias("line_no"), "date", "greenhouse",
        F.col("cell.line").cast("int").alias("line"), F.col("cell.kg").alias("kg"))


def line_performance(lines: DataFrame) -> DataFrame:
    """Mean, count and sum of positive yields per greenhouse and growing line."""
    cells = unpivot_lines(lines).where(F.col("greenhouse").isNotNull())
    return cells.groupBy("greenhouse", "line").agg(
        F.avg(F.col("kg").cast("double")).alias("mean_kg"),
        F.count(F.lit(1)).alias("harvests"),
        F.sum("kg").cast(_KG).alias("total_kg"),
    )


def stock_balance(harvests: DataFrame, sales: DataFrame) -> DataFrame:
    """Kilograms harvested against kilograms sold between the first and last harvest date.

    Both ledgers are first reduced to one row per date (at most one per
    calendar day), then joined on the date; the harvest date range is a
    window over that small daily table, so each ledger is scanned once and
    no row-level join is needed.
    """
    h = harvests.groupBy("date").agg(F.sum("quantity").alias("hq"), F.count(F.lit(1)).alias("hn"))
    s = sales.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum("quantity").alias("sq"))
    days = h.join(s, "date", "full_outer")
    harvest_day = F.when(F.col("hn").isNotNull() & F.col("date").isNotNull(), F.col("date"))
    whole = Window.partitionBy()
    days = days.withColumns({"first": F.min(harvest_day).over(whole), "last": F.max(harvest_day).over(whole)})
    agg = days.agg(
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.sum("hq").alias("harvested"),
        F.sum(F.when(F.col("date").between(F.col("first"), F.col("last")), F.col("sq"))).alias("sold"))
    hk = zero_if_null(F.col("harvested"), _KG).cast(_KG)
    sk = zero_if_null(F.col("sold"), _KG).cast(_KG)
    return agg.select(
        "first_date", "last_date", hk.alias("harvested"), sk.alias("sold"),
        (hk - sk).cast("decimal(29,3)").alias("balance"),
        F.when(hk > 0, F.lit(100.0) * sk.cast("double") / hk.cast("double")).alias("sold_pct"),
    )


def top_greenhouses(harvests: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` structures with the most kilograms."""
    per = harvests.where(F.col("structure").isNotNull()).groupBy("structure").agg(
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("volume"))
    ranked = top_k(per, k, [F.col("volume").desc(), F.col("structure").asc()])
    return ranked.select(F.col("rank").cast("int"), "structure", "volume")


def harvest_register(harvests: DataFrame) -> DataFrame:
    """Every harvest event numbered from 1, newest first, undated last."""
    order = [F.col("date").desc_nulls_last(), F.col("source").asc(), F.col("source_key").asc(),
             F.col("structure").asc(), F.col("quantity").asc()]
    undated = F.col("date").isNull()
    blocks = [-F.unix_date("date"), F.when(undated, F.col("source")), F.when(undated, by_prefix(F.col("source_key"), 4))]
    numbered = number_rows(harvests, "line_number", order, blocks)
    return numbered.select("line_number", "source", "source_key", "date", "customer", "structure",
                           "quantity", "entered_by")


def harvest_by_customer(harvests: DataFrame) -> DataFrame:
    """Kilograms, events and date range per destination customer."""
    return harvests.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("volume"),
        F.count(F.lit(1)).alias("events"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def harvest_vs_sales_monthly(harvests: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly harvested and sold kilograms with the running stock balance."""
    h = harvests.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        F.sum("quantity").alias("harvested"))
    s = sales.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        F.sum("quantity").alias("sold"))
    j = h.join(s, "month", "full_outer").select(
        "month",
        zero_if_null(F.col("harvested"), _KG).cast(_KG).alias("harvested"),
        zero_if_null(F.col("sold"), _KG).cast(_KG).alias("sold"),
    ).withColumn("balance", (F.col("harvested") - F.col("sold")).cast("decimal(29,3)"))
    return running_sum(j, "balance", "month", "running_balance", "decimal(38,3)")


def greenhouse_monthly_yield(harvests: DataFrame) -> DataFrame:
    """Kilograms per structure per month with its share of the month's harvest."""
    cells = harvests.where(F.col("date").isNotNull() & F.col("structure").isNotNull()).groupBy(
        year_month("date").alias("month"), "structure"
    ).agg(
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("volume"),
        F.count(F.lit(1)).alias("events"),
    )
    month_total = F.sum("volume").over(Window.partitionBy("month"))
    return cells.withColumn("share_pct", share_of(F.col("volume"), month_total))


def greenhouse_line_trend(lines: DataFrame) -> DataFrame:
    """Mean, count and sum of positive yields per month, greenhouse and growing line."""
    cells = unpivot_lines(lines).where(F.col("greenhouse").isNotNull() & F.col("date").isNotNull())
    return cells.groupBy(year_month("date").alias("month"), "greenhouse", "line").agg(
        F.avg(F.col("kg").cast("double")).alias("mean_kg"),
        F.count(F.lit(1)).alias("harvests"),
        F.sum("kg").cast(_KG).alias("total_kg"),
    )
