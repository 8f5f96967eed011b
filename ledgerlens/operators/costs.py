"""Cost page reports over the typed costs ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.operators.aggregates import extremes, ratio, share_of, top_k
from ledgerlens.operators.numbering import newest_first, number_rows

_MONEY = "decimal(28,2)"


def _cube(costs: DataFrame) -> DataFrame:
    """Costs pre-aggregated per category and calendar month: a table of at most
    categories x months rows, from which every headline figure follows."""
    return costs.groupBy(
        "category", F.year("date").alias("y"), F.month("date").alias("m")
    ).agg(
        F.sum("total_cost").alias("t"),
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )


def cost_kpis(costs: DataFrame) -> DataFrame:
    """Total, transactions, categories, months covered, averages, top category.

    One pass: costs are reduced to a category x calendar-month cube, this to
    one row per category and one per calendar month, and these to the figures.
    """
    cube = _cube(costs)
    sides = cube.groupingSets([["category"], ["y", "m"]], "category", "y", "m").agg(
        F.grouping("category").alias("is_month"), F.sum("t").alias("t"), F.sum("n").alias("n"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    of_category = F.col("is_month") == 0
    k = sides.agg(
        F.coalesce(F.sum(F.when(of_category, F.col("t"))), F.lit(0)).cast(_MONEY).alias("total_cost"),
        F.coalesce(F.sum(F.when(of_category, F.col("n"))), F.lit(0)).cast("bigint").alias("transactions"),
        F.count("category").alias("categories"),
        F.coalesce(F.bit_count(F.bit_or(F.expr("shiftleft(1L, m)"))), F.lit(0)).cast("bigint").alias("months_covered"),
        F.count("y").alias("calendar_months"),
        F.coalesce(F.datediff(F.max("last"), F.min("first")), F.lit(0)).alias("days_span"),
        F.min_by("category", F.when(of_category, F.struct(-F.col("t"), F.col("category")))).alias("top_category"),
    )
    t = F.col("total_cost")
    return k.select(
        "total_cost", "transactions", "categories", "months_covered",
        ratio(t, F.col("months_covered")).alias("avg_per_month"),
        "calendar_months",
        ratio(t, F.col("calendar_months")).alias("avg_per_calendar_month"),
        ratio(t, F.col("transactions")).alias("avg_per_transaction"),
        F.col("days_span").cast("int").alias("days_span"),
        F.floor(F.col("days_span") / 7).cast("int").alias("weeks"),
        ratio(t, F.floor(F.col("days_span") / 7)).alias("avg_per_week"),
        "top_category",
    )


def cost_by_month(costs: DataFrame) -> DataFrame:
    """Cost per calendar month (yyyy-MM) with its line count; no gap filling."""
    return costs.groupBy(year_month("date").alias("month")).agg(
        F.sum("total_cost").cast(_MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("transactions"),
    )


def cost_month_extremes(costs: DataFrame) -> DataFrame:
    """Highest and lowest month by total cost; ties go to the earliest month."""
    return extremes(cost_by_month(costs), "month", "total_cost",
                    ("highest_month", "highest_total"), ("lowest_month", "lowest_total"))


def cost_by_category(costs: DataFrame) -> DataFrame:
    """Total cost and line count per category."""
    return costs.groupBy("category").agg(
        F.sum("total_cost").cast(_MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("transactions"),
    )


def _ranked_categories(costs: DataFrame, k: int) -> DataFrame:
    order = [F.col("total_cost").desc(), F.col("category").asc()]
    return top_k(cost_by_category(costs), k, order).withColumn("rank", F.col("rank").cast("int"))


def top_cost_categories(costs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest total cost."""
    return _ranked_categories(costs, k).select("rank", "category", "total_cost")


def category_performance(costs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories with total, line count and mean line amount."""
    return _ranked_categories(costs, k).select(
        "rank", "category", "total_cost", "transactions",
        ratio(F.col("total_cost"), F.col("transactions")).alias("mean_cost"),
    )


def cost_top_share(costs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` categories with their share of the total of all categories.

    The grand total is a window over the per-category table (one row per
    category), so the ledger is read once.
    """
    from pyspark.sql import Window

    by_cat = cost_by_category(costs)
    shared = by_cat.withColumn("share_pct", share_of(F.col("total_cost"),
                                                     F.sum("total_cost").over(Window.partitionBy())))
    order = [F.col("total_cost").desc(), F.col("category").asc()]
    ranked = top_k(shared, k, order).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "category", "total_cost", "share_pct")


def cost_recent_days(costs: DataFrame, days: int = 30) -> DataFrame:
    """Daily cost for the ``days`` most recent dates that have costs."""
    daily = costs.groupBy("date").agg(
        F.sum("total_cost").cast(_MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return daily.orderBy(F.col("date").desc()).limit(days)


def cost_statement(costs: DataFrame) -> DataFrame:
    """Each category's lines numbered 1.. newest first (equal dates: row_id descending)."""
    numbered = number_rows(costs, "line_number", [F.col("date").desc(), F.col("row_id").desc()],
                           newest_first(), partition_by=["category"])
    return numbered.select("category", F.col("line_number").cast("int"), "row_id", "date", "item",
                           "total_cost")


def cost_category_month_matrix(costs: DataFrame) -> DataFrame:
    """Cost per month and category with the category's share of the month."""
    from pyspark.sql import Window

    cells = costs.groupBy(year_month("date").alias("month"), "category").agg(
        F.sum("total_cost").cast(_MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("transactions"),
    )
    month_total = F.sum("total_cost").over(Window.partitionBy("month"))
    return cells.withColumn("share_pct", share_of(F.col("total_cost"), month_total))


def funding_source_monthly(costs_with_source: DataFrame) -> DataFrame:
    """Cost per calendar month and funding source with the source's share of the month.

    Takes kept cost rows that still carry their cleaned ``source_of_funds``;
    rows without a source form their own group.
    """
    from pyspark.sql import Window

    cells = costs_with_source.groupBy(year_month("date").alias("month"), "source_of_funds").agg(
        F.sum("total_cost").cast(_MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("transactions"),
    )
    month_total = F.sum("total_cost").over(Window.partitionBy("month"))
    return cells.withColumn("share_pct", share_of(F.col("total_cost"), month_total))


def spend_by_word(costs: DataFrame) -> DataFrame:
    """Cost per month, category and word of the narrative, and the word's share of
    its category's month.

    A word is a run of letters, marks and digits with a letter in it, without
    regard to case.  A cost counts once, in full, for each of its words, so the
    totals of words overlap.
    """
    words = F.array_distinct(F.filter(F.regexp_extract_all(F.lower("item"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)),
                                      lambda w: w.rlike(r"\p{L}")))
    months = costs.select(year_month("date").alias("month"), "category", "total_cost", words.alias("words"))
    whole = months.groupBy("month", "category").agg(F.sum("total_cost").alias("of"))
    spent = months.select("month", "category", "total_cost", F.explode("words").alias("word")).groupBy(
        "month", "category", "word").agg(F.sum("total_cost").cast(_MONEY).alias("total_cost"),
                                         F.count(F.lit(1)).alias("transactions"))
    return spent.join(whole, ["month", "category"]).select(
        "month", "category", "word", "total_cost", "transactions", share_of(F.col("total_cost"), F.col("of")).alias("share_pct"))
