"""Customer page reports and customer analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.numbers import parse_decimal
from ledgerlens.functions.text import fold_case, name_key, trim_unicode
from ledgerlens.operators.aggregates import ratio, top_k, zero_if_null
from ledgerlens.operators.numbering import by_prefix, newest_first, number_rows
from ledgerlens.session import staged

_MONEY = "decimal(28,2)"
_KG = "decimal(28,3)"


def _named(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer").isNotNull())


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per customer: revenue, dated transactions, average order, kg, first and last purchase."""
    per = _named(sales).groupBy("customer").agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
        F.count("date").alias("transactions"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase"),
    )
    return per.select(
        "customer", "revenue", "transactions",
        ratio(F.col("revenue"), F.col("transactions"), None).alias("average_order"),
        "quantity", "first_purchase", "last_purchase",
    )


def customer_subtotals(sales: DataFrame) -> DataFrame:
    """Kilograms and revenue per customer."""
    return _named(sales).groupBy("customer").agg(
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue."""
    ranked = top_k(customer_subtotals(sales), k, [F.col("revenue").desc(), F.col("customer").asc()])
    return ranked.select(F.col("rank").cast("int"), "customer", "revenue")


def customer_performance(sales: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` customers by revenue with priced lines, mean line value and kg."""
    per = _named(sales).groupBy("customer").agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
        F.count("total_price").alias("priced_lines"),
        zero_if_null(F.sum("quantity"), _KG).cast(_KG).alias("quantity"),
    )
    ranked = top_k(per, k, [F.col("revenue").desc(), F.col("customer").asc()])
    return ranked.select(
        F.col("rank").cast("int"), "customer", "revenue", "priced_lines",
        ratio(F.col("revenue"), F.col("priced_lines"), None).alias("mean_line_value"),
        "quantity",
    )


def customer_kpis(sales: DataFrame) -> DataFrame:
    """Customer count, mean revenue per customer, top customer, mean lines per customer."""
    per = _named(sales).groupBy("customer").agg(
        zero_if_null(F.sum("total_price"), _MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    k = per.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").alias("rev_sum"),
        F.sum("lines").alias("lines_sum"),
        F.min_by("customer", F.struct(-F.col("revenue"), F.col("customer"))).alias("top_customer"),
        F.max("revenue").cast(_MONEY).alias("top_revenue"),
    )
    return k.select(
        "customer_count",
        ratio(F.col("rev_sum"), F.col("customer_count")).alias("mean_customer_revenue"),
        "top_customer", "top_revenue",
        ratio(F.col("lines_sum"), F.col("customer_count")).alias("mean_lines_per_customer"),
    )


def customer_statement(sales: DataFrame) -> DataFrame:
    """Each customer's lines numbered 1.. newest first, undated after dated."""
    numbered = number_rows(_named(sales), "line_number",
                           [F.col("date").desc_nulls_last(), F.col("row_id").desc()],
                           newest_first(), partition_by=["customer"])
    return numbered.select("customer", F.col("line_number").cast("int"), "row_id", "date", "size",
                           "quantity", "unit_price", "total_price")


def customer_receivables(prepared_sales: DataFrame) -> DataFrame:
    """Billed, paid and outstanding per customer.

    Takes kept sales lines that still carry their cleaned ``amount_paid``
    cell, so no join back to the raw export is needed.
    """
    paid = F.coalesce(parse_decimal("amount_paid", 18, 2), F.lit(0).cast("decimal(18,2)"))
    per = _named(prepared_sales).groupBy("customer").agg(
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("billed"),
        zero_if_null(F.sum(paid), _MONEY).cast(_MONEY).alias("paid"),
        F.count(F.lit(1)).alias("lines"),
        F.max("date").alias("last_sale"),
    )
    return per.select("customer", "billed", "paid",
                      (F.col("billed") - F.col("paid")).cast("decimal(29,2)").alias("outstanding"),
                      "lines", "last_sale")


def directory_names(customer_book: DataFrame) -> DataFrame:
    """Distinct names of the raw customer book: trimmed, non-blank, case kept."""
    name = trim_unicode("name")
    return customer_book.select(name.alias("name")).where(F.col("name") != "").distinct()


def customer_names(customer_book: DataFrame) -> DataFrame:
    """Distinct customer-book names, case-insensitively ordered, numbered from 1."""
    names = directory_names(customer_book)
    numbered = number_rows(names, "position", [fold_case("name").asc(), F.col("name").asc()],
                           [by_prefix(fold_case("name"))])
    return numbered.select(F.col("position").cast("int"), "name")


def customer_directory(directory: DataFrame) -> DataFrame:
    """The whole directory by lower-cased name, with the directory's row count."""
    cols = ["name", "location", "contact_person", "phone_number", "email"]
    count = directory.agg(F.count(F.lit(1))).scalar()
    numbered = number_rows(directory, "position",
                           [F.lower("name").asc(), *[F.col(c).asc() for c in cols]],
                           [by_prefix(F.lower("name"))])
    return numbered.select(F.col("position").cast("int"), *cols, count.alias("customer_count"))


def customer_reconciliation(sales: DataFrame, customer_book: DataFrame) -> DataFrame:
    """Names found only in sales, and customer-book names without sales."""
    sold = _named(sales).groupBy(F.col("customer").alias("name")).agg(
        F.count(F.lit(1)).alias("sales_lines"),
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("revenue"),
    )
    listed = directory_names(customer_book).withColumn("listed", F.lit(True))
    j = sold.join(listed, "name", "full_outer")
    return j.where(F.col("listed").isNull() | F.col("sales_lines").isNull()).select(
        "name",
        F.when(F.col("listed").isNull(), F.lit("sales_only")).otherwise(F.lit("directory_only")).alias("status"),
        zero_if_null(F.col("sales_lines"), "bigint").alias("sales_lines"),
        zero_if_null(F.col("revenue"), _MONEY).cast(_MONEY).alias("revenue"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Cohorts by first purchase month and how many buy again k months later.

    Works on distinct (customer, month) pairs, so a customer's group is at
    most one row per month however many lines it has.
    """
    active = (_named(sales).where(F.col("date").isNotNull())
              .select("customer", F.trunc("date", "month").alias("m")).distinct())
    first = active.groupBy("customer").agg(F.min("m").alias("cohort_m"))
    j = active.join(first, "customer")
    offset = F.months_between("m", "cohort_m").cast("int")
    cells = j.groupBy("cohort_m", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = cells.join(sizes, "cohort_m")
    return out.select(
        year_month("cohort_m").alias("cohort"), "month_offset", "cohort_size", "active",
        (F.lit(100.0) * F.col("active") / F.col("cohort_size")).alias("retention_pct"),
    )


def payment_status_summary(prepared_sales: DataFrame) -> DataFrame:
    """Billed, paid and outstanding per calendar month and payment status.

    Takes kept, dated or undated sales lines carrying their cleaned
    ``payment_status`` and ``amount_paid`` cells; statuses compare without
    case (``PAID`` is ``Paid``), a blank status is its own group and undated
    lines are left out.
    """
    paid = F.coalesce(parse_decimal("amount_paid", 18, 2), F.lit(0).cast("decimal(18,2)"))
    status = F.initcap(F.lower("payment_status"))
    per = prepared_sales.where(F.col("date").isNotNull()).groupBy(
        year_month("date").alias("month"), status.alias("payment_status")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        zero_if_null(F.sum("total_price"), _MONEY).cast(_MONEY).alias("billed"),
        zero_if_null(F.sum(paid), _MONEY).cast(_MONEY).alias("paid"),
    )
    return per.withColumn("outstanding", (F.col("billed") - F.col("paid")).cast("decimal(29,2)"))


def customer_churn_watch(sales: DataFrame, weeks: int) -> DataFrame:
    """Customers whose last purchase lies more than ``weeks`` weeks before the
    ledger's last date, with the median number of days between their purchases.

    Spellings that differ only in case or white space are one customer, shown by
    its most frequent spelling.  Lines are reduced to days per spelling before
    names are compared, so a large customer is at most one row a day.
    """
    days = staged(sales.where(F.col("date").isNotNull()).groupBy("customer", "date").agg(F.count(F.lit(1)).alias("n")),
                  "purchase-days")  # read three times below, while the ledger is parsed once
    end = days.agg(F.max("date").alias("end"))
    keyed = days.where(F.col("customer").isNotNull()).withColumn("key", name_key("customer"))
    spelling = keyed.groupBy("key", "customer").agg(F.sum("n").alias("n")).groupBy("key").agg(
        F.min_by("customer", F.struct(-F.col("n"), F.col("customer"))).alias("customer"))
    bought = keyed.select("key", "date").distinct()
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy("key").orderBy("date")))
    habit = bought.withColumn("gap", gap).groupBy("key").agg(
        F.max("date").alias("last_purchase"), F.count(F.lit(1)).alias("purchase_days"),
        F.median("gap").alias("usual_interval"))
    since = F.datediff(end.scalar(), F.col("last_purchase"))
    return (habit.withColumn("days_since", since).where(F.col("days_since") > 7 * weeks).join(spelling, "key")
            .select("customer", "last_purchase", "days_since", "purchase_days", "usual_interval"))
