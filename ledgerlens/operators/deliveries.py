"""Harvests that were sent to a customer but not billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key
from ledgerlens.session import staged


def unbilled_deliveries(harvests: DataFrame, sales: DataFrame, days: int = 7) -> DataFrame:
    """Harvests whose customer has no sale from that day to ``days`` days later,
    with the customer's sales before and after.

    A harvest whose period hasn't ended by the last sale of the ledger may still
    be billed and is left out.  Customers compare by name key.  The nearest
    sales are looked up once per customer and harvest day, in a list of days, so a
    customer with most of the harvests costs no more than the calendar is long.
    """
    sent = harvests.where(F.col("date").isNotNull() & F.col("customer").isNotNull() & (F.col("quantity") > 0))
    sent = sent.withColumn("key", name_key("customer"))
    sold = sales.where(F.col("date").isNotNull() & F.col("customer").isNotNull()).select("customer", "date").distinct()
    sold = staged(sold.select(name_key("customer").alias("key"), "date").distinct(), "sale-days").withColumn("sale", F.col("date"))
    day = F.unix_date("date")
    # both windows grow from their start; one that ends with the last day is summed anew for every row
    before = Window.partitionBy("key").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy("key").orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, 0)
    near = sent.select("key", "date", F.lit(None).cast("date").alias("sale")).distinct().unionByName(sold).select(
        "key", "date", "sale",
        F.max("sale").over(before).alias("previous_sale"), F.min("sale").over(since).alias("next_sale"))
    end = F.date_add("date", days)
    open_days = near.where(F.col("sale").isNull() & (F.col("next_sale").isNull() | (F.col("next_sale") > end))
                           & (end <= sold.agg(F.max("date")).scalar())).drop("sale")
    return sent.join(open_days, ["key", "date"]).select(
        "source", "source_key", "date", "customer", "structure", "quantity", "previous_sale", "next_sale")
