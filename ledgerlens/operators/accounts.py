"""Double-entry bookkeeping: a journal of all money ledgers and its trial balance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.numbers import parse_decimal
from ledgerlens.operators.aggregates import running_sum

_MONEY = "decimal(28,2)"


def journal(sales: DataFrame, costs: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every posting with its ledger and line: date, debited and credited account, amount.

    A sale is owed by the customer until it is paid.  A cost is paid from cash,
    or by the owner where its source of funds is Personal.  Money moves between
    cash and the bank by deposits and withdrawals alone.  Entries without a date
    and amounts of nothing aren't posted; a negative amount is posted as it is.
    ``sales`` carry their cleaned ``amount_paid`` cell, ``costs`` their
    ``source_of_funds``.
    """
    def posting(debit: Column | str, credit: Column | str, amount: Column | str) -> Column:
        names = [F.lit(a) if isinstance(a, str) else a for a in (debit, credit)]
        value = F.col(amount) if isinstance(amount, str) else amount
        return F.struct(names[0].alias("debited"), names[1].alias("credited"), value.cast("decimal(18,2)").alias("amount"))

    payer = F.when(F.lower("source_of_funds") == "personal", "Owner").otherwise("Cash")
    posted = {
        "sales": (sales, [posting("Receivables", "Sales", "total_price"),
                          posting("Cash", "Receivables", parse_decimal("amount_paid", 18, 2))]),
        "costs": (costs, [posting(F.concat(F.lit("Cost: "), "category"), payer, "total_cost")]),
        "deposits": (deposits, [posting("Bank", "Cash", "amount")]),
        "withdrawals": (withdrawals, [posting("Cash", "Bank", "amount")]),
    }
    return reduce(DataFrame.unionByName, (
        df.where(F.col("date").isNotNull()).select(F.lit(ledger).alias("ledger"), F.col("row_id").alias("line_no"), "date",
                                                   F.inline(F.array(*postings)))
        for ledger, (df, postings) in posted.items())).where("amount != 0")


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits and credits per month and account, and the account's balance so far."""
    nothing = F.lit(0).cast("decimal(18,2)")
    sides = F.array(F.struct(F.col("debited").alias("account"), F.col("amount").alias("debit"), nothing.alias("credit")),
                    F.struct(F.col("credited").alias("account"), nothing.alias("debit"), F.col("amount").alias("credit")))
    months = entries.select(year_month("date").alias("month"), F.inline(sides)).groupBy("month", "account").agg(
        F.sum("debit").cast(_MONEY).alias("debit"), F.sum("credit").cast(_MONEY).alias("credit"))
    so_far = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast("decimal(38,2)"))


def month_revisions(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """How each month's revenue, costs and profit grew as its entries came in.

    An entry is known from the month of its stamp ``entered_on`` (a date), or from
    its own month where the stamp is missing or earlier.
    """
    def known(df: DataFrame, value: str, name: str) -> DataFrame:
        month = F.trunc("date", "month")
        dated = df.where(F.col("date").isNotNull()).select(
            month.alias("m"), F.greatest(month, F.trunc("entered_on", "month")).alias("k"), F.col(value).alias(name))
        return dated.groupBy("m", "k").agg(F.sum(name).alias(name), F.count(F.lit(1)).alias("n"))

    both = known(sales, "total_price", "revenue").unionByName(known(costs, "total_cost", "costs"), allowMissingColumns=True)
    steps = both.groupBy("m", "k").agg(F.sum("revenue").alias("revenue"), F.sum("costs").alias("costs"),
                                       F.sum("n").alias("entries_added"))
    so_far = Window.partitionBy("m").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue, cost = (F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(_MONEY) for c in ("revenue", "costs"))
    return steps.select(year_month("m").alias("month"), year_month("k").alias("known_at"), revenue.alias("revenue"),
                        cost.alias("costs"), (revenue - cost).cast("decimal(29,2)").alias("profit"), "entries_added")


def cash_unaccounted(sales: DataFrame, costs: DataFrame, deposits: DataFrame) -> DataFrame:
    """Per month, cash received from customers less costs paid from it and bank deposits.

    ``sales`` carry their cleaned ``amount_paid`` cell, ``costs`` their
    ``source_of_funds``, of which only Sales counts.
    """
    received = parse_decimal("amount_paid", 18, 2)
    sides = {"received": (sales, received), "spent": (costs.where(F.lower("source_of_funds") == "sales"), F.col("total_cost")),
             "deposited": (deposits, F.col("amount"))}
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        df.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(F.sum(value).alias(name))
        for name, (df, value) in sides.items())).groupBy("month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(_MONEY).alias(name) for name in sides])
    left = months.withColumn("unaccounted", (F.col("received") - F.col("spent") - F.col("deposited")).cast("decimal(30,2)"))
    return running_sum(left, "unaccounted", "month", "running_unaccounted", "decimal(38,2)")
