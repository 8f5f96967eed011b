"""Deposit and withdrawal reports and the cash position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_name, year_month
from ledgerlens.operators.aggregates import running_sum, zero_if_null
from ledgerlens.operators.numbering import newest_first, number_rows

_MONEY = "decimal(28,2)"


def cash_monthly(ledger: DataFrame, count_name: str, merge_years: bool = False) -> DataFrame:
    """Total, row count and latest date per year and month of the dated rows.

    With ``merge_years`` the groups are month names alone, as the old
    statement showed them, and ``year`` is the latest year merged in.
    """
    dated = ledger.where(F.col("date").isNotNull())
    keys = [F.month("date").alias("month")] if merge_years else [
        F.year("date").alias("year"), F.month("date").alias("month")]
    agg = dated.groupBy(*keys).agg(
        *([F.max(F.year("date")).alias("year")] if merge_years else []),
        zero_if_null(F.sum("amount"), _MONEY).cast(_MONEY).alias("total"),
        F.count(F.lit(1)).alias(count_name),
        F.max("date").alias("latest_date"),
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        month_name("latest_date").alias("month_name"),
        "total", count_name, "latest_date",
    )


def cash_statement(ledger: DataFrame, extra: tuple[str, ...] = (), merge_years: bool = False) -> DataFrame:
    """Rows numbered 1.. newest first within each month (equal dates: row_id descending)."""
    dated = ledger.where(F.col("date").isNotNull()).withColumns(
        {"year": F.year("date"), "month": F.month("date")})
    group = ["month"] if merge_years else ["year", "month"]
    numbered = number_rows(dated, "line_number", [F.col("date").desc(), F.col("row_id").desc()],
                           newest_first(), partition_by=group)
    if merge_years:
        latest = dated.groupBy("month").agg(F.max("year").alias("group_year"))
        # At most twelve rows: one per month of the year.
        numbered = numbered.join(F.broadcast(latest), "month").withColumn("year", F.col("group_year"))
    return numbered.select(F.col("year").cast("int"), F.col("month").cast("int"),
                           F.col("line_number").cast("int"), "row_id", "date", "amount", *extra,
                           "entered_by")


def cash_position_monthly(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposits, withdrawals, net flow and running balance per month."""
    d = deposits.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        F.sum("amount").alias("deposits"), F.count(F.lit(1)).alias("nd"))
    w = withdrawals.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        F.sum("amount").alias("withdrawals"), F.count(F.lit(1)).alias("nw"))
    return cash_position_from_totals(d.join(w, "month", "full_outer"))


def cash_position_from_totals(totals: DataFrame) -> DataFrame:
    """Net flow and running balance from per-month deposit and withdrawal sums."""
    j = totals.select(
        "month",
        zero_if_null(F.col("deposits"), _MONEY).cast(_MONEY).alias("deposits"),
        zero_if_null(F.col("withdrawals"), _MONEY).cast(_MONEY).alias("withdrawals"),
    ).withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast("decimal(29,2)"))
    return running_sum(j, "net", "month", "running_balance", "decimal(38,2)")


def withdrawal_by_reason(withdrawals: DataFrame) -> DataFrame:
    """Total, count and date range per stated reason (null reasons form one group)."""
    return withdrawals.groupBy("reason").agg(
        zero_if_null(F.sum("amount"), _MONEY).cast(_MONEY).alias("total"),
        F.count(F.lit(1)).alias("withdrawals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def cash_by_user(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposit and withdrawal totals and counts per user who recorded them."""
    d = deposits.where(F.col("entered_by").isNotNull()).groupBy("entered_by").agg(
        F.sum("amount").alias("deposits_total"), F.count(F.lit(1)).alias("deposits"))
    w = withdrawals.where(F.col("entered_by").isNotNull()).groupBy("entered_by").agg(
        F.sum("amount").alias("withdrawals_total"), F.count(F.lit(1)).alias("withdrawals"))
    j = d.join(w, "entered_by", "full_outer")
    return j.select(
        "entered_by",
        zero_if_null(F.col("deposits_total"), _MONEY).cast(_MONEY).alias("deposits_total"),
        zero_if_null(F.col("deposits"), "bigint").alias("deposits"),
        zero_if_null(F.col("withdrawals_total"), _MONEY).cast(_MONEY).alias("withdrawals_total"),
        zero_if_null(F.col("withdrawals"), "bigint").alias("withdrawals"),
    )
