"""Bookkeeping over all money ledgers: journal, trial balance and month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import parse_entry_stamp_date
from ledgerlens.operators import accounts as A
from ledgerlens.plans import inputs
from ledgerlens.session import store_root
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.store import read_table, write_version


def _paid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.kept(L.classify_sales(inputs.raw(spark, source_dir, "sale_entries")), ("row_id", "date", "total_price", "amount_paid"))


def _funded_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.kept(L.classify_costs(inputs.raw(spark, source_dir, "cost_entries")),
                  ("row_id", "date", "category", "total_cost", "source_of_funds"))


def monthly_trial_balance(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Write the journal of all postings and return its trial balance by month."""
    entries = A.journal(_paid_sales(spark, source_dir), _funded_costs(spark, source_dir), inputs.deposits(spark, source_dir),
                        inputs.withdrawals(spark, source_dir))
    return A.trial_balance(read_table(spark, write_version(entries, store_root(spark, store), "journal"), entries))


def sales_cash_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash from sales that was neither spent nor taken to the bank, month by month."""
    return A.cash_unaccounted(_paid_sales(spark, source_dir), _funded_costs(spark, source_dir), inputs.deposits(spark, source_dir))


def month_close_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's result as it was known at the end of later months."""
    sales, costs = (
        L.kept(classify(inputs.raw(spark, source_dir, table)), ("date", value, "entered_at"))
        .withColumn("entered_on", parse_entry_stamp_date("entered_at"))
        for classify, table, value in ((L.classify_sales, "sale_entries", "total_price"),
                                       (L.classify_costs, "cost_entries", "total_cost")))
    return A.month_revisions(sales, costs)
