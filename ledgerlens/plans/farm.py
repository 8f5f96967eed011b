"""Taking in new entries of every ledger, and the monthly report that shows them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.farm import farm_monthly
from ledgerlens.plans import inputs, intake
from ledgerlens.session import store_root
from ledgerlens.vocab import DATE_FLOOR


def monthly_farm_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Revenue, costs, cash and harvest per month; see :mod:`ledgerlens.plans.inputs` for ``options``."""
    return farm_monthly(*(ledger(spark, source_dir, **options) for ledger in (
        inputs.sales, inputs.costs, inputs.deposits, inputs.withdrawals, inputs.harvests)))


def record_entries_and_report(spark: SparkSession, source_dir: str, submissions: str, store: str | None = None,
                              today: _dt.date | None = None, floor: _dt.date = DATE_FLOOR,
                              now: _dt.datetime | None = None) -> DataFrame:
    """Take in the new entries that the folder ``submissions`` holds for the five
    ledgers, and report by month on the exports in ``source_dir`` together with
    all entries accepted so far.

    Customers and funding sources are those of ``source_dir``.  Entries taken in
    before are recognised, so the job can be repeated at any time.
    """
    root = store_root(spark, store)
    for take_in in (intake.sale_entry_intake, intake.cost_entry_intake, intake.harvest_entry_intake):
        take_in(spark, submissions, today, floor, root, now, source_dir)
    for take_in in (intake.deposit_entry_intake, intake.withdrawal_entry_intake):
        take_in(spark, submissions, today, floor, root, now)
    return monthly_farm_report(spark, source_dir, store=root)
