"""Typed ledgers read straight from a folder of raw exports.

Each function is lazy: the raw scan, cleaning and typing become part of the
caller's plan, so column pruning and filters reach the Parquet scan.

Reports pass their options on to these functions:

* ``store``: also read the entries that intake accepted into this store.  Leave
  it out where the export itself went through intake, or its rows count twice.
* ``years``, ``months``, ``categories``, ``customers``, ``start`` and ``end``:
  keep only rows that pass all of them, as ``operators.filters.filter_ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.filters import filter_ledger
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import scan_ledger
from ledgerlens.sources.store import read_appended


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return scan_ledger(spark, source_dir, table)


def entries(ledger: DataFrame, name: str, store: str | None) -> DataFrame | None:
    """The entries that intake accepted into ``store``, in the ledger's columns and
    types; None where there are none."""
    held = read_appended(ledger.sparkSession, f"{store.rstrip('/')}/ledgers/{name}") if store else None
    return None if held is None else held.select(*[F.col(f.name).cast(f.dataType) for f in ledger.schema])


def with_entries(ledger: DataFrame, name: str, store: str | None) -> DataFrame:
    """The ledger and the accepted entries of ``store``."""
    more = entries(ledger, name, store)
    return ledger if more is None else ledger.unionByName(more)


def costs(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    return filter_ledger(with_entries(L.clean_costs(raw(spark, source_dir, "cost_entries")), "costs", store), **filters)


def sales(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    return filter_ledger(with_entries(L.clean_sales(raw(spark, source_dir, "sale_entries")), "sales", store), **filters)


def deposits(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    return filter_ledger(
        with_entries(L.clean_deposits(raw(spark, source_dir, "deposit_entries")), "deposits", store), **filters)


def withdrawals(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    return filter_ledger(
        with_entries(L.clean_withdrawals(raw(spark, source_dir, "withdrawal_entries")), "withdrawals", store), **filters)


def directory(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return with_entries(L.clean_customers(raw(spark, source_dir, "customer_book")), "customers", store)


def harvest_lines(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    lines = L.clean_harvest_lines(raw(spark, source_dir, "greenhouse_harvests"))
    return filter_ledger(with_entries(lines, "harvest_lines", store), **filters)


def legacy_harvests(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    """Harvests of the old form, which takes no new entries: ``store`` adds nothing."""
    return filter_ledger(L.join_legacy_harvests(raw(spark, source_dir, "harvest_submissions"),
                                                raw(spark, source_dir, "harvest_structures")), **filters)


def harvests(spark: SparkSession, source_dir: str, store: str | None = None, **filters) -> DataFrame:
    return L.union_harvests(legacy_harvests(spark, source_dir, **filters),
                            L.lines_as_harvests(harvest_lines(spark, source_dir, store, **filters)))
