"""Ledger load jobs: raw export -> typed table (+ rejects) in the store.

Each job classifies the export once, keeps that frame while it writes the
typed table and the rejects, and returns the typed table as written.
Tables land under ``<store>/<table>/run=<id>``: a load never removes an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import inputs
from ledgerlens.session import store_root
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import LINE_COLUMNS, name_harvest_sheet, read_sheet
from ledgerlens.sources.store import new_run_id, read_table, write_version


def _load(spark: SparkSession, classified: DataFrame, columns: tuple[str, ...], table: str,
          store: str | None, partition_by: tuple[str, ...] = ("year",),
          with_rejects: bool = True) -> DataFrame:
    root = store_root(spark, store)
    run = new_run_id()
    if with_rejects:
        classified = classified.persist()
    typed = L.kept(classified, columns)
    path = write_version(typed, root, table, partition_by, run)
    if with_rejects:
        write_version(L.rejects(classified), root, f"{table}_rejects", (), run)
        classified.unpersist()
    return read_table(spark, path, typed)


def costs_ledger_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Clean the cost export; write the typed costs (by year) and the rejects."""
    return _load(spark, L.classify_costs(inputs.raw(spark, source_dir, "cost_entries")),
                 L.COSTS_COLUMNS, "costs", store)


def sales_ledger_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Clean the sales export; write the typed sales ledger by year."""
    return _load(spark, L.classify_sales(inputs.raw(spark, source_dir, "sale_entries")),
                 L.SALES_COLUMNS, "sales", store, with_rejects=False)


def deposits_ledger_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Clean the deposit export; write typed deposits (by year) and the rejects."""
    return _load(spark, L.classify_deposits(inputs.raw(spark, source_dir, "deposit_entries")),
                 L.DEPOSITS_COLUMNS, "deposits", store)


def withdrawals_ledger_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Clean the withdrawal export; write typed withdrawals (by year) and the rejects."""
    return _load(spark, L.classify_withdrawals(inputs.raw(spark, source_dir, "withdrawal_entries")),
                 L.WITHDRAWALS_COLUMNS, "withdrawals", store)


def customer_directory_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Clean the customer book; write the customer table, unpartitioned."""
    return _load(spark, L.classify_customers(inputs.raw(spark, source_dir, "customer_book")),
                 L.CUSTOMER_COLUMNS, "customers", store, partition_by=(), with_rejects=False)


def harvest_sheet_import(spark: SparkSession, sheet: str, store: str | None = None) -> DataFrame:
    """Load the line-harvest sheet from the text files at ``sheet``, as a spreadsheet
    saves them; write the typed line ledger and return it."""
    columns = ("entered_at", *L.LINE_TABLE_COLUMNS[1:4], *LINE_COLUMNS, "total")
    raw = name_harvest_sheet(read_sheet(spark, sheet))
    lines = L.kept(L.classify_harvest_lines(raw), columns).select("entered_at", "date", *LINE_COLUMNS, "total",
                                                                  "customer", "greenhouse")
    return read_table(spark, write_version(lines, store_root(spark, store), "harvest_sheet"), lines)


def harvest_history_tables(spark: SparkSession, source_dir: str,
                           store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the harvest union, the wide line table and the rejected legacy rows;
    return the written union and line table."""
    root = store_root(spark, store)
    run = new_run_id()
    legacy = L.classify_legacy_harvests(inputs.raw(spark, source_dir, "harvest_submissions"),
                                        inputs.raw(spark, source_dir, "harvest_structures")).persist()
    lines = L.clean_harvest_lines(inputs.raw(spark, source_dir, "greenhouse_harvests"))
    lines_path = write_version(lines, root, "harvest_lines", (), run)
    write_version(L.rejects(legacy), root, "harvests_rejects", (), run)
    lines_written = read_table(spark, lines_path, lines)
    union = L.union_harvests(L.kept(legacy, L.HARVEST_COLUMNS), L.lines_as_harvests(lines_written))
    path = write_version(union, root, "harvests", (), run)
    legacy.unpersist()
    return read_table(spark, path, union), lines_written


def harvest_history_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Join legacy forms, clean line harvests, write the harvest union, the wide
    line table and the rejected legacy rows; return the union."""
    return harvest_history_tables(spark, source_dir, store)[0]
