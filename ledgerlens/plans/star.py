"""The farm's ledgers as linked tables for other tools: entries, customers,
categories and greenhouses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.star import new_names, with_ids
from ledgerlens.plans import inputs
from ledgerlens.session import staged, store_root
from ledgerlens.sources.store import append_batch, new_run_id, read_appended, read_table, write_version

_NAMES = {"customer": "customers", "category": "categories", "greenhouse": "greenhouses"}


def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ledgers in one shape, every row kept."""
    def shaped(name: str, df: DataFrame, key: str = "row_id", **columns: str) -> DataFrame:
        types = {"customer": "string", "category": "string", "greenhouse": "string", "amount": "decimal(18,2)", "kg": "decimal(18,3)"}
        return df.select(F.lit(name).alias("ledger"), F.col(key).cast("string").alias("source_key"), "date",
                         *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    return reduce(DataFrame.unionByName, (
        shaped("sales", inputs.sales(spark, source_dir), customer="customer", amount="total_price", kg="quantity"),
        shaped("costs", inputs.costs(spark, source_dir), category="category", amount="total_cost"),
        shaped("deposits", inputs.deposits(spark, source_dir), amount="amount"),
        shaped("withdrawals", inputs.withdrawals(spark, source_dir), amount="amount"),
        shaped("harvests", inputs.harvests(spark, source_dir), "source_key", customer="customer", greenhouse="structure",
               kg="quantity")))


def star_schema_build(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Write the entries of all ledgers with ids of their customer, category and
    greenhouse, add new names to the tables ``star/customers``, ``star/categories``
    and ``star/greenhouses``, and return the entries.

    Names keep the ids of earlier builds.  Read a table of names with
    ``sources.store.read_appended``.
    """
    root, run = f"{store_root(spark, store)}/star", new_run_id()
    entries = staged(_entries(spark, source_dir), "entries")  # every ledger is parsed once
    for column, table in _NAMES.items():
        names = entries.select(F.col(column).alias("name"))
        if column == "customer":
            names = names.unionByName(inputs.directory(spark, source_dir).select("name"))
        append_batch(new_names(names, read_appended(spark, f"{root}/{table}")), f"{root}/{table}", run)
    for column, table in _NAMES.items():
        entries = with_ids(entries, column, read_appended(spark, f"{root}/{table}"), f"{column}_id")
    entries = entries.select("ledger", "source_key", "date", *[f"{c}_id" for c in _NAMES], "amount", "kg")
    return read_table(spark, write_version(entries, root, "entries", run_id=run), entries)
