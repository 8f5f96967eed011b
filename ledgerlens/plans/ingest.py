"""Keyed merge of a batch of cleaned sales into the typed sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import ledgers as L
from ledgerlens.sources.store import merge_by_key


def sales_ledger_merge(spark: SparkSession, batch: DataFrame, ledger_path: str) -> DataFrame:
    """Upsert ``batch`` (typed sales rows) into the ledger at ``ledger_path`` by
    ``row_id``; re-sent rows replace their earlier version.  Only the years
    that the batch touches are written.  Returns the merged ledger."""
    return merge_by_key(batch.select(*L.SALES_COLUMNS), ledger_path, "row_id", "year")
