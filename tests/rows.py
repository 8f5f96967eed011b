"""Builders for small raw tables in the export schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.raw import RAW_SCHEMAS


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts of cell text; absent cells are blank (null)."""
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    data = []
    for i, r in enumerate(rows, start=1):
        values = {"line_no": i, **r} if "line_no" in names else dict(r)
        data.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def write_raw(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small raw tables as ``<folder>/<table>.parquet``; absent tables are empty."""
    for t in RAW_SCHEMAS:
        raw_table(spark, t, tables.get(t, [])).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder
