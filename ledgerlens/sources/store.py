"""Sinks: typed tables, atomic appends and keyed merges on Parquet.

Nothing here deletes or overwrites data.  Full loads write a new ``run=<id>``
version of a table, so an earlier load stays readable.  Appends and merges
write their rows first and then one small record that names them.  Readers
follow the records, so a write cut short is never seen, and repeating it adds
every row once.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_run_id() -> str:
    """A sortable, unique id for one job run."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table back, with ``like``'s schema and column order."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only where nothing has been written; other read errors are raised."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def write_version(df: DataFrame, root: str, table: str, partition_by: Sequence[str] = (),
                  run_id: str | None = None) -> str:
    """Write ``df`` as a new version ``<root>/<table>/run=<id>`` and return its path."""
    path = f"{root.rstrip('/')}/{table}/run={run_id or new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _record(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Add rows to a table of records in a single file, which appears all at once."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()) -> bool:
    """Append ``df`` to the table at ``path`` once per ``batch_id``.

    Returns False, writing nothing, when that batch is recorded as complete.
    The rows carry ``batch_id`` and the ``attempt`` that wrote them;
    :func:`read_appended` leaves out attempts that didn't finish.
    """
    spark = df.sparkSession
    record = f"{path}/_batches/{hashlib.sha1(batch_id.encode()).hexdigest()}"
    if table_exists(spark, record):
        return False
    attempt = uuid.uuid4().hex
    writer = df.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _record(spark, record, [(batch_id, attempt)], "batch_id string, attempt string")
    return True


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete batches of a table written by :func:`append_batch`,
    or None before the first one that has rows."""
    if not table_exists(spark, path) or not table_exists(spark, f"{path}/_batches/*"):
        return None
    complete = spark.read.parquet(f"{path}/_batches/*").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(path).join(complete, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _replaced_parts(spark: SparkSession, path: str) -> dict[str | None, str]:
    """For each partition that merges have rewritten, the run that holds it now."""
    records = f"{path}/_merged/parts"
    if not table_exists(spark, records):
        return {}
    merges = spark.read.parquet(records)
    newest = merges.where(F.col("merge") == merges.agg(F.max("merge")).first()[0])
    return {r.part: r.run for r in newest.collect()}  # one row a partition


def read_merged(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> DataFrame:
    """The table at ``path`` with every merge applied.  ``path`` read as plain
    Parquet is the table before its first merge."""
    table, parts = spark.read.schema(schema).parquet(path).select(*schema.names), _replaced_parts(spark, path)
    if not parts:
        return table
    part, old, new = F.col(partition_col).cast("string"), F.lit(True), F.lit(False)
    for value, run in parts.items():
        here = part.eqNullSafe(F.lit(value))
        old, new = old & ~here, new | (here & (F.col("run") == run))
    runs = spark.read.schema(StructType([*schema.fields]).add("run", "string")).parquet(f"{path}/_merged/runs")
    return table.where(old).unionByName(runs.where(new).select(*schema.names))


def _greatest_rows(batch: DataFrame, key: str) -> DataFrame:
    """One row a key.  Rows are dealt out first, so that a task sorts its share of
    the keys and not all rows of a large file."""
    return batch.repartition(F.col(key)).groupBy(F.col(key).alias("_key")).agg(
        F.max(F.struct(*batch.columns)).alias("r")).select("r.*")


def merge_by_key(batch: DataFrame, path: str, key: str, partition_col: str) -> DataFrame:
    """Upsert ``batch`` into the table at ``path``, partitioned by ``partition_col``.

    A batch row replaces the row with the same ``key``; other batch rows are
    inserted.  Only partitions that the batch or its replaced rows touch are
    written, once, beside the table; a record of which partitions are now found
    there publishes them together.  A key sent twice in one batch counts once,
    with its greatest row, and running the same batch again changes nothing.
    Returns the table after the merge.
    """
    spark, schema = batch.sparkSession, batch.schema
    batch = _greatest_rows(batch, key)
    table = read_merged(spark, path, schema, partition_col)
    replaced = table.join(batch.select(key), key, "left_semi").select(partition_col)
    touched = batch.select(partition_col).union(replaced).distinct().select(F.col(partition_col).alias("_part"))
    touched_parts = [r[0] for r in touched.select(F.col("_part").cast("string")).collect()]  # one row a partition
    if not touched_parts:
        return table
    in_touched = F.lit(False)
    for value in touched_parts:
        in_touched = in_touched | F.col(partition_col).cast("string").eqNullSafe(F.lit(value))
    run = new_run_id()
    (table.where(in_touched).join(batch.select(key), key, "left_anti").unionByName(batch)
     .write.mode("errorifexists").partitionBy(partition_col).parquet(f"{path}/_merged/runs/run={run}"))
    parts = _replaced_parts(spark, path) | dict.fromkeys(touched_parts, run)
    _record(spark, f"{path}/_merged/parts", [(run, *p) for p in parts.items()], "merge string, part string, run string")
    return read_merged(spark, path, schema, partition_col)
