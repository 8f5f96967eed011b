"""Write-then-publish snapshots for streaming aggregations.

A complete-mode aggregation emits its whole (small) result every micro-batch.
Each emission is written to a fresh ``data/epoch=<n>/attempt=<id>`` folder and
only then published by appending (epoch, attempt) to ``_commits``.  Readers
take the newest published attempt, so an attempt cut short by a failure is
never seen and a replayed epoch is skipped; nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def is_published(spark: SparkSession, root: str, epoch: int) -> bool:
    c = _commits(spark, root)
    return c is not None and c.where(F.col("epoch") == epoch).limit(1).count() > 0


def write_snapshot(df: DataFrame, root: str, epoch: int) -> None:
    spark = df.sparkSession
    if is_published(spark, root, epoch):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/data/epoch={epoch}/attempt={attempt}")
    marker = spark.createDataFrame([(int(epoch), attempt)], "epoch long, attempt string")
    marker.coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def snapshot_writer(root: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing each micro-batch's result."""
    def write(batch: DataFrame, epoch: int) -> None:
        write_snapshot(finish(batch) if finish else batch, root, epoch)
    return write


def latest_snapshot(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest published snapshot, or None before the first one."""
    c = _commits(spark, root)
    if c is None:
        return None
    last = c.orderBy(F.col("epoch").desc()).limit(1).collect()
    if not last:
        return None
    path = f"{root}/data/epoch={last[0]['epoch']}/attempt={last[0]['attempt']}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
