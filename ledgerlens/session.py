"""Session-level settings the jobs read: store root and checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_KEY = "ledgerlens.store.root"

#: Intermediate tables written in the innermost ``temporary_tables`` block.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """Where jobs write tables: ``root``, else ``ledgerlens.store.root``, else
    ``<spark.sql.warehouse.dir>/ledgerlens``.

    On a cluster one of the settings must name shared storage.  A warehouse
    left at its default is a folder of the driver's own machine, so it is
    refused there.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(STORE_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {STORE_ROOT_KEY} or spark.sql.warehouse.dir to shared storage")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the store root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def staging_path(spark: SparkSession, label: str) -> str:
    """A new path for one intermediate table in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but keeps columns compressed and
    prunable.  Executors that are lost take nothing of it with them.
    """
    path, written = staging_path(df.sparkSession, label), _written.get()
    if written is not None:
        written.append((df.sparkSession, path))
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the intermediate tables that jobs write in this block when it ends,
    also after a failure.

    Results are read from these tables only when needed, so save or collect them
    inside the block.  Jobs run outside any block leave theirs in the checkpoint
    folder.  Each thread has its own blocks.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for spark, path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
