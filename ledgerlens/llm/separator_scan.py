"""Token counts of the documents in flat, unindexed token files.

Files are cut into blocks of equal size that tasks read on their own.  In each
block one vectorised comparison finds all end-of-document ids.  A prefix scan
over the blocks then carries the last end seen, and how many there were, into
the next block, so documents that cross blocks come out whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_files import DTYPE, place_of
from ledgerlens.session import staged

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, folder: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: path, document (its number in the file, from 0),
    first_token and n_tokens, without the end id.

    An end id directly after another closes an empty document.  Tokens after
    the last end id form a last, unclosed document; empty files have none.  A
    file that isn't a whole number of 16-bit ids is an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    tokens = F.col("length") / DTYPE.itemsize
    blocks = (files.where("length > 0")
              .withColumn("tokens", F.when(F.col("length") % DTYPE.itemsize == 0, tokens.cast("long")).otherwise(
                  F.raise_error(F.concat(F.lit("not a file of 16-bit ids: "), "path"))))
              .select("path", "tokens", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
              .repartition("path", "start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                store, path = place_of(r["path"])
                with store.open_input_file(path) as f:
                    size = min(block_tokens, r["tokens"] - r["start"])
                    ids = np.frombuffer(f.read_at(size * DTYPE.itemsize, r["start"] * DTYPE.itemsize), DTYPE)
                ends = r["start"] + np.flatnonzero(ids == end_id)
                if r["start"] + size == r["tokens"] and (not len(ends) or ends[-1] != r["tokens"] - 1):
                    ends = np.append(ends, r["tokens"])  # the last document has no end id
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["path"]]), pa.array([r["start"]]), pa.array([len(ends)]),
                     pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], names=["path", "start", "n", "last", "ends"])

    found = staged(blocks.mapInArrow(run, "path string, start long, n long, last long, ends array<long>"), "ends")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                           F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("open"))
    return (found.join(carried, ["path", "start"])
            .select("path", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
            .withColumn("first_token", F.when(F.col("i") == 0, F.col("open")).otherwise(
                F.try_element_at("ends", F.greatest("i", F.lit(1)))) + 1)
            .select("path", (F.col("documents") + F.col("i")).alias("document"), "first_token",
                    (F.col("end") - F.col("first_token")).alias("n_tokens")))
