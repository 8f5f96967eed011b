"""Exact top-k inner products by vector approximation (a VA-file).

Beside the vectors stands a rough copy of them, each coordinate cut to one byte,
in blocks.  Queries scan the rough copies alone, which bound every score from
both sides, and keep what may be among a block's k best.  Then exact vectors are
read, best bound first: the first few of each query settle which score is certain
to be reached, and of the others only those are read whose bound isn't below it.

Every query has to meet every block.  Both are dealt to the cells of a grid, so a
block travels once for several blocks of queries and not once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import staged

#: Bits of a rough coordinate, vectors and queries in a block, and blocks that share a cell of the grid.
CELL_BITS, VECTORS, QUERIES, TOGETHER = 8, 8_192, 1_024, 8
#: Exact vectors read at first, as a multiple of k.
FIRST_READ = 2

_BLOCK = "dims int, n int, ids binary, cells binary, steps binary"


def rough(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells and cell widths: each coordinate lies in [cell * width, (cell + 1) * width)."""
    top = np.abs(vectors).max(axis=1, initial=1).astype(np.float64)
    width = np.exp2(np.ceil(np.log2((top + 1) / 2 ** (CELL_BITS - 1))).clip(0))
    return np.floor(vectors / width[:, None]).astype(np.int8), width


def _blocks(vectors: DataFrame, most: int, exact: bool = False) -> DataFrame:
    """Rows of up to ``most`` vectors of equal length, rough or ``exact``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["v"].value_lengths().to_numpy(False)
            flat, ends, ids = batch["v"].flatten().to_numpy(False), np.cumsum(size), batch["vec_id"].to_numpy(False)
            for dims in np.unique(size).tolist():
                own = np.flatnonzero(size == dims)
                for part in (own[at:at + most] for at in range(0, len(own), most)):
                    values = flat[(ends[part] - dims)[:, None] + np.arange(dims)].reshape(len(part), dims)
                    cells, steps = (values, np.zeros(0)) if exact else rough(values)
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims], pa.int32()), "n": pa.array([len(part)], pa.int32()),
                        "ids": [ids[part].astype(np.int64).tobytes()], "cells": [cells.tobytes()], "steps": [steps.tobytes()]})

    return vectors.mapInArrow(run, _BLOCK)


def candidates(queries: np.ndarray, own: np.ndarray, cells: np.ndarray, steps: np.ndarray, ids: np.ndarray,
               k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of all vectors that may be among the k best of
    their block, with the highest score that each can have; ``own`` are the
    queries' ids, left out."""
    middle = queries.astype(np.float64) @ cells.T.astype(np.float64)
    spread = (steps - 1) / 2
    norm, total = np.abs(queries).sum(axis=1, dtype=np.float64), queries.sum(axis=1, dtype=np.float64)
    for q in range(len(queries)):
        centre = middle[q] * steps + spread * total[q]
        reach = spread * norm[q] + np.abs(centre) * 1e-12
        low, high = centre - reach, centre + reach
        low[ids == own[q]] = high[ids == own[q]] = -np.inf
        sure = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        place = np.flatnonzero((high >= sure) & (high > -np.inf))
        yield place, high[place]


def _scan(vectors: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and the highest possible score of all pairs that the rough copies leave open."""
    files, queries = staged(_blocks(vectors, VECTORS), "cells"), staged(_blocks(asking, QUERIES, exact=True), "queries")
    rows, columns = (-(-df.count() // TOGETHER) or 1 for df in (files, queries))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    met = dealt(files, "row", rows, "column", columns).join(
        dealt(queries, "column", columns, "row", rows).select(
            "dims", "row", "column", F.col("n").alias("asked"), F.col("ids").alias("query_ids"), F.col("cells").alias("queries")),
        ["dims", "row", "column"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (r for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
                ids, own = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["query_ids"], np.int64)
                open_ = list(candidates(np.frombuffer(r["queries"], np.int64).reshape(r["asked"], r["dims"]), own,
                                        np.frombuffer(r["cells"], np.int8).reshape(r["n"], r["dims"]),
                                        np.frombuffer(r["steps"]), ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(p) for p, _ in open_])), pa.array(ids[np.concatenate([p for p, _ in open_])]),
                     pa.array(np.concatenate([h for _, h in open_]))], names=["query_id", "vec_id", "high"])

    return met.mapInArrow(run, "query_id long, vec_id long, high double")


def exact_top_k(embeddings: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id, score: the k highest inner products of each query.

    Coordinates x count as floor(scale * x).  ``is_query`` is a condition on
    the rows that ask; every other row of the same length is a candidate, so empty
    vectors find each other with a score of 0.  Ties go to the smaller vec_id,
    which must not repeat.  Null vectors and such with null or non-finite
    coordinates take no part; a query without candidates has no rows.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    clean = embeddings.where(F.col("embedding").isNotNull() & fine)
    vectors = clean.select(F.col("vec_id").cast("long"), ints.alias("v"))
    asking = clean.where(is_query).select(F.col("vec_id").cast("long"), ints.alias("v"))
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    pairs = staged(_scan(vectors, asking, k).withColumn("nth", F.row_number().over(by_bound)), "bounds")

    def read(wanted: DataFrame) -> DataFrame:
        """Exact scores of some pairs."""
        product = F.aggregate(F.zip_with("v", "q", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
        return (wanted.select("query_id", "vec_id").join(vectors, "vec_id")
                .join(asking.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id")
                .select("query_id", "vec_id", product.alias("score")))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = staged(read(pairs.where(F.col("nth") <= FIRST_READ * k)), "first-scores")
    certain = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("certain"))
    rest = read(pairs.where(F.col("nth") > FIRST_READ * k).join(certain, "query_id").where("high >= certain"))
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
