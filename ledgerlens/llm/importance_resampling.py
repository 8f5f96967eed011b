"""Importance resampling: draw documents that read like a target corpus.

Every run of words falls into one of a fixed number of buckets.  A bucket gains
weight as the target uses it more often than the documents do, and a document
weighs the mean gain of its runs.  Adding Gumbel noise to the weights and taking
the highest sums draws without replacement in proportion to the exponent of the
weight, so no state is shared between tasks.

Words never become Python rows: Arrow lower-cases, splits and dictionary-encodes
a slice of texts, shifted dictionary numbers make the longer runs, and only
distinct runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import slices
from ledgerlens.session import staged

#: Gains and scores are whole thousandths.
SCALE = 1000
#: What stands between words, once A-Z are lower-cased.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: each run's bucket, and its text's row."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.not_equal(words, "")
    words, text = words.filter(some).dictionary_encode(), text.filter(some).to_numpy(False)
    spelled = [w.encode() for w in words.dictionary.to_pylist()]
    index = words.indices.to_numpy(False).astype(np.int64)
    run, crc = index, np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    for n in range(1, longest + 1):
        if n > 1:
            pairs, run = np.unique(run[:-1] * len(spelled) + index[n - 1:], return_inverse=True)
            crc = np.fromiter((zlib.crc32(b" " + spelled[w], c) for c, w in zip(
                crc[pairs // len(spelled)].tolist(), (pairs % len(spelled)).tolist())), np.int64, len(pairs))
        inside = text[:len(run)] == text[n - 1:]
        yield (crc % buckets)[run][inside], text[:len(run)][inside]
        if len(run) < 2:
            return


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for bucket, _ in feature_buckets(part["text"], longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counted.collect():  # one row a bucket at most
        out[r.bucket] = r.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and documents."""
    held, wanted = (float(x.sum() + len(x)) for x in (documents, target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * held / ((s + 1.0) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain, of every document."""
    held = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                total, n, words = (np.zeros(part.num_rows, np.int64) for _ in range(3))
                for k, (bucket, text) in enumerate(feature_buckets(part["text"], longest, len(held.value))):
                    starts = np.searchsorted(text, np.arange(part.num_rows + 1))
                    summed = np.append(0, np.cumsum(held.value[bucket]))[starts]
                    total += np.diff(summed)
                    n += np.diff(starts)
                    words = np.diff(starts) if k == 0 else words
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (words, n, total // np.maximum(n, 1)))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that hold at least ``min_words`` words.

    Returns doc_id, n_features, weight, score and rank of every document; rank
    counts the drawn ones from 1, best first, equal scores by smaller doc_id,
    and is null for the others.  The noise depends on ``seed`` and doc_id alone,
    so a draw can be repeated.  Null and empty texts have no features and weigh
    0; a document without doc_id has no score and is never drawn.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-SCALE * F.log(-F.log((noise.cast("long") + 0.5) / float(1 << 32))))
    scored = staged(weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel), "importance")
    # Scores are whole numbers in a range that the noise bounds: their tally stays small, and no score is frequent.
    tally = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull()).groupBy("score").agg(
        F.count(F.lit(1)).alias("n"))
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = tally.select(F.col("score").alias("at"), F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"),
                          F.expr(f"{int(percent)} * sum(n) OVER () DIV 100").alias("wanted")).where("before < wanted")
    may = scored.join(F.broadcast(places), (F.col("n_words") >= min_words) & (F.col("score") == F.col("at")), "left")
    out = ["doc_id", "n_features", "weight", "score"]
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = may.where("before is not null").withColumn("rank", rank)
    return (drawn.select(*out, F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank"))
            .unionByName(may.where("before is null").select(*out, F.lit(None).cast("long").alias("rank"))))
