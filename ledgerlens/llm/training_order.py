"""Training-order shards: every token sequence at a place that a key decides.

Documents are encoded and packed into sequences of equal length.  A Feistel
network keyed by a seed permutes the sequence numbers; a number that lands
beyond the last sequence walks on along its cycle until it lands inside.  So
each sequence knows its global slot without a sort or a table of random
numbers.  Slots are split by range into shards, flat files in which slot s
stands at a fixed stride: a training run reads them in order and resumes
anywhere by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.sorted_groups import starts_of, whole_groups
from ledgerlens.llm.token_files import DTYPE, new_file, place_of
from ledgerlens.llm.unigram_pieces import Encoder, Vocabulary
from ledgerlens.llm.words import mix, slices
from ledgerlens.session import staged

SEQUENCE, SHARD_SEQUENCES, FEISTEL_ROUNDS = 2048, 8192, 6
#: Stands for a null doc_id while sequences are packed.
NO_ID = -(1 << 63)


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % (1 << 64)], np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[walking] = left << half | right
        walking[walking] = out[walking] >= size
    return out.astype(np.int64)


def _pack(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sequences in order of each partition: part, nth, tokens, doc_ids.

    ``tokens`` are compressed one sequence at a time, so the staged table and
    the shuffle into shards both carry the small form.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, nth = Encoder(held.value), TaskContext.get().partitionId(), 0
        codec = pa.Codec("zstd", compression_level=6)
        rest, owner = np.zeros(0, DTYPE), np.zeros(0, np.int64)

        def rows(tokens: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            n = len(tokens) // SEQUENCE
            docs_of = [np.unique(x) for x in owners.reshape(n, SEQUENCE)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part)), pa.array(np.arange(nth, nth + n)),
                 pa.array([codec.compress(x.tobytes(), asbytes=True) for x in tokens.reshape(n, SEQUENCE)], pa.binary()),
                 pa.array([x[x != NO_ID] for x in docs_of], pa.list_(pa.int64()))],
                names=["part", "nth", "tokens", "doc_ids"])

        for batch in batches:
            for texts in slices(batch):
                flat, counts = encoder.encode(texts["text"])
                tokens = np.insert(flat, np.cumsum(counts), held.value.end_id).astype(DTYPE)
                rest = np.concatenate([rest, tokens])
                owner = np.concatenate([owner, np.repeat(texts["doc_id"].fill_null(NO_ID).to_numpy(False), counts + 1)])
                full = len(rest) // SEQUENCE * SEQUENCE
                if full:
                    yield rows(rest[:full], owner[:full])
                    nth += full // SEQUENCE
                    rest, owner = rest[full:], owner[full:]
        if len(rest):
            short = SEQUENCE - len(rest)
            yield rows(np.append(rest, np.full(short, held.value.end_id, DTYPE)), np.append(owner, np.full(short, owner[-1])))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "part long, nth long, tokens binary, doc_ids array<long>")


def write_training_shards(docs: DataFrame, vocabulary: Vocabulary, folder: str, seed: int = 1) -> DataFrame:
    """Write all texts as shards into ``folder`` and return one row per sequence:
    slot, shard, row (place in the shard) and doc_ids, the documents in it.

    A document ends with the end id and may continue in another sequence; the
    last sequence of an input partition is filled up with end ids.  Null and
    empty texts give an end id alone; no documents give no shards.  A text
    without doc_id is written too, but isn't named in doc_ids.  All shards are
    complete when this returns.
    """
    packed = staged(_pack(docs, vocabulary), "sequences")
    count = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    sizes = staged(count.withColumn("before", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "sequence-counts")
    total = sizes.agg(F.sum("n")).first()[0] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permute(batch["number"].to_numpy(False), total, seed)
            yield pa.RecordBatch.from_arrays([pa.array(slot), batch["tokens"], batch["doc_ids"]],
                                             names=["slot", "tokens", "doc_ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for table in whole_groups(batches, "shard"):
            shard = table.column("shard").to_numpy()
            cuts = starts_of(shard)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                with new_file(f"{folder}/shard-{shard[a]:06d}.bin") as out:
                    for tokens in table.column("tokens").slice(a, b - a):
                        out.write(codec.decompress(tokens.as_buffer(), SEQUENCE * DTYPE.itemsize))
            yield from table.select(["slot", "shard", "doc_ids"]).to_batches()

    shards = max(1, -(-total // SHARD_SEQUENCES))
    placed = (packed.join(sizes.select("part", "before"), "part")
              .select((F.col("before") + F.col("nth")).alias("number"), "tokens", "doc_ids")
              .mapInArrow(place, "slot long, tokens binary, doc_ids array<long>")
              .withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES)))
    return staged(placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
            .mapInArrow(write, "slot long, shard long, doc_ids array<long>")
            .select("slot", "shard", (F.col("slot") % SHARD_SEQUENCES).alias("row"), "doc_ids"), "slots")


def read_sequences(folder: str, first: int, count: int) -> np.ndarray:
    """Sequences ``first`` to ``first + count - 1`` in training order, one a line;
    fewer at the end of the data."""
    store, root = place_of(folder)
    out, slot = [], first
    while slot < first + count:
        shard, row = divmod(slot, SHARD_SEQUENCES)
        path = f"{root}/shard-{shard:06d}.bin"
        if store.get_file_info(path).type == 0:
            break
        stride, want = SEQUENCE * DTYPE.itemsize, min(first + count - slot, SHARD_SEQUENCES - row)
        with store.open_input_file(path) as f:
            got = np.frombuffer(f.read_at(want * stride, row * stride), DTYPE).reshape(-1, SEQUENCE)
        out.append(got)
        slot += len(got)
        if len(got) < want:
            break
    return np.concatenate(out) if out else np.zeros((0, SEQUENCE), DTYPE)
