"""Alignment of two tokenizers' tokens, and how often each pair of ids meets.

Both tokenizers spell the same bytes, so their tokens differ only in where they
end.  The two sorted lists of ends are merged along a path that diagonals cut
into pieces of equal work, each found by binary search, so texts of any shape
cost the same a token.  A piece emits the overlaps that close in it; where an end
of both lists stands at a piece's edge, the neighbouring pieces are stitched, and
such common ends part the tokens into groups.

How often two ids meet is counted over all texts.  Tasks keep the overlaps of a
block of texts as numbers into the block's own table of id pairs, so that only
these short tables are grouped and joined, and the counts come back to the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.byte_pieces import encode, spellings
from ledgerlens.llm.sorted_groups import starts_of, whole_groups
from ledgerlens.llm.words import buffer_of, slices
from ledgerlens.session import staged

#: Merged ends in a piece of the path, and overlaps in a block; a longer text is a block alone.
PIECE_ENDS, BLOCK_LINKS = 1 << 15, 1 << 22


def piece_spellings(pieces: SentencePieceProcessor) -> pa.Array:
    """The bytes of every id: U+2581 is a space, and byte pieces are their byte."""
    return pa.array([bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))], pa.binary())


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b``, both ascending, come before every ``work``-th
    merged item; equal items of ``a`` come first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(low), bool)
        ahead[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in text order, and which of them end together.

    ``a`` and ``b`` are the ends of tokens that together cover the same bytes.
    """
    cut_a, cut_b = path_cuts(a, b, work)
    found = [(np.zeros(0, np.int64),) * 2]
    for i, m, j, n in zip(cut_a[:-1].tolist(), cut_a[1:].tolist(), cut_b[:-1].tolist(), cut_b[1:].tolist()):
        mine, theirs = a[i:m], b[j:n]
        under_a, under_b = j + np.searchsorted(theirs, mine), i + np.searchsorted(mine, theirs)
        # a common end closes one overlap: its second half goes, also when its first lies in the piece before
        before = np.concatenate([a[i - 1:i] if i else [-1], mine])
        alone = before[np.searchsorted(mine, theirs, "right")] != theirs
        ends = np.concatenate([mine, theirs[alone]])
        order = np.argsort(ends, kind="stable")
        found.append((np.concatenate([np.arange(i, m), under_b[alone]])[order],
                      np.concatenate([under_a, np.arange(j, n)[alone]])[order]))
    of_a, of_b = map(np.concatenate, zip(*found))
    return of_a, of_b, a[of_a] == b[of_b]


class Aligner:
    """Aligns the tokens of whole text columns."""

    def __init__(self, left: tiktoken.Encoding, right: SentencePieceProcessor):
        self.left, self.right = left, right
        self.spelt = spellings(left), piece_spellings(right)
        # every id as digits, followed by each sign that may come after it
        self.ids = max(map(len, self.spelt))
        self.signed = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(self.ids)])

    def _tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Ids, ends and counts of both sides; texts that either side spells otherwise have no tokens."""
        plain = texts.fill_null("").to_pylist()
        spaced = [f" {t}" for t in plain]
        right = self.right.encode(plain, num_threads=1)
        sizes = np.fromiter(map(len, right), np.int64, len(right))
        ids = [encode(self.left, spaced), (np.fromiter(chain.from_iterable(right), np.uint32, sizes.sum()), sizes)]
        data, at = buffer_of(pa.array(spaced, pa.large_string()))
        good = np.array([t != "" for t in plain], bool)
        for (flat, counts), spelt in zip(ids, self.spelt):
            joined = spelt.take(pa.array(flat))
            ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(flat) + 1]
            edge = ends[np.append(0, np.cumsum(counts))]
            same = np.diff(edge) == np.diff(at)
            letters = joined.buffers()[2]
            if not same.all() or bytes(letters)[:edge[-1]] != data.tobytes():
                for k in np.flatnonzero(same).tolist():
                    same[k] = bytes(letters[edge[k]:edge[k + 1]]) == data[at[k]:at[k + 1]].tobytes()
            good &= same
        keep = [np.repeat(good, counts) for _, counts in ids]
        ids = [(flat[k], np.where(good, counts, 0)) for (flat, counts), k in zip(ids, keep)]
        lengths = [pc.binary_length(spelt).to_numpy(False).astype(np.int64) for spelt in self.spelt]
        return [i for i, _ in ids], [np.cumsum(n[i]) for n, (i, _) in zip(lengths, ids)], [c for _, c in ids]

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray | list], np.ndarray]:
        """Figures of every text, and the id pair of every overlap as one number."""
        (a, b), ends, (n_a, n_b) = self._tokens(texts)
        of_a, of_b, together = overlaps(*ends)
        closed = ends[0][of_a[together]]
        group_a, group_b = (np.searchsorted(closed, e) for e in ends)
        first_a, first_b = (np.append(0, np.cumsum(n)) for n in (n_a, n_b))
        # a group writes its left ids, then its right ids
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        signed = np.zeros(len(a) + len(b), np.int64)
        signed[place_a] = a + self.ids * (np.diff(group_a, append=-1) != 0)
        signed[place_b] = b + 2 * self.ids * (np.diff(group_b, append=-1) != 0)
        bounds = first_a + first_b
        signed[bounds[1:][np.diff(bounds) > 0] - 1] += self.ids
        written = self.signed.take(pa.array(signed))
        at = np.frombuffer(written.buffers()[1], np.int32)[bounds].tolist()
        letters = memoryview(written.buffers()[2]) if len(signed) else b""
        link_edge = np.searchsorted(of_a, first_a)
        groups = np.diff(np.append(0, np.cumsum(together))[link_edge])
        return {"n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.diff(link_edge),
                "groups_sha256": [hashlib.sha256(letters[x:y]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]
                }, a[of_a].astype(np.int64) << 32 | b[of_b]


FIGURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _blocks(docs: DataFrame, left: tiktoken.Encoding, right: SentencePieceProcessor) -> DataFrame:
    """Figures of a block of texts, its distinct id pairs with their number of
    overlaps, and every overlap as a compressed number into these pairs."""
    held = docs.sparkSession.sparkContext.broadcast((left, right))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, codec, block = Aligner(*held.value), pa.Codec("zstd"), TaskContext.get().partitionId() << 33
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            met = pa.array(np.concatenate([w[2] for w in waiting])).dictionary_encode()
            index = met.indices.to_numpy(False)
            counts = np.bincount(index, minlength=len(met.dictionary))
            # frequent pairs get small numbers, and bytes of equal rank stand together
            often = np.argsort(-counts, kind="stable")
            number = np.empty(len(often), "<u4")
            number[often] = np.arange(len(often))
            links = np.ascontiguousarray(number[index].view(np.uint8).reshape(-1, 4).T).tobytes()
            texts = pa.StructArray.from_arrays(
                [pa.concat_arrays([w[0] for w in waiting]),
                 *(pa.array(np.concatenate([w[1][c] for w in waiting])) for c in ("n_a", "n_b", "n_groups", "n_links")),
                 pa.array(list(chain.from_iterable(w[1]["groups_sha256"] for w in waiting)), pa.string())],
                names=[c.split()[0] for c in FIGURES.split(", ")])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                     for x in (texts, met.dictionary.take(pa.array(often)), pa.array(counts[often]))]
            return pa.RecordBatch.from_arrays([pa.array([block]), *lists, pa.array([codec.compress(links, asbytes=True)])],
                                              names=["block", "texts", "pairs", "times", "links"])

        for batch in batches:
            for part in slices(batch):
                waiting.append((part["doc_id"], *aligner.align(part["text"])))
                size += len(waiting[-1][2])
                if size >= BLOCK_LINKS:
                    yield packed()
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"block long, texts array<struct<{FIGURES}>>, pairs array<long>, times array<long>, links binary")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's counts, read for all its overlaps and summed by text."""
    codec = pa.Codec("zstd")
    for table in whole_groups(batches, "block"):
        cuts = starts_of(table["block"].to_numpy()).tolist()
        for first, last in zip(cuts, cuts[1:]):
            texts = table["texts"][first].values
            n = texts.field("n_links").to_numpy(False)
            links = codec.decompress(table["links"][first].as_buffer(), int(n.sum()) * 4)
            links = np.ascontiguousarray(np.frombuffer(links, np.uint8).reshape(4, -1).T).view("<u4").ravel()
            edge = np.append(0, np.cumsum(n))
            sums = [np.diff(np.append(0, np.cumsum(table[c].slice(first + 1, last - first - 1).to_numpy()[links]))[edge])
                    for c in ("best", "count")]
            yield pa.RecordBatch.from_arrays([*texts.flatten(), *map(pa.array, sums)],
                                             names=[*(f.name for f in texts.type), "n_best", "count_sum"])


def align_tokens(docs: DataFrame, left: tiktoken.Encoding, right: SentencePieceProcessor) -> DataFrame:
    """Align the tokens of all texts, each read with a space before it.

    Returns per document doc_id, n_a and n_b (tokens of either side), n_groups
    (runs of tokens between common ends), n_links (pairs of tokens that share
    bytes), n_best (links whose id pair no other left id beats in number over
    all texts), count_sum (how often their id pairs are linked in all texts,
    summed over the links) and groups_sha256, the digest of the groups' ids.  A
    text that is null or empty, or that either side's tokens spell otherwise,
    has no tokens, zeros and an empty digest.
    """
    blocks = staged(_blocks(docs, left, right), "aligned")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = staged(pairs.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    right_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(right_id.alias("right_id")).agg(F.max("count").alias("most"))
    ranked = counts.withColumn("right_id", right_id).join(most, "right_id").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    known = pairs.drop("times").join(ranked, "pair").select("block", "at", "count", "best")
    own = blocks.select("block", F.lit(-1).alias("at"), *(F.lit(0).cast("long").alias(c) for c in ("count", "best")),
                        "texts", "links")
    return (own.unionByName(known, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "at")
            .mapInArrow(_sum_up, f"{FIGURES}, n_best long, count_sum long"))
