"""Packing documents into training windows with next to no padding.

Whole windows are cut off long documents first.  The rest, up to a window long,
is sorted into a few length classes.  The shallow combinations of classes that
fill a window are enumerated, and non-negative least squares says how often to
repeat each so that together they use up the histogram of classes.  Rounded down,
these keep most documents whole.  What is left over is laid end to end and cut:
first into the small gaps of the combined windows, then into windows of its own,
the last of them into sequences whose lengths are powers of two.

A partition is packed in blocks of bounded size, so no task waits for another and
a lost one is repeated alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pieces import encode
from ledgerlens.llm.words import slices

#: Tokens packed at once.
BLOCK_TOKENS = 1 << 23
#: Length classes in a window, and how many documents a combination joins at most.
CLASSES, DEPTH = 32, 4


def combinations(total: int, depth: int, least: int = 1) -> Iterator[tuple[int, ...]]:
    """Ascending runs of up to ``depth`` whole numbers from ``least`` that sum to ``total``."""
    if total >= least:
        yield (total,)
    if depth > 1:
        for first in range(least, total // 2 + 1):
            for rest in combinations(total - first, depth - 1, first):
                yield (first, *rest)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by an active set: columns
    join while they lessen the error, and leave when they would turn negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        pull = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(pull.argmax())
        if pull[best] <= small:
            break
        active[best] = True
        while True:
            want = np.zeros_like(x)
            want[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (want <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - want[low], 1e-300)).min()
            x = x + step * (want - x)
            active &= x > small
            x[~active] = 0
        x = want
    return x


def choose_windows(lengths: np.ndarray, window: int) -> list[np.ndarray]:
    """Windows of whole documents: for each, the places of its documents in ``lengths``."""
    width = window // CLASSES
    kind = -(-lengths // width)
    histogram = np.bincount(kind, minlength=CLASSES + 1)
    mixes = np.array([np.bincount(c, minlength=CLASSES + 1) for c in combinations(CLASSES, DEPTH)])
    mixes = mixes[(mixes <= histogram).all(1)]
    if not len(mixes):
        return []
    times = nonnegative_least_squares(mixes.T.astype(float), histogram.astype(float))
    order, at = np.lexsort((-lengths, kind)), np.append(0, np.cumsum(histogram))
    left, out = histogram.copy(), []
    for m in np.argsort(-times, kind="stable")[:np.count_nonzero(times)]:
        mix, used = mixes[m], np.flatnonzero(mixes[m])
        n = min(int(times[m] + 1e-6), int((left[used] // mix[used]).min()))
        # the longest documents of a class come first, which leaves small gaps
        taken = [order[at[k]:at[k] + n * mix[k]].reshape(n, mix[k]) for k in used]
        at[used] += n * mix[used]
        left[used] -= n * mix[used]
        out += list(np.concatenate(taken, 1)) if n else []
    return out


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents of these token counts into pieces and place them.

    Returns document, start, length, sequence and offset of every piece, in the
    order of the tokens.  A sequence is a window long or, among the last, a power of two.
    """
    whole, rest = np.divmod(lengths, window)
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    pieces = [(doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    sequences, short = len(doc), np.flatnonzero(rest)
    chosen = choose_windows(rest[short], window)
    gap = np.array([window - rest[short[c]].sum() for c in chosen], np.int64)
    # gaps are filled from documents outside the chosen windows: keep as many windows as these can fill
    tight = np.argsort(gap, kind="stable")
    spare = rest.sum() - np.cumsum(window - gap[tight])
    tight = tight[:np.searchsorted(np.cumsum(gap[tight]) - spare, 0, "right")]
    held = np.zeros(len(lengths), bool)
    for n, c in enumerate(tight.tolist()):
        mine = short[chosen[c]]
        held[mine] = True
        ends = np.cumsum(rest[mine])
        pieces.append((mine, whole[mine] * window, rest[mine], np.full(len(mine), sequences + n), ends - rest[mine]))
    loose = short[~held[short]]
    room = np.append(gap[tight], np.full(int(rest[loose].sum() - gap[tight].sum()) // window, window)).astype(np.int64)
    last = int(rest[loose].sum() - room.sum())
    room = np.append(room, [1 << k for k in range(window.bit_length(), -1, -1) if last >> k & 1]).astype(np.int64)
    origin = np.where(np.arange(len(room)) < len(tight), window - room, 0)
    # both rows of ends cut the line of loose tokens
    ends, walls = np.cumsum(rest[loose]), np.cumsum(room)
    cut = np.union1d(ends, walls[room > 0])
    size = np.diff(cut, prepend=0)
    own, place = np.searchsorted(ends, cut), np.searchsorted(walls, cut)
    at = cut - size
    pieces.append((loose[own], whole[loose[own]] * window + at - (ends - rest[loose])[own], size, sequences + place,
                   origin[place] + at - (walls - room)[place]))
    doc, start, size, sequence, offset = (np.concatenate(x) for x in zip(*pieces))
    order = np.lexsort((start, doc))
    return doc[order], start[order], size[order], sequence[order], offset[order]


def pack_documents(docs: DataFrame, encoding: tiktoken.Encoding, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Encode all texts, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece of a document: doc_id, start (its document's
    tokens before it), doc_tokens, sequence_id, offset (its place there) and
    tokens, unsigned 32-bit little-endian ids.  A piece is whole where that fits.
    ``window`` is a multiple of 32.  Null and empty texts are an end id
    alone, and no row is left out, whatever its doc_id.
    """
    held = docs.sparkSession.sparkContext.broadcast(encoding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, size = TaskContext.get().partitionId() << 33, [], 0

        def packed() -> tuple[pa.RecordBatch, int]:
            ids, counts = (np.concatenate([w[k] for w in waiting]) for k in (1, 2))
            doc, start, length, at, offset = pack(counts, window)
            ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            ids_of = pa.concat_arrays([w[0] for w in waiting]).take(pa.array(doc))
            return pa.RecordBatch.from_arrays(
                [ids_of, *map(pa.array, (start, counts[doc], sequence + at, offset)), tokens],
                names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "tokens"]), int(at.max()) + 1

        for batch in batches:
            for part in slices(batch):
                flat, counts = encode(held.value, part["text"].fill_null("").to_pylist())
                flat = np.insert(flat, np.cumsum(counts), end_id).astype("<u4")
                waiting.append((part["doc_id"], flat, counts + 1))
                size += len(flat)
                if size >= BLOCK_TOKENS:
                    rows, used = packed()
                    yield rows
                    sequence, waiting, size = sequence + used, [], 0
        if waiting:
            yield packed()[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens binary")
