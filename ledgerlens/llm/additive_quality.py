"""Quality classifier: a generalised additive model with pairwise interactions.

Each text gives a few counts and shares, each cut into bins.  The model is one
lookup table per feature and a few tables for pairs of features.  Boosting
visits the features in turn and adds a small tree to the table of one feature
at a time, so that each table can be read on its own; then the pairs that
explain most of what is left get tables the same way.  A score is the sum of
the entries at a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACED, Words, buffer_of, mix, slices

FEATURES = ["words", "word_length", "line_words", "upper", "digits", "marks", "symbols", "distinct", "repeats",
            "long_words", "wide_letters", "sentence_words"]
#: Labelled rows that the model is fitted on at most, chosen by a hash of doc_id.
FIT_ROWS = 20_000
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 60, 0.2


def _class(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


_CLASSES = {
    "upper": _class(bytes(range(65, 91))), "digits": _class(b"0123456789"), "marks": _class(b"!?.,;:"),
    "symbols": _class(b"#$%&*+/<=>@[]^_`{|}~\\"), "wide_letters": _class(bytes(range(0xC0, 256))),
    "lines": _class(b"\n"), "stops": _class(b".!?"),
}


def features(texts: pa.Array) -> np.ndarray:
    """One line of FEATURES per text; an empty text has zeros."""
    data, offsets = buffer_of(texts)
    w = Words(data, offsets, SPACED)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(w.counts, 1)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[edges])

    share = {k: per_text(c[data], offsets) for k, c in _CLASSES.items()}
    length, text = w.ends - w.starts, w.texts()
    own = np.sort(mix(w.hashes ^ mix(text.astype(np.uint64))) >> np.uint64(40) | text.astype(np.uint64) << np.uint64(24))
    new = np.append(True, own[1:] != own[:-1])[:len(own)]
    again = np.append(False, w.hashes[1:] == w.hashes[:-1])[:len(own)]
    return np.stack([
        np.log1p(w.counts), per_text(length, w.first) / count, w.counts / (share["lines"] + 1), share["upper"] / size,
        share["digits"] / size, share["marks"] / count, share["symbols"] / count, per_text(new, w.first) / count,
        per_text(again, w.first) / count, per_text(length > 12, w.first) / count, share["wide_letters"] / size,
        w.counts / (share["stops"] + 1)], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and tables; a score is the logistic of their sum."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + sum((t[b[:, j]] for j, t in enumerate(self.tables)), np.zeros(len(x)))
        for (i, j), t in zip(self.pairs, self.pair_tables):
            total += t[b[:, i] * PAIR_BINS // BINS, b[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, splits: int = 2) -> np.ndarray:
    """A tree over ordered bins with the given sums of gradients and weights: each bin's leaf value."""
    out = np.full(len(g), _leaf(g.sum(), h.sum()))
    parts = [(0, len(g))]
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gain = left_g * _leaf(left_g, left_h) + (all_g - left_g) * _leaf(all_g - left_g, all_h - left_h) \
                - all_g * _leaf(all_g, all_h)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (a, a + int(gain.argmax()) + 1, b))
        if best[1] is None:
            break
        a, cut, b = best[1]
        parts = [p for p in parts if p != (a, b)] + [(a, cut), (cut, b)]
        out[a:cut], out[cut:b] = _leaf(g[a:cut].sum(), h[a:cut].sum()), _leaf(g[cut:b].sum(), h[cut:b].sum())
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a table into four quadrants: its leaf values and its gain."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (g, h)]
    best, out = -1.0, np.zeros_like(g)
    for i in range(1, len(g)):
        for j in range(1, len(g)):
            parts = [(slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)),
                     (slice(i, None), slice(0, j)), (slice(i, None), slice(j, None))]
            (ga, gb, gc), (ha, hb, hc) = ((s[i, j], s[i, -1] - s[i, j], s[-1, j] - s[i, j]) for s in sums)
            gs = np.array([ga, gb, gc, sums[0][-1, -1] - ga - gb - gc])
            hs = np.array([ha, hb, hc, sums[1][-1, -1] - ha - hb - hc])
            if (gain := float((gs * _leaf(gs, hs)).sum())) > best:
                best = gain
                for part, value in zip(parts, _leaf(gs, hs)):
                    out[part] = value
    return out, best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting.  With no rows, or one class, the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for j in range(len(FEATURES))]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((len(FEATURES), BINS)), [],
                          np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(y) < 2 or y.min() == y.max():
        return model
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for j in range(len(FEATURES)):
            step = RATE * _tree(*sums(b[:, j], BINS))
            model.tables[j] += step
            total += step[b[:, j]]
    rough = b * PAIR_BINS // BINS
    spot = {p: rough[:, p[0]] * PAIR_BINS + rough[:, p[1]] for p in combinations(range(len(FEATURES)), 2)}

    def quadrants(p: tuple[int, int]) -> tuple[np.ndarray, float]:
        return _pair_tree(*(s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(spot[p], PAIR_BINS ** 2)))

    model.pairs = sorted(spot, key=lambda p: -quadrants(p)[1])[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for k, p in enumerate(model.pairs):
            step = RATE * quadrants(p)[0]
            model.pair_tables[k] += step
            total += step.reshape(-1)[spot[p]]
    return model


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learnt from: a third, by a checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn ``quality`` from texts of at most ``rows`` labelled documents outside the held-out third."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                flat = pa.array(features(part["text"]).reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [part["quality"], pa.FixedSizeListArray.from_arrays(flat, len(FEATURES)).cast(pa.list_(pa.float64()))],
                    names=["quality", "x"])

    got = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
           .mapInArrow(run, "quality int, x array<double>").toPandas())
    x = np.array(got["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model whatever order the rows arrive in
    return fit(x[order], got["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher for better
    text) and predicted (1 from 0.5).  Null texts count as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(features(part["text"])))],
                                                 names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5, in the pass that scores them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(features(part["text"])) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
