"""Fuzzy repeated passages by collinear chaining of shared word runs.

Seeds are runs of six words, thinned so that any sixteen neighbours keep one:
two copies of a passage keep the same seeds.  Every place of a seed links a
document to the seed's first place in the first document that has it, so a
passage in a million documents gives a million links and not their square, and
so does one that a document repeats.  Links of a pair that follow each other in
both documents are chained; a chain pays for the words it skips, and a Fenwick
tree finds each link's best predecessor.  The words of both sides of a chain
are then aligned, and passages that are long and alike enough are reported.  A
chain that joins passages across other text isn't alike as a whole; it is split
where most words differ until its parts are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.distance import edit_distance
from ledgerlens.llm.sorted_groups import starts_of, whole_groups
from ledgerlens.llm.words import SPACED, buffer_of, slices, Words
from ledgerlens.session import staged

SEED_WORDS, WINDOW = 6, 16
#: Cost of each word that a chain skips, in words.
GAP_COST = 0.1
#: Words beside a seed that are searched for more equal ones.
REACH = 48

#: Columns with the words at which a chain's seeds begin, in the document and in its source.
SEEDS = ["seeds", "source_seeds"]

#: A chain this long, with this share of its words matched, stands for the smaller ones within it.
DENSE_WORDS, DENSE = 45, 0.8

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _seeds(docs: DataFrame) -> DataFrame:
    """Thinned seeds: key, doc_id, word (number in the text), low and high (the
    characters where the words within its reach begin and end)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = buffer_of(part["text"])
                words = Words(data, offsets, SPACED)
                key, text, place = words.shingles(SEED_WORDS)
                n = len(key)
                low, best = key.copy(), np.arange(n)
                step = 1
                while step < WINDOW:
                    later = low[step:] < low[:-step]
                    best[:-step] = np.where(later, best[step:], best[:-step])
                    low[:-step] = np.minimum(low[:-step], low[step:])
                    step *= 2
                full = np.zeros(n, bool)
                full[:max(0, n - WINDOW + 1)] = text[WINDOW - 1:] == text[:max(0, n - WINDOW + 1)]
                pick = np.unique(best[full])
                # a few words said over and over are all least in their window; one of each sixteen is enough
                order = pick[np.lexsort((pick, key[pick], text[pick]))]
                pick = np.sort(order[starts_of(key[order], text[order], place[order] // WINDOW)[:-1]])
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                first, count = words.first[text[pick]], words.counts[text[pick]]
                low = words.starts[first + np.maximum(place[pick] - REACH, 0)]
                high = words.ends[first + np.minimum(place[pick] + SEED_WORDS + REACH, count) - 1]
                low, high = (chars[x] - chars[offsets[text[pick]]] for x in (low, high))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[pick].view(np.int64)), part["doc_id"].take(pa.array(text[pick])),
                     *(pa.array(x, pa.int32()) for x in (place[pick], low, high))],
                    names=["key", "doc_id", "word", "low", "high"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        run, "key long, doc_id long, word int, low int, high int")


def chains(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Chains of matches that start at ``a`` and ``b`` and are ``size`` long, each
    match in one chain at most, the best chains first.

    ``a`` must rise.  A chain's worth is its matches' lengths less GAP_COST for
    each word skipped on either side.
    """
    ends = np.sort(b + size)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    worth, before = size.astype(float), [-1] * len(a)
    done = np.argsort(a + size, kind="stable").tolist()
    put = 0
    for i in range(len(a)):
        while put < len(done) and a[done[put]] + size[done[put]] <= a[i]:
            j = done[put]
            value = (worth[j] + GAP_COST * (a[j] + b[j] + 2 * size[j]), j)
            spot = int(np.searchsorted(ends, b[j] + size[j])) + 1
            while spot < len(tree):
                tree[spot] = max(tree[spot], value)
                spot += spot & -spot
            put += 1
        best, spot = (-np.inf, -1), int(np.searchsorted(ends, b[i], "right"))
        while spot:
            best = max(best, tree[spot])
            spot -= spot & -spot
        gain = best[0] - GAP_COST * (a[i] + b[i])
        if gain > 0:
            worth[i] += gain
            before[i] = best[1]
    out, used = [], [False] * len(a)
    for i in np.argsort(-worth, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def uncovered(doc: np.ndarray, start: np.ndarray, end: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """Places of the chains that don't lie within another, ``dense``, chain of
    their document; of equal ones the first stays.  ``doc`` numbers documents from 0."""
    order = np.lexsort((~dense, -end, start, doc))
    reach = doc[order] << 32 | np.where(dense, end, 0)[order]
    before = np.append(-1, np.maximum.accumulate(reach)[:-1])
    return np.sort(order[before < (doc[order] << 32 | end[order])])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair, from links sorted by doc_id, source and word.

    An edited copy shares some seeds with other copies alone.  Such a chain is
    left out where a longer one already covers its place, if nearly all words
    of that one are matched, so that its alignment can't fail.
    """
    names = ["doc_id", "source", "start", "end", "source_start", "source_end", "first_word", "source_word", *SEEDS]
    for table in whole_groups(batches, "doc_id"):
        doc, source, word, low, high, there, there_low, there_high = (table.column(c).to_numpy() for c in (
            "doc_id", "source", "word", "low", "high", "source_word", "source_low", "source_high"))
        # seeds that follow at equal distance in both texts are one match
        near = np.append(0, np.cumsum((np.diff(word) > WINDOW + SEED_WORDS)))
        runs = starts_of(doc, source, word - there, near)
        a, last = runs[:-1], runs[1:] - 1
        size = word[last] - word[a] + SEED_WORDS
        pairs = starts_of(doc[a], source[a])
        rows, seeds = [], []
        for p, q in zip(pairs[:-1], pairs[1:]):
            for chain in ([[0]] if q - p == 1 else chains(word[a[p:q]], there[a[p:q]], size[p:q])):
                i, j = a[p + chain[0]], last[p + chain[-1]]
                rows.append((doc[i], source[i], low[i], high[j], there_low[i], there_high[j], word[i], there[i],
                             word[j] + SEED_WORDS, there[j] + SEED_WORDS, size[[p + c for c in chain]].sum()))
                seeds.append(np.concatenate([np.arange(a[p + c], last[p + c] + 1) for c in chain]))
        if rows:
            *out, end, source_end, matched = (np.array(c, np.int64) for c in zip(*rows))
            span = np.maximum(end - out[6], source_end - out[7])
            keep = uncovered(np.unique(out[0], return_inverse=True)[1], out[6], end,
                             (matched >= DENSE * span) & (span >= DENSE_WORDS))
            seeds = [seeds[k] for k in keep]
            ends = pa.array(np.cumsum([0, *map(len, seeds)]), pa.int32())
            seeds = np.concatenate(seeds)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[keep]) for c in out),
                 *(pa.ListArray.from_arrays(ends, pa.array(c[seeds], pa.int32())) for c in (word, there))], names=names)


def _shared(a: Iterable[str], b: Iterable[str]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _lower(text: str) -> list[str]:
    return _WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))


def _onward(words: Sequence[str], at: int) -> Iterator[str]:
    return map(words.__getitem__, range(at, len(words)))


def _back(words: Sequence[str], at: int) -> Iterator[str]:
    return map(words.__getitem__, range(at - 1, -1, -1))


def alike_parts(own: list[str], other: list[str], seeds: list[tuple[int, int]], min_words: int,
                min_share: float) -> Iterator[tuple[int, int, int, int]]:
    """Passages along ``seeds``, rising places of equal words in both texts: where
    each begins in ``own`` and in ``other``, its words and its edits.

    A part with too many edits is split between the two seeds with the most
    edits between them.
    """
    gaps: list[int] = []
    parts = [(0, len(seeds) - 1)]
    while parts:
        low, high = parts.pop()
        (a, b), (c, d) = seeds[low], seeds[high]
        before = _shared(_back(own, a), _back(other, b))
        words = before + c - a + _shared(_onward(own, c), _onward(other, d))
        if words < min_words:
            continue
        x, y, most = own[a:c], other[b:d], (1 - min_share) * words
        # words that only one side has are edits in any alignment
        edits = 0 if x == y else max(len(x), len(y)) - (Counter(x) & Counter(y)).total()
        if 0 < edits <= most or x != y and not edits:
            edits = edit_distance(x, y)
        if edits <= most:
            yield a - before, b - before, words, edits
        elif low < high:
            gaps = gaps or [edit_distance(own[i:k], other[j:m]) for (i, j), (k, m) in zip(seeds, seeds[1:])]
            cut = max(range(low, high), key=gaps.__getitem__)
            parts += [(cut + 1, high), (low, cut)]


def repeated_passages(docs: DataFrame, min_words: int = 45, min_share: float = 0.8) -> DataFrame:
    """Passages that a document shares with an earlier one: doc_id, source_id,
    first_word, source_word (where they begin, from 0), n_words and edits.

    A passage has at least ``min_words`` words, of which at most
    1 - ``min_share`` are inserted, deleted or replaced.  The document with the
    smallest doc_id that has a seed is its source; a passage that stands several
    times in a later document is reported each time.  Words end at white space
    and A-Z are lower-cased.  Null, empty and short texts have no passages;
    doc_id must not repeat.
    """
    seeds = staged(_seeds(docs), "seeds")
    first = staged(seeds.groupBy("key").agg(F.min(F.struct("doc_id", "word", "low", "high")).alias("s"),
                                            F.max("doc_id").alias("last")).where("s.doc_id < last")
                   .select("key", F.col("s.doc_id").alias("source"), F.col("s.word").alias("source_word"),
                           F.col("s.low").alias("source_low"), F.col("s.high").alias("source_high")), "first-seeds")
    linked = (seeds.join(first, "key").where("doc_id > source").drop("key")
              .repartition("doc_id").sortWithinPartitions("doc_id", "source", "word"))
    found = staged(linked.mapInArrow(
        _chain, "doc_id long, source long, start long, end long, source_start long, source_end long, "
                "first_word long, source_word long, seeds array<int>, source_seeds array<int>"), "chains")

    def cut(start: str, end: str, side: str):
        """The words within reach of a chain."""
        return F.substring("text", F.col(start).cast("int") + 1, (F.col(end) - F.col(start)).cast("int")).alias(side)

    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), "text")
    both = (found.join(texts, F.col("doc_id") == F.col("_doc"))
            .select("doc_id", "source", "source_start", "source_end", "first_word", "source_word", *SEEDS,
                    cut("start", "end", "own"))
            .join(texts, F.col("source") == F.col("_doc"))
            .select("doc_id", "source", "first_word", "source_word", *SEEDS, "own",
                    cut("source_start", "source_end", "other")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                own, other = _lower(r["own"]), _lower(r["other"])
                # words are numbered from the start of the text, these lists begin REACH words before the first seed
                a, b = max(0, r["first_word"] - REACH), max(0, r["source_word"] - REACH)
                seeds = [(i - a, j - b) for i, j in zip(r["seeds"], r["source_seeds"])]
                rows += [(r["doc_id"], r["source"], a + i, b + j, words, edits)
                         for i, j, words, edits in alike_parts(own, other, seeds, min_words, min_share)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=[
                    "doc_id", "source_id", "first_word", "source_word", "n_words", "edits"])

    return both.mapInArrow(align, "doc_id long, source_id long, first_word long, source_word long, n_words long, "
                                  "edits long")
