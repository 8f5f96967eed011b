"""Benchmark decontamination by pigeonhole edit matching.

An item of n words may be copied with up to n / 10 word edits.  Cut into one
piece more than that, at least one piece of any such copy is unchanged.  A
table of the pieces' first words finds all exact hits in one pass over the
documents, and bit-parallel edit distance decides each place.  An item of fewer
words than such a key is one piece, looked up by all its words.

Items come in blocks of bounded size, each with its own pass, so the table
that tasks hold doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.distance import best_place
from ledgerlens.llm.words import ALPHANUMERIC, Words, buffer_of, slices, unspaced_letters

#: Words that a piece has at least, and by which it is looked up.
KEY_WORDS = 5
WORDS_PER_EDIT = 10
#: Characters of items whose pieces one pass looks for.
BLOCK_CHARS = 8_000_000

SCHEMA = "doc_id long, item_id long, edits int, first_word long, n_words int"


def _words(texts: pa.Array) -> Words:
    data, offsets = buffer_of(texts)
    return Words(data, offsets, ALPHANUMERIC, unspaced_letters(data))


class Pieces:
    """The pieces of some items, by the hash of their first words."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = _words(pa.array(texts, pa.string()))
        self.ids, self.items, keys = ids, [], []
        grams = {}
        for size in sorted({min(n, KEY_WORDS) for n in words.counts.tolist()} - {0}):
            value, text, _ = words.shingles(size)
            grams[size] = value, np.searchsorted(text, np.arange(len(ids) + 1))
        for i in range(len(ids)):
            item = words.hashes[words.first[i]:words.first[i + 1]].tolist()
            self.items.append(item)
            if item:
                value, at = grams[min(len(item), KEY_WORDS)]
                pieces = len(item) // WORDS_PER_EDIT + 1
                for start in {len(item) * k // pieces for k in range(pieces)}:
                    keys.append((int(value[at[i] + start]), i, start))
        keys.sort()
        self.sizes = list(grams)
        self.keys = np.array([k for k, _, _ in keys], np.uint64)
        self.of = np.array([(i, start) for _, i, start in keys], np.int64).reshape(-1, 2)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def places(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, edits, first word, words) of the best copy of each item in each text."""
        words = _words(texts)
        found = []
        for size in self.sizes:
            grams, text, place = words.shingles(size)
            # a text with fewer words is one shorter run, which no item of this size equals
            hit = np.flatnonzero(self.maybe[(grams & np.uint64(0xFFFFF)).astype(np.int64)] & (words.counts[text] >= size))
            found.append((grams[hit], text[hit], place[hit]))
        if not found:
            return
        grams, text, place = map(np.concatenate, zip(*found))
        hit = np.arange(len(grams))
        low = np.searchsorted(self.keys, grams)
        count = np.searchsorted(self.keys, grams, "right") - low
        spots: dict[tuple[int, int], set[int]] = {}
        for h, a, n in zip(hit[count > 0].tolist(), low[count > 0].tolist(), count[count > 0].tolist()):
            for item, start in self.of[a:a + n].tolist():
                spots.setdefault((int(text[h]), item), set()).add(int(place[h]) - start)
        for (row, item), starts in sorted(spots.items()):
            pattern, allowed = self.items[item], len(self.items[item]) // WORDS_PER_EDIT
            own = words.hashes[words.first[row]:words.first[row + 1]]
            best, seen = None, -len(own) - len(pattern)
            for start in sorted(starts):
                if start <= seen + allowed and best and best[0] == 0:
                    continue
                seen, low = start, max(0, start - allowed)
                edits, end = best_place(pattern, own[low:max(0, start + len(pattern) + allowed)].tolist())
                if edits <= allowed and (best is None or edits < best[0]):
                    best = edits, max(0, low + end - len(pattern))
            if best:
                yield row, self.ids[item], best[0], best[1], len(pattern)


def _blocks(items: Iterable) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for row in items:
        if ids and size + len(row["text"]) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield ids, texts


def _passes(items: DataFrame) -> Iterator:
    """The items' pieces, held by all tasks, one block of items at a time."""
    rows = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    for ids, texts in _blocks(rows.toLocalIterator()):
        yield items.sparkSession.sparkContext.broadcast(Pieces(ids, texts))


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item it holds: doc_id, item_id, edits,
    first_word (from 0, of the copy with the fewest edits) and n_words.

    ``items`` has item_id and text.  Words are runs of letters and digits with
    A-Z lower-cased, so case and punctuation don't hide a copy; in scripts that
    put no space between words, every letter is one.  An item of fewer than ten
    words is found where all its words stand unchanged.  Items without words, null items
    and null documents match nothing; no items give an empty result, and an item
    given twice is reported twice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for held in _passes(items):
        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    hits = list(held.value.places(part["text"]))
                    if hits:
                        row, item, edits, first, words = (np.array(x) for x in zip(*hits))
                        yield pa.RecordBatch.from_arrays(
                            [part["doc_id"].take(pa.array(row)), pa.array(item, pa.int64()),
                             pa.array(edits, pa.int32()), pa.array(first, pa.int64()), pa.array(words, pa.int32())],
                            names=["doc_id", "item_id", "edits", "first_word", "n_words"])

        found.append(docs.mapInArrow(run, SCHEMA))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], SCHEMA)


def without_benchmark_items(docs: DataFrame, items: DataFrame, min_words: int = KEY_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no item of at least ``min_words`` words, in the
    pass that looks for them.  A shorter item may stand anywhere by chance."""
    for held in _passes(items):
        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, _, _, _, words in held.value.places(part["text"]) if words >= min_words]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
