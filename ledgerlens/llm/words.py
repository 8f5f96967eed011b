"""Words and word hashes of whole Arrow text columns, without a Python loop
over texts.

A column is a byte buffer with offsets.  A 256-entry table says for each byte
what it becomes inside a word, or 0 if it separates words; every separator
used here is ASCII, so UTF-8 letters stay whole.  A word's hash is read off a
running polynomial over the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _table(separates) -> np.ndarray:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return np.where([separates(b) for b in lower], 0, lower).astype(np.uint8)


#: Words end at ASCII white space; A-Z are lower-cased.
SPACED = _table(lambda b: b == 32 or 9 <= b <= 13)
#: Words are runs of ASCII letters and digits and of all other letters; A-Z are lower-cased.
ALPHANUMERIC = _table(lambda b: b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most SLICE_BYTES, one row at least."""
    ends = buffer_of(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def unspaced_letters(data: np.ndarray) -> np.ndarray:
    """Where letters of scripts begin and end that put no space between words:
    Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    after = np.append(data[1:], np.uint8(0))
    three = (data >= 0xE3) & (data <= 0xE9)
    three |= (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    three |= (data == 0xE1) & np.isin(after, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    starts, long = np.flatnonzero(three), np.flatnonzero((data == 0xF0) & (after >= 0xA0) & (after <= 0xB3))
    return np.concatenate([starts, starts + 3, long, long + 4])


class Words:
    """The words of some texts: ``hashes``, byte positions ``starts`` and
    ``ends``, and ``first``, the number of words before each text.  ``cuts`` are
    byte positions that part words as well."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray, cuts: np.ndarray | None = None):
        mapped = table[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = mapped != 0
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        seams = offsets if cuts is None else np.concatenate([offsets, cuts])
        seams = np.unique(seams[(seams > 0) & (seams < len(data))])
        seams = seams[inside[seams] & inside[seams + 1]]
        opens[seams] = closes[seams] = True
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, offsets)
        power, inverse = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mapped * power[:len(data)], out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * inverse[self.starts])
        self.counts = np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The row number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, each with its text's row and its
        first word's number there.  A shorter text gives one run of all its words."""
        text = self.texts()
        n = len(text)
        place = np.arange(n) - self.first[text]
        value = np.zeros(n, np.uint64)
        for k in range(size):
            ahead = np.full(n, 0x5851F42D4C957F2D, np.uint64)
            ahead[:max(0, n - k)] = self.hashes[k:]
            ahead[place + k >= self.counts[text]] = 0x5851F42D4C957F2D
            value = value * np.uint64(0xD1342543DE82EF95) + ahead
        whole = (place + size <= self.counts[text]) | (place == 0)
        return mix(value[whole]), text[whole], place[whole]


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    return Words(*buffer_of(texts), table)
