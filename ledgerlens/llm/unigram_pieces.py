"""SentencePiece encoding and decoding: the unigram model's best segmentation.

The pieces of a SentencePiece model stand in a double-array trie.  All places
of a slice of text walk it together, and a Viterbi pass over word positions
keeps the best-scoring piece that ends at each byte.  A character that no
piece covers becomes its UTF-8 bytes.  White space is the marker of the
vocabulary, and every text gets one in front, so decoding gives back every
text byte by byte.

A text is cut where no piece of the vocabulary could cross, mostly between
words; a stretch seen before in the same task keeps its segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import buffer_of, mix, powers, slices

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
#: Stretches whose segmentation a task remembers before it starts afresh.
REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (marker as space), their scores, and the trie over them."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    base: np.ndarray
    owner: np.ndarray
    piece_at: np.ndarray
    crossed: np.ndarray

    @property
    def unknown_score(self) -> float:
        return float(self.scores[self.scores > -np.inf].min()) - UNKNOWN_PENALTY


def _trie(keys: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double array: the child of state s by byte c is base[s] + c if owner[] there is s."""
    nodes: list[dict[int, int]] = [{}]
    ids = [-1]
    for key, number in keys:
        at = 0
        for byte in key:
            if byte not in nodes[at]:
                nodes[at][byte] = len(nodes)
                nodes.append({})
                ids.append(-1)
            at = nodes[at][byte]
        ids[at] = number
    size = 4 * len(nodes) + 4096
    base, owner, piece = (np.full(size, v, np.int32) for v in (0, -1, -1))
    owner[0] = 0
    taken = bytearray(size)
    taken[:257] = b"\1" * 257  # so that any child can take the first free place
    place, free = {0: 0}, 257
    for node in range(len(nodes)):
        state = place[node]
        piece[state] = ids[node]
        if not nodes[node]:
            continue
        children = sorted(nodes[node])
        while taken[free]:
            free += 1
        b = free - children[0]
        while any(taken[b + c] for c in children):
            b += 1
        base[state] = b
        for c in children:
            taken[b + c] = 1
            owner[b + c] = state
            place[nodes[node][c]] = b + c
    used = int(np.flatnonzero(owner >= 0).max()) + 257
    return base[:used], owner[:used], piece[:used]


def build_vocabulary(pieces: list[str], scores: list[float], byte_ids: list[int], end_id: int,
                     special: set[int] = frozenset()) -> Vocabulary:
    """``special`` ids (controls, unknown, bytes) never match text."""
    as_bytes = [p.replace(MARKER, " ").encode() for p in pieces]
    keys = [(p, i) for i, p in enumerate(as_bytes) if i not in special and p]
    crossed = np.zeros((256, 256), bool)
    crossed[:, 0x80:0xC0] = True  # never inside a character
    for p, _ in keys:
        crossed[np.frombuffer(p[:-1], np.uint8), np.frombuffer(p[1:], np.uint8)] = True
    known = np.array([-np.inf if i in special else s for i, s in enumerate(scores)])
    decoded = [b"" if i in special else p for i, p in enumerate(as_bytes)]
    for byte, i in enumerate(byte_ids):
        decoded[i] = bytes([byte])
    return Vocabulary(decoded, known, np.array(byte_ids, np.int32), end_id, *_trie(keys), crossed)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    A unigram model's scores are log probabilities and stay as they are.  A
    merge model's scores are minus its merge order; such a piece gets the log
    probability that Zipf's law gives its place, as frequent pieces come first.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{model_file} has no byte pieces")
    special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    scores = [model.get_score(i) for i in ids]
    if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
        total = float(np.log(len(scores)) + 0.5772)
        scores = [-float(np.log(min(1.0 - s, len(scores)) + 1.0) + np.log(total)) for s in scores]
    return build_vocabulary([model.id_to_piece(i) for i in ids], scores, byte_ids, model.eos_id(), special)


def _segment(v: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of the stretches that begin at ``starts`` and fill ``data``:
    all ids in order, and the number of ids of each stretch."""
    n = len(data)
    ends = np.append(starts[1:], n)
    stretch = np.repeat(np.arange(len(starts)), ends - starts)
    place = np.arange(n) - starts[stretch]
    lead = (data & 0xC0) != 0x80
    width = np.select([data >= 0xF0, data >= 0xE0, data >= 0xC0], [4, 3, 2], 1)

    # every piece at every character: (from, length, id)
    found, at, state, depth = [], np.flatnonzero(lead), np.zeros(int(lead.sum()), np.int32), 0
    single = np.zeros(n, bool)
    while len(at):
        nxt = v.base[state] + data[at + depth]
        live = (v.owner[np.minimum(nxt, len(v.owner) - 1)] == state) & (nxt < len(v.owner)) & (v.base[state] > 0)
        at, state, depth = at[live], nxt[live], depth + 1
        ids = v.piece_at[state]
        hit = ids >= 0
        found.append((at[hit], np.full(int(hit.sum()), depth, np.int32), ids[hit]))
        single[at[hit][width[at[hit]] == depth]] = True
        more = at + depth < ends[stretch[at]]
        at, state = at[more], state[more]
    odd = np.flatnonzero(lead & ~single)
    found.append((odd, width[odd].astype(np.int32), np.full(len(odd), -1, np.int32)))
    begin, length, ids = (np.concatenate(x) for x in zip(*found))
    gain = np.where(ids >= 0, v.scores[ids], v.unknown_score)

    # pieces by place in the stretch, then length: no two of a group end at the same byte
    key = place[begin] * (int(length.max()) + 1) + length
    if key.max() < 1 << 16:
        key = key.astype(np.uint16)  # sorts by digits
    order = np.argsort(key, kind="stable")
    begin, length, ids, gain, key = begin[order], length[order], ids[order], gain[order], key[order]
    cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    best = np.full(n + 1, -np.inf)
    back, by = np.zeros(n + 1, np.int64), np.full(n + 1, -1, np.int32)
    first = place == 0
    for a, b in zip(cuts[:-1], cuts[1:]):
        s = begin[a:b]
        score = np.where(first[s], 0.0, best[s]) + gain[a:b]
        e = s + length[a:b]
        better = score > best[e]
        e = e[better]
        best[e], back[e], by[e] = score[better], s[better], ids[a:b][better]

    chosen, piece = np.zeros(n, bool), np.full(n, -1, np.int32)
    now, low = ends.copy(), starts
    while len(now):
        s = back[now]
        chosen[s], piece[s] = True, by[now]
        more = s > low
        now, low = s[more], low[more]
    unknown = np.flatnonzero(chosen & (piece < 0))
    piece[unknown] = v.byte_ids[data[unknown]]
    for k in range(1, 4):
        rest = unknown[width[unknown] > k] + k
        chosen[rest], piece[rest] = True, v.byte_ids[data[rest]]
    return piece[chosen], np.bincount(stretch[chosen], minlength=len(starts))


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes first[i] .. first[i] + counts[i] - 1 for every i, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)


class Encoder:
    """Encodes text columns; remembers the stretches it has segmented."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.seen = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.text = np.zeros(0, np.uint8)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        filled = np.flatnonzero(np.diff(offsets))
        marked = np.insert(data, offsets[filled], 32)
        heads = offsets[filled] + np.arange(len(filled))
        cut = np.ones(len(marked), bool)
        cut[1:] = ~self.v.crossed[marked[:-1], marked[1:]]
        cut[heads] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(marked))
        power, inverse = powers(len(marked) + 1)
        total = np.zeros(len(marked) + 1, np.uint64)
        np.cumsum((marked.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
        keys = mix((total[ends] - total[starts]) * inverse[starts])
        unique, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED or len(self.text) > 64 * REMEMBERED:
            self._forget()
        at = np.searchsorted(self.seen, unique)
        new = np.ones(len(unique), bool)
        inside = at < len(self.seen)
        new[inside] = self.seen[at[inside]] != unique[inside]
        if new.any():
            s = sample[new]
            size = ends[s] - starts[s]
            text = marked[_ranges(starts[s], size)]
            ids, counts = _segment(self.v, text, np.cumsum(size) - size)
            self.at = np.insert(self.at, at[new], len(self.text) + np.cumsum(size) - size)
            self.size = np.insert(self.size, at[new], size)
            self.text = np.concatenate([self.text, text])
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(counts) - counts)
            self.count = np.insert(self.count, at[new], counts)
            self.seen = np.insert(self.seen, at[new], unique[new])
            self.ids = np.concatenate([self.ids, ids])
        spot = np.searchsorted(self.seen, unique)[which]
        first, counts, known = self.first[spot], self.count[spot], self.ids
        other = self._others(marked, starts, ends - starts, spot)
        if len(other):  # another stretch has the same hash: these are segmented by themselves
            size = (ends - starts)[other]
            ids, n = _segment(self.v, marked[_ranges(starts[other], size)], np.cumsum(size) - size)
            first[other], counts[other] = len(known) + np.cumsum(n) - n, n
            known = np.concatenate([known, ids])
        ids = known[_ranges(first, counts)]
        reach = np.append(0, np.cumsum(counts))[np.searchsorted(starts, np.append(heads, len(marked)))]
        per_text = np.zeros(len(offsets) - 1, np.int64)
        per_text[filled] = np.diff(reach)
        return ids, per_text


    def _others(self, marked: np.ndarray, starts: np.ndarray, size: np.ndarray, spot: np.ndarray) -> np.ndarray:
        """The stretches whose bytes aren't those remembered at ``spot``."""
        other = self.size[spot] != size
        same = np.flatnonzero(~other)
        text = marked if len(same) == len(spot) else marked[_ranges(starts[same], size[same])]
        differs = np.flatnonzero(self.text[_ranges(self.at[spot[same]], size[same])] != text)
        other[same[np.searchsorted(np.cumsum(size[same]), differs, "right")]] = True
        return np.flatnonzero(other)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        size = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.size, self.first = size, np.cumsum(size) - size
        self.data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of ``counts`` ids each.  Ids that don't form UTF-8 raise an error."""
        out = self.data[_ranges(self.first[ids], self.size[ids])]
        reach = np.append(0, np.cumsum(self.size[ids]))[np.append(0, np.cumsum(counts))]
        marked = reach[:-1][np.diff(reach) > 0]
        keep = np.ones(len(out), bool)
        keep[marked] = False  # the marker in front of every text
        offsets = np.append(0, np.cumsum(keep))[reach]
        text = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(out[keep]))
        text.validate(full=True)
        return text.cast(pa.string())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append ``ids``, the best segmentation of each whole ``text``, as array<int>.

    A null text gives null and an empty text an empty array.  Other columns
    stay; one already called ``ids`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(ids) if ids != text else docs
    schema = docs.select("*", F.lit(None).cast("array<int>").alias(ids)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            for rows in slices(batch, text):
                flat, counts = encoder.encode(rows.column(text))
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32(),
                                   mask=np.append(rows.column(text).is_null().to_numpy(False), False))
                column = pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Append ``text``, decoded from each row's ``ids``; null ids give null.  A
    column already called ``text`` is replaced."""
    held = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    tokens = tokens.drop(text)
    schema = tokens.select("*", F.lit(None).cast("string").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(held.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                lists = rows.column(ids)
                counts = lists.value_lengths().fill_null(0).to_numpy(False)
                out = decoder.decode(lists.flatten().to_numpy(False), counts)
                nulls = lists.is_null()
                if nulls.true_count:
                    out = pa.compute.if_else(nulls, pa.scalar(None, pa.string()), out)
                yield pa.RecordBatch.from_arrays([*rows.columns, out], names=[*rows.schema.names, text])

    return tokens.mapInArrow(run, schema)
