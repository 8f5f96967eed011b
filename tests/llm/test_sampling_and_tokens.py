"""Resampling, packing and token alignment against plain versions of each.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import byte_pieces, importance_resampling, token_alignment, window_packing
from tests.llm.test_operators import ODD, prose

DOCS = "doc_id long, text string"
TEXTS = [*((i, t) for i, t, _ in ODD), (6, "a▁b"), (7, " two  spaces\n\tEnd<|endoftext|> <0x41>"), (8, "ﬁn Å\x00x"),
         (9, "x" * 3000), (9, None), *((i, prose(i, 30 + 40 * i)) for i in range(10, 40)), (40, prose(12, 510))]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoding():
    return byte_pieces.load_encoding(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_plain_counting(spark, longest):
    target = [(prose(12, 50),), (prose(90),), (None,)]
    buckets, seed = 50, 7

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = [(i, *features(t)) for i, t in TEXTS]
    held, wanted = (Counter(b for f in side for b in f) for side in ([d[2] for d in docs], [features(t)[1] for t, in target]))
    total, aim = held.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((held[b] + 1) * aim))) for b in range(buckets)]
    rows = []
    for i, words, f in docs:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    may = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r: n for n, r in enumerate(may[:40 * len(may) // 100], 1)}
    got = importance_resampling.resample(spark.createDataFrame(TEXTS, DOCS), spark.createDataFrame(target, "text string"),
                                         40, longest, buckets, seed=seed)
    assert Counter(map(tuple, got.collect())) == Counter((*r[:4], rank.get(r)) for r in rows)


def test_resampling_without_ids_or_documents(spark):
    docs = spark.createDataFrame([(None, prose(1)), (1, prose(2)), (2, "few words")], DOCS)
    got = importance_resampling.resample(docs, docs, 100).collect()
    assert [r.rank for r in sorted(got, key=lambda r: r.doc_id or 0)] == [None, 1, None]
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0


def test_least_squares_meet_their_conditions():
    r = np.random.default_rng(1)
    for _ in range(50):
        a, b = r.random((6, 15)), r.normal(size=6)
        x = window_packing.nonnegative_least_squares(a, b)
        pull = a.T @ (b - a @ x)
        assert (x >= 0).all() and pull.max() < 1e-6 and np.abs(pull[x > 0]).max(initial=0) < 1e-6


def test_combinations_fill_the_window():
    got = list(window_packing.combinations(8, 3))
    assert len(got) == len(set(got)) == 10 and all(sum(c) == 8 and list(c) == sorted(c) for c in got)


def test_packing_places_every_token_once():
    r = np.random.default_rng(2)
    cases = [np.full(500, n) for n in (1, 513, 600, 1000, 1023, 1024)] + [np.array([5, 3073]), r.integers(1, 3000, 2000)]
    for lengths in cases + [r.integers(1, r.integers(2, 3000), r.integers(1, 60)) for _ in range(200)]:
        doc, start, size, sequence, offset = window_packing.pack(lengths, 1024)
        for key, place, full in ((doc, start, lengths), (sequence, offset, None)):
            order = np.lexsort((place, key))
            first = np.append(True, np.diff(key[order]) != 0)
            before = np.append(0, (place + size)[order][:-1])
            assert (place[order] == np.where(first, 0, before)).all()
            total = np.bincount(key, size).astype(int)
            assert (total == full).all() if full is not None else all(t == 1024 or t and t & t - 1 == 0 for t in total)
    once = np.bincount(window_packing.pack(cases[-1], 1024)[0]) == 1
    assert once[cases[-1] <= 1024].mean() > 0.9  # most documents that fit stay whole


def test_packed_tokens_are_the_tokenizers(spark, encoding, tokenizer, monkeypatch):
    docs = spark.createDataFrame([(n, t) for n, (_, t) in enumerate(TEXTS)], DOCS)
    rows = window_packing.pack_documents(docs, encoding, window=64, end_id=0).collect()
    for n, (_, text) in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in mine), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and mine[0].doc_tokens == len(ids)
    assert window_packing.pack_documents(docs.limit(0), encoding).count() == 0


def test_overlaps_are_those_of_all_pairs():
    r = np.random.default_rng(3)
    for _ in range(200):
        n = int(r.integers(1, 50))
        a, b = (np.append(np.flatnonzero(r.random(n - 1) < share) + 1, n) for share in r.random(2))
        want = [(i, j) for i in range(len(a)) for j in range(len(b))
                if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        for work in (1, 2, 7, 1000):
            left, right, together = token_alignment.overlaps(a, b, work)
            assert list(zip(left.tolist(), right.tolist())) == want and together.sum() == len(set(a) & set(b))


@pytest.mark.parametrize("block", [1, 1 << 22])
def test_token_alignment_matches_a_plain_walk(spark, encoding, tokenizer, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    spelt = [s.to_pylist() for s in (byte_pieces.spellings(encoding), token_alignment.piece_spellings(pieces))]
    plain, met = [], Counter()
    for i, text in TEXTS:
        ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
        tokens = [[s[k] for k in side] for s, side in zip(spelt, ids)]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            plain.append((i, 0, 0, [], []))
            continue
        (a, b), x, y, links, groups = ids, 0, 0, [], [([], [])]
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in tokens]
        while x < len(a):
            links.append((a[x], b[y]))
            e, f = ends[0][x], ends[1][y]
            if e <= f:
                groups[-1][0].append(str(a[x]))
                x += 1
            if f <= e:
                groups[-1][1].append(str(b[y]))
                y += 1
            if e == f:
                groups.append(([], []))
        met.update(links)
        plain.append((i, len(a), len(b), links, [f"{','.join(g)}|{','.join(h)}" for g, h in groups[:-1]]))
    top = Counter()
    for (_, b), n in met.items():
        top[b] = max(top[b], n)
    want = Counter((i, a, b, len(g), len(links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "",
                    sum(met[k] == top[k[1]] for k in links), sum(met[k] for k in links)) for i, a, b, links, g in plain)
    docs = spark.createDataFrame(TEXTS, DOCS)
    assert Counter(map(tuple, token_alignment.align_tokens(docs, encoding, pieces).collect())) == want
    assert token_alignment.align_tokens(docs.limit(0), encoding, pieces).count() == 0
