"""Training-data operators against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (additive_quality, chained_passages, distance, edit_matching, license_scan, line_alignment,
                            separator_scan, sketch_dedup, token_files, training_order, unigram_pieces, vector_topk)

DOCS = "doc_id long, text string, lang string"
ODD = [(1, None, None), (2, "", "en"), (3, "  \n\t ", "en"), (4, "one", None), (5, "É ß 👍 ▁ <s>", "de")]


def prose(seed: int, words: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def pieces():
    return unigram_pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def slow_distance(a, b, anywhere=False):
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row) if anywhere else row[-1]


def test_edit_distance_matches_the_full_table():
    r = random.Random(1)
    for _ in range(500):
        a, b = ([r.randrange(3) for _ in range(r.randrange(low, 12))] for low in (1, 0))
        assert distance.edit_distance(a, b) == slow_distance(a, b)
        assert distance.best_place(a, b)[0] == slow_distance(a, b, True)


def test_line_dedup_keeps_first_copies_and_short_lines(spark):
    passage = f"{prose(1, 20)}\n{prose(2, 20)}"
    docs = spark.createDataFrame([*ODD, (10, passage, "en"), (11, f"own words\n{passage}\nthe end", "en"),
                                  (12, passage, "en"), (13, "the end", "en")], DOCS)
    got = {r.doc_id: r for r in line_alignment.without_repeated_lines(docs).collect()}
    assert {i: got[i].text for i, _, _ in ODD} == {i: t for i, t, _ in ODD}
    assert got[10].text == passage and got[12].text == "" and got[13].text == "the end"
    assert got[11].text == "own words\nthe end" and got[11].sources == [10] and got[11].deleted_lines == 2
    assert line_alignment.longest_increasing([5, 1, 2, 9, 3]) in ([1, 2, 4], [1, 2, 3])


def test_line_dedup_joins_lines_across_blank_ones(spark):
    verse = "\n\n".join(prose(i, 3) for i in range(40, 46))
    docs = spark.createDataFrame([(10, verse, ""), (11, verse, ""), (12, f"own\n\n{verse}", "")], DOCS)
    got = {r.doc_id: r for r in line_alignment.without_repeated_lines(docs).collect()}
    assert got[10].text == verse and got[11].text == "" and got[12].text.strip() == "own"


def test_line_dedup_finds_the_document_that_was_copied(spark):
    one, two, three = (prose(i, 12) for i in range(50, 53))
    twice, turned = f"{one}\n{two}\n{one}", f"{three}\n{two}"
    docs = spark.createDataFrame([(10, f"{one}\n{prose(53)}", ""), (11, twice, ""), (12, twice, ""),
                                  (13, f"{two}\n{three}", ""), (14, turned, ""), (15, f"{turned}\nown", "")], DOCS)
    got = {r.doc_id: r.text for r in line_alignment.without_repeated_lines(docs).collect()}
    assert got[12] == "" and got[15] == "own"


def test_alignment_follows_both_texts():
    r = random.Random(3)
    for _ in range(300):
        a, b = ([r.randrange(6) for _ in range(r.randrange(12))] for _ in range(2))
        got = sorted(line_alignment.aligned(a, b))
        assert all(a[x] == b[y] for x, y in got) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(got, got[1:]))
        assert line_alignment.aligned(a, a) == [(i, i) for i in range(len(a))]


def test_fuzzy_passages(spark):
    words = prose(3, 80).split()
    edited = words[:30] + ["changed"] + words[31:]
    docs = spark.createDataFrame([*ODD, (10, prose(4) + " " + " ".join(words), ""), (11, " ".join(edited) + " " + prose(5), ""),
                                  (12, prose(6), "")], DOCS)
    (row,) = chained_passages.repeated_passages(docs).collect()
    assert (row.doc_id, row.source_id, row.first_word, row.source_word, row.n_words, row.edits) == (11, 10, 0, 120, 80, 1)
    assert chained_passages.repeated_passages(docs.limit(0)).count() == 0


def test_fuzzy_passages_apart_in_both_texts(spark):
    one, two = prose(30, 60), prose(31, 60)
    docs = spark.createDataFrame([(10, f"{one} {prose(32, 100)} {two}", ""), (11, f"{one} {prose(33, 100)} {two}", "")], DOCS)
    rows = chained_passages.repeated_passages(docs).orderBy("first_word").collect()
    assert [(r.first_word, r.source_word, r.n_words, r.edits) for r in rows] == [(0, 0, 60, 0), (160, 160, 60, 0)]


def test_fuzzy_passages_repeated_in_a_document(spark):
    passage = prose(34, 80)
    docs = spark.createDataFrame([(10, f"{prose(35)} {passage}", ""),
                                  (11, f"{passage} {prose(36)} {passage} {prose(37, 30)} {passage}", "")], DOCS)
    rows = chained_passages.repeated_passages(docs).orderBy("first_word").collect()
    assert [(r.first_word, r.source_word, r.n_words, r.edits) for r in rows] == [
        (0, 120, 80, 0), (200, 120, 80, 0), (310, 120, 80, 0)]


def test_chains_follow_both_texts():
    a, b, size = np.array([0, 10, 20, 30]), np.array([0, 50, 22, 32]), np.array([6, 6, 6, 6])
    assert chained_passages.chains(a, b, size)[0] == [0, 2, 3]


def test_pieces_round_trip_and_best_score(spark, pieces):
    texts = [t for _, t, _ in ODD] + [prose(7), "  two  spaces\n\n", "x" * 5000]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    coded = unigram_pieces.encode_texts(docs, pieces)
    got = {r.doc_id: r for r in unigram_pieces.decode_ids(coded, pieces).collect()}
    assert [got[i].text for i in range(len(texts))] == texts
    assert got[0].token_ids is None and got[1].token_ids == []


def test_segmentation_has_the_best_score():
    names = ["<unk>", "</s>", *[f"<{b}>" for b in range(256)], "▁", "a", "b", "ab", "▁a", "ba", "bab"]
    scores = [0.0] * 258 + [-3.0, -2.0, -2.5, -2.2, -2.1, -3.5, -3.0]
    v = unigram_pieces.build_vocabulary(names, scores, list(range(2, 258)), 1, set(range(258)))
    known = {n.replace("▁", " "): s for n, s in zip(names[258:], scores[258:])}

    def best(text: str) -> float:
        top = [0.0] + [-1e9] * len(text)
        for e in range(1, len(text) + 1):
            top[e] = max(top[s] + known.get(text[s:e], -1e9) for s in range(e))
        return top[-1]

    for text in ("a", "abab", "babba", "ab ba  bab"):
        ids, _ = unigram_pieces.Encoder(v).encode(pa.array([text]))
        assert sum(scores[i] for i in ids) == pytest.approx(best(f" {text}"))


def test_token_counts_across_blocks(spark, pieces, tmp_path):
    docs = spark.createDataFrame([*ODD, (10, prose(8), "")], DOCS).repartition(2)
    token_files.write_token_files(docs, pieces, f"file:{tmp_path}/t").count()
    want = sorted(len(r.token_ids or []) for r in unigram_pieces.encode_texts(docs, pieces).collect())
    for block in (3, 1 << 20):
        got = separator_scan.count_tokens(spark, f"file:{tmp_path}/t", pieces.end_id, block).collect()
        assert sorted(r.n_tokens for r in got) == want


def test_training_order(spark, pieces, tmp_path):
    for size in (1, 2, 3, 1000):
        assert sorted(training_order.permute(np.arange(size), size, 7)) == list(range(size))
    docs = spark.createDataFrame([*ODD, *((i, prose(i, 900), "") for i in range(10, 16))], DOCS)
    rows = training_order.write_training_shards(docs, pieces, f"file:{tmp_path}/s").collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert {i for r in rows for i in r.doc_ids} == {r.doc_id for r in docs.collect()}
    got = training_order.read_sequences(f"{tmp_path}/s", 0, 100)
    ends = docs.count()
    coded = unigram_pieces.encode_texts(docs.where("doc_id = 10"), pieces).first().token_ids
    assert np.array(coded[:50], "<u2").tobytes() in got.tobytes()
    assert got.shape == (len(rows), training_order.SEQUENCE) and (got == pieces.end_id).sum() >= ends


def test_license_expressions():
    assert license_scan.evaluate("(MIT OR GPL-2.0-only) AND BSD-3-Clause") == ({"mit", "gpl", "bsd"}, 1.0)
    assert license_scan.evaluate("GPL-2.0-only WITH Classpath-exception-2.0")[1] == pytest.approx(0.65)
    for bad in ("", "MIT OR", "(MIT", "MIT)", "AND MIT", "MIT Apache-2.0"):
        assert license_scan.evaluate(bad) is None


def test_license_expression_before_other_text():
    for text, want in (("MIT This file is ours", "MIT"), ("(MIT OR ISC) AND BSD-3-Clause */ int x;", "(MIT OR ISC) AND BSD-3-Clause"),
                       ("MIT and this file", "MIT"), ("MIT or Apache-2.0 as you like", "MIT or Apache-2.0"), ("(MIT", ""), ("", "")):
        assert license_scan.leading(text) == want
    (row,) = license_scan._scan(pa.array(["SPDX-License-Identifier: MIT. This file is ours"]), license_scan._automaton())
    assert row["labels"] == "mit" and row["score"] == 1.0


def test_license_scan(spark):
    docs = spark.createDataFrame([*ODD, (10, "# SPDX-License-Identifier: Apache-2.0\nThe MIT  License, mit license", ""),
                                  (11, "submit license; mit", ""), (12, "license", "")], DOCS)
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    r = got[10]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == (
        11, 2, 7, 9, "mit", "apache,mit", 1.0)
    assert (got[11].n_base, got[11].labels, got[11].first_word) == (0, "", None) and got[1].n_words == 0


@pytest.mark.parametrize("size", [1, 3, 4000])
def test_top_k_matches_brute_force(spark, monkeypatch, size):
    for name, blocks in (("VECTORS", 50), ("QUERIES", 3), ("TOGETHER", 2)):
        monkeypatch.setattr(vector_topk, name, blocks)
    r = np.random.default_rng(1)
    rows = [(i, (r.normal(size=8) * size).round(1).tolist()) for i in range(200)]  # large coordinates make rough cells
    rows += [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [1.0]), (204, rows[3][1])]
    rows += [(220, []), (221, [])]
    got = vector_topk.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 5)
    exact = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in rows[:200] + rows[204:205]}
    want = [(q, n + 1, i, -s) for q in range(0, 200, 20) for n, (s, i) in enumerate(
        sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5])] + [(220, 1, 221, 0)]
    assert [tuple(x) for x in got.orderBy("query_id", "rank").collect()] == want


def test_benchmark_items_with_edits(spark):
    item = prose(9, 40).split()
    copy = item[:5] + ["new"] + item[5:20] + item[21:30] + ["other"] + item[31:]
    docs = spark.createDataFrame([*ODD, (10, f"{prose(10)} {' '.join(copy).upper()}. {prose(11)}", ""),
                                  (11, f"{' '.join(item[:20])} {prose(12)}", "")], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = edit_matching.find_benchmark_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in got] == [(10, 1, 3)]
    assert edit_matching.find_benchmark_items(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("block", [sketch_dedup.BLOCK_SHINGLES, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(sketch_dedup, "BLOCK_SHINGLES", block)
    r, rows = random.Random(2), [*ODD, (6, "one", "en")]
    for family in range(4):
        words = prose(20 + family).split()
        for _ in range(12):
            words = list(words)
            words[r.randrange(len(words))] = "edit" + str(r.random())
            rows.append((len(rows) + 1, " ".join(words), "en"))
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in sketch_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: g.component_id for i, g in got.items()} == root
    assert {i: g.n_shingles for i, g in got.items()} == {i: len(s) for i, s in sets.items()}


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = additive_quality.fit_quality(docs, labels)
    got = additive_quality.score_quality(docs, model).where("held_out").join(labels, "doc_id").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.95
    odd = additive_quality.score_quality(spark.createDataFrame(ODD, DOCS), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_line_dedup_of_a_text_put_together_from_many(spark):
    passages = [(prose(200 + 2 * i, 12), prose(201 + 2 * i, 12)) for i in range(20)]
    # each passage stands in another order in a still earlier document
    docs = [(i, f"{b}\n{prose(900 + i, 5)}\n{a}", "") for i, (a, b) in enumerate(passages)]
    docs += [(100 + i, f"{prose(950 + i, 6)}\n{a}\n{b}", "") for i, (a, b) in enumerate(passages)]
    docs += [(1000, "\n".join(f"{a}\n{b}" for a, b in passages) + "\nown", ""), (None, passages[0][0], "")]
    got = {r.doc_id: r.text for r in line_alignment.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[1000] == "own" and got[None] == passages[0][0]


def test_deleted_lines_all_stand_in_earlier_documents(spark):
    r, pool = random.Random(5), [prose(300 + i, r) for i, r in enumerate([9, 3, 8, 2, 12, 10, 4, 9])]
    docs = [(i, "\n".join(r.choice(pool) for _ in range(r.randrange(1, 9))), "") for i in range(60)]
    got = {x.doc_id: x for x in line_alignment.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    earlier, seen = set(), set()
    for i, text, _ in docs:
        lines, left = text.split("\n"), got[i].text.split("\n") if got[i].text else []
        gone = list(lines)
        for line in left:
            gone.remove(line)
        assert set(gone) <= earlier  # every line stays somewhere
        assert left == [] or text not in seen  # and an equal text goes whole
        earlier |= set(lines)
        seen.add(text)


def test_fuzzy_passages_of_very_long_words(spark):
    words = " ".join(w + "q" * 95 for w in prose(5, 70).split())
    docs = [(i, f"{prose(i, 30)} {words} {prose(i + 9, 30)}", "") for i in (10, 11)]
    (row,) = chained_passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert (row.first_word, row.source_word, row.n_words, row.edits) == (30, 30, 70, 0)


def test_pieces_of_texts_whose_hashes_collide(pieces, monkeypatch):
    texts = pa.array([prose(i, 50) for i in range(50)] + ["", None, "x" * 3000])
    want = unigram_pieces.Encoder(pieces).encode(texts)
    mix = unigram_pieces.mix
    monkeypatch.setattr(unigram_pieces, "mix", lambda x: mix(x) & np.uint64(15))
    encoder = unigram_pieces.Encoder(pieces)
    for _ in range(2):
        assert all((a == b).all() for a, b in zip(encoder.encode(texts), want))


def test_benchmark_items_without_spaces_and_short_ones(spark):
    # made-up items: a Chinese sentence, a Thai one and two words
    chinese, thai = "春天的花园里有很多蝴蝶和蜜蜂在阳光下飞来飞去", "แมวดำนั่งอยู่บนหลังคาบ้านหลังเก่า"
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, "Blue heron"), (4, "..."), (5, None)], "item_id long, text string")
    docs = spark.createDataFrame([*ODD, (10, f"前言。{chinese[:8]}大{chinese[8:]}。后记", ""), (11, f"{prose(1)} {thai}!", ""),
                                  (12, "a blue  heron.", ""), (13, "blue", ""), (14, "heron blue", "")], DOCS)
    got = edit_matching.find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(10, 1, 1), (11, 2, 0), (12, 3, 0)]
    kept = edit_matching.without_benchmark_items(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(1, 6), 12, 13, 14}


def test_training_shards_are_complete_on_return(spark, pieces, tmp_path):
    docs = spark.createDataFrame([(None, prose(1, 3000), ""), (7, prose(2, 900), "")], DOCS)
    rows = training_order.write_training_shards(docs, pieces, f"file:{tmp_path}/s")
    got = training_order.read_sequences(f"{tmp_path}/s", 0, 1000)
    assert len(got) == rows.count() and {i for r in rows.collect() for i in r.doc_ids} == {7}
    coded = unigram_pieces.encode_texts(docs, pieces).collect()
    assert (got != pieces.end_id).sum() == sum(len(r.token_ids) for r in coded)
