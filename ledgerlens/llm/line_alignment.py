"""Line dedup by pairwise alignment.

A document overlaps an earlier one when they share lines.  Each of its lines
points to the first document with the same text, to the first ones that hold the
line together with its neighbour before or after, and to the first that holds it
at all.  So a line in a million documents gives a few million links and not their
square, and a document may be put together from any number of others.  The lines
that link it to one earlier document are aligned by patience: equal ends first,
then the longest run of lines that stand once in both, then what lies between.
Aligned lines that stand together form blocks, and blocks of enough words are
deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sorted_groups import starts_of, whole_groups
from ledgerlens.session import staged


def longest_increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        if pile == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[pile], piles[pile] = v, i
        below[i] = piles[pile - 1] if pile else -1
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = below[i]
    return out[::-1]


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal items that stand in the same order in ``a`` and ``b``."""
    out, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, m, j, n = parts.pop()
        while i < m and j < n and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            out.append((m, n))
        if i == m or j == n:
            continue
        own, other = Counter(a[i:m]), Counter(b[j:n])
        once = {b[y]: y for y in range(j, n) if other[b[y]] == 1 == own[b[y]]}
        both = [(x, once[a[x]]) for x in range(i, m) if a[x] in once]
        if both:
            for x, y in [*(both[k] for k in longest_increasing([y for _, y in both])), (m, n)]:
                parts.append((i, x, j, y))
                i, j = x, y
            continue
        # only repeated items are left: the first is matched with the first, the second with the second
        places = defaultdict(list)
        for y in range(n - 1, j - 1, -1):
            places[b[y]].append(y)
        both = [(x, places[a[x]].pop()) for x in range(i, m) if places.get(a[x])]
        out += [both[k] for k in longest_increasing([y for _, y in both])]
    return out


def _lines(docs: DataFrame) -> DataFrame:
    """All lines that aren't blank: place with and (``at``) without the blank ones,
    the next line's key, and hashes of the line with the next one (``pair``) and,
    at the first line, of the whole text (``whole``)."""
    full = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("words"))),
                    lambda x: x["words"] != "")
    following = F.zip_with("full", F.slice("full.words", 2, F.size("full")), lambda x, y: F.struct(
        x["line"].alias("line"), x["words"].alias("words"), y.alias("next")))
    return (docs.select(F.col("doc_id").cast("long"), full.alias("full")).where("doc_id is not null and size(full) > 0")
            .select("doc_id", F.xxhash64("full.words").alias("whole"), F.posexplode(following).alias("at", "full"))
            .select("doc_id", "at", "whole", "full.*")
            .select("doc_id", "line", "at", F.xxhash64("words").alias("key"), F.length("words").alias("size"),
                    F.size(F.split("words", r"\s+")).alias("words"),
                    F.when(F.col("next").isNotNull(), F.xxhash64("next")).alias("next_key"), F.length("next").alias("next_size"),
                    F.when(F.col("next").isNotNull(), F.xxhash64("words", "next")).alias("pair"),
                    F.when(F.col("at") == 0, F.col("whole")).alias("whole")))


def _first_holders(lines: DataFrame, *by: str) -> DataFrame:
    """The first of several documents with equal ``by``.  Written, so that the join
    with it has two plain sides and Spark can split a line that is everywhere."""
    return staged(lines.where(F.col(by[0]).isNotNull()).groupBy(*by)
                  .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where("first < last").drop("last"), f"first-{by[0]}")


def _links(common: DataFrame) -> DataFrame:
    """The earlier documents that each line points to: doc_id, source, key, size
    and rank, 0 for equal texts, 1 for equal neighbours and 2 for the line alone."""
    pairs = common.where("pair is not null").join(_first_holders(common, "pair").withColumnRenamed("first", "source"), "pair")
    both = F.array(F.struct("key", "size"), F.struct(F.col("next_key").alias("key"), F.col("next_size").alias("size")))
    wholes = common.where("whole is not null").join(
        _first_holders(common, "whole").withColumnRenamed("first", "source"), "whole").select("doc_id", "source")
    found = (pairs.select("doc_id", "source", F.inline(both), F.lit(1).alias("rank"))
             .unionByName(common.select("doc_id", F.col("first").alias("source"), "key", "size", F.lit(2).alias("rank")))
             .unionByName(common.join(wholes, "doc_id").select("doc_id", "source", "key", "size", F.lit(0).alias("rank"))))
    return found.where("source < doc_id").groupBy("doc_id", "source", "key", "size").agg(F.min("rank").alias("rank"))


def _align(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id"):
            doc, source, rank, key, line, at, words = (table.column(c).to_numpy() for c in (
                "doc_id", "source", "rank", "key", "line", "at", "words"))
            match = np.full(len(doc), -1)
            groups = starts_of(doc, source)
            likeliest = np.minimum.reduceat(rank, groups[:-1])
            for g in np.lexsort((source[groups[:-1]], likeliest, doc[groups[:-1]])).tolist():
                a, b = int(groups[g]), int(groups[g + 1])
                theirs = key[a:b].tolist()
                if likeliest[g] < 0:  # the document's own lines come first
                    keys, spots = {}, defaultdict(list)
                    for i, k in enumerate(theirs, a):
                        keys[i] = k
                        spots[k].append(i)
                    continue
                mine = sorted(i for k in set(theirs) for i in spots[k] if match[i] < 0)
                for x, y in aligned([keys[i] for i in mine], theirs):
                    match[mine[x]] = a + y
            own = np.flatnonzero(match >= 0)
            blocks = starts_of(doc[own], at[own] - np.arange(len(own)))
            total = np.add.reduceat(words[own], blocks[:-1]) if len(own) else words[own]
            own = own[np.repeat(total >= min_words, np.diff(blocks))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc[own], line[own], source[match[own]], line[match[own]], words[own])],
                names=["doc_id", "line", "source", "source_line", "words"])
    return run


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Lines to delete: doc_id, line (from 0), source, source_line, words.

    Lines are compared without white space at their ends; blank lines never
    count, nor do they part a block.  The document with the smallest doc_id
    keeps a line.  Lines that stand in another order, or more often, than in
    the earlier documents they point to stay, as do blocks of fewer than
    ``min_words`` words.  Null and empty texts have no lines, and a text without
    doc_id neither loses lines nor keeps them for others.  Texts that share a
    doc_id count as one document, and lose the line numbers found in any.
    """
    lines = staged(_lines(docs), "lines")
    common = staged(lines.join(_first_holders(lines, "key", "size"), ["key", "size"]), "common-lines")
    theirs = (_links(common).join(common.select(F.col("doc_id").alias("source"), "key", "size", "line", "at"),
                                  ["source", "key", "size"])
              .select("doc_id", "source", "rank", "key", "line", "at", F.lit(0).alias("words")))
    own = common.where("first < doc_id").select("doc_id", F.col("doc_id").alias("source"), F.lit(-1).alias("rank"), "key",
                                                "line", "at", "words")
    return (own.unionByName(theirs).repartition("doc_id").sortWithinPartitions("doc_id", "source", "at")
            .mapInArrow(_align(min_words), "doc_id long, line int, source long, source_line int, words int"))


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` with the repeated lines deleted from ``text``, and
    ``deleted_lines`` and ``sources``, the documents that keep them.

    Every document stays, with an empty text when all its lines stood in
    earlier ones.  A column already called like a new one is replaced.
    """
    cut = repeated_lines(docs, min_words).groupBy("doc_id").agg(
        F.collect_set("line").alias("_lines"), F.sort_array(F.collect_set("source")).alias("_sources"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    left = F.regexp_replace(left, r"\A[ \n]+\z", "")  # only blank lines are left
    return (docs.drop("deleted_lines", "sources").join(cut.withColumnRenamed("doc_id", "_doc"),
                                                       F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.col("_doc").isNull(), F.col("text")).otherwise(left))
            .withColumn("deleted_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("sources", F.coalesce("_sources", F.array().cast("array<long>")))
            .drop("_doc", "_lines", "_sources"))
