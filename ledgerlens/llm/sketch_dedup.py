"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles.  The sketch has one coordinate per
bin and is filled in rounds: every round hashes all shingles into bins afresh,
and a coordinate keeps the smallest hash of the first round that reached it.
Should bins stay empty, one more round per bin sends every shingle to that bin,
so every coordinate fills.  Two sketches agree in a coordinate with a
probability equal to the Jaccard similarity, concentrated as for independent
hashes (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", FOCS 2017).

Bands of coordinates bring similar documents into a common bucket: a pair at
similarity 0.8 is missed with a probability of about 5e-9.  Buckets only tell
which documents belong to one family of candidates; links are then decided on
the full shingle sets within the family.  Equal sets count as one member
throughout, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACED, mix, slices, words_of
from ledgerlens.operators.components import connected_components
from ledgerlens.session import staged

BANDS, ROWS = 48, 5
#: Shingles of a family compared in one task; a larger family is compared in pairs of blocks.
BLOCK_SHINGLES = 1_500_000


def _groups(text: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes of 48 bits, sorted by row and hash,
    and their rows; for up to 65,536 texts."""
    shingle, row, _ = words_of(texts, SPACED).shingles(size)
    both = np.sort(shingle >> np.uint64(16) | row.astype(np.uint64) << np.uint64(48))
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return both & np.uint64((1 << 48) - 1), (both >> np.uint64(48)).astype(np.int64)


def sketch(shingles: np.ndarray, row: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """Sketches of ``rows`` sets, one set a line; a set without shingles stays all ones."""
    out = np.full(rows * bins, 0xFFFFFFFFFFFFFFFF, np.uint64)
    empty = np.ones(rows * bins, bool)
    for turn in range(2 * bins):
        if not len(row):
            break
        value = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < bins:
            spot = row * bins + ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            spot = row * bins + (turn - bins)
        new = empty[spot]
        spot, value = spot[new], value[new]
        np.minimum.at(out, spot, value << np.uint64(32) | value >> np.uint64(32))
        empty[spot] = False
        live = empty.reshape(rows, bins).any(axis=1)[row]
        if not live.all():
            shingles, row = shingles[live], row[live]
    return out.reshape(rows, bins)


def _profile(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the set, and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingle, row = distinct_shingles(part["text"], size)
                n = part.num_rows
                count = np.bincount(row, minlength=n)
                edges = np.append(0, np.cumsum(count))
                name = [np.diff(np.append(np.uint64(0), np.cumsum(mix(shingle + np.uint64(salt))))[edges])
                        for salt in (0x1234567, 0x89ABCDEF)]
                lines = sketch(shingle, row, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                key = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key * np.uint64(0xD1342543DE82EF95) + lines[:, :, k])
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                                 pa.array(key.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(count), pa.array(name[0].view(np.int64)),
                     pa.array(name[1].view(np.int64)), bands],
                    names=["doc_id", "n_shingles", "name_a", "name_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, name_a long, name_b long, bands array<long>")


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each distinct-valued set the first set reachable from it through pairs
    with 100 * intersection >= percent * union."""
    size = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    _, flat = np.unique(flat, return_inverse=True)
    reach = np.append(0, np.cumsum(size))
    root = np.arange(len(sets))
    marked = np.zeros(int(flat.max()) + 1, bool)
    apart = np.ones(len(sets), bool)  # not reached yet; their shingles are in (left, whose)
    left, whose, held = flat, owner, len(sets)
    for first in range(len(sets)):
        queue = [first] if apart[first] else []
        apart[first] = False
        while queue:
            now = queue.pop()
            mine = flat[reach[now]:reach[now + 1]]
            marked[mine] = True
            common = np.bincount(whose[marked[left]], minlength=len(sets))
            marked[mine] = False
            near = np.flatnonzero(apart & (100 * common >= percent * (size + size[now] - common)))
            root[near], apart[near] = first, False
            queue += near.tolist()
            if (count := int(apart.sum())) < 0.7 * held:
                keep, held = apart[whose], count
                left, whose = left[keep], whose[keep]
    return root


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs between ASCII white space with A-Z lower-cased; a text with
    fewer words than ``shingle`` is one shingle.  Documents with
    100 * intersection >= percent * union are linked; ``component_id`` is the
    smallest doc_id reachable and ``kept`` marks its own row.  A null or empty
    text has no shingles and no links.  doc_id must not repeat; other columns
    are ignored.
    """
    profile = staged(_profile(docs, shingle), "sketches")
    members = staged(profile.where("n_shingles > 0").groupBy("name_a", "name_b").agg(
        F.min_by(F.struct("n_shingles", "bands"), "doc_id").alias("x"), F.min("doc_id").alias("member"))
        .select("name_a", "name_b", "member", "x.n_shingles", "x.bands"), "members")
    keys = members.select("member", F.explode("bands").alias("key"))
    buckets = staged(keys.groupBy("key").agg(F.min("member").alias("first"), F.max("member").alias("last"))
                     .where("first < last").select("key", "first"), "buckets")
    family = staged(connected_components(
        keys.join(buckets, "key").select(F.col("member").alias("u"), F.col("first").alias("v")))
        .join(members.select(F.col("member").alias("node"), "n_shingles"), "node"), "families")
    size = staged(family.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")), "sizes")

    # a member goes to every pair of blocks that holds its own; one block is one pair
    cells = (family.join(size, "root")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")
             .select(F.col("node").alias("doc_id"), "root", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        sets = []
        for at in range(0, len(rows), 200):
            hashes, row = distinct_shingles(pa.array(rows["text"][at:at + 200], pa.string()), shingle)
            sets += np.split(hashes, _groups(row)[1:])
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"u": ids, "v": ids[link(sets, percent)]}).query("u != v")

    links = staged(cells.join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
                   .groupBy("root", "low", "high").applyInPandas(compare, "u long, v long"), "links")
    joined = connected_components(links).select(F.col("node").alias("member"), "root")
    named = staged(members.select("name_a", "name_b", "member").join(joined, "member", "left").select(
        "name_a", "name_b", F.coalesce("root", "member").alias("component")), "components")
    return (profile.select("doc_id", "n_shingles", "name_a", "name_b")
            .join(named, ["name_a", "name_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
