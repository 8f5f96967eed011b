"""Flat token files: unsigned 16-bit ids, little-endian, and nothing else.

Tasks write a file under a name of its own and then rename it, so a repeated
or lost attempt leaves no half-written shard under the final name.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.unigram_pieces import Encoder, Vocabulary
from ledgerlens.llm.words import slices

DTYPE = np.dtype("<u2")


def place_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if "://" not in path:
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that stands under ``path`` once it is complete."""
    store, final = place_of(path)
    draft = posixpath.join(posixpath.dirname(final), f"_{posixpath.basename(final)}.{uuid.uuid4().hex}")
    store.create_dir(posixpath.dirname(final), recursive=True)
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, final)


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> DataFrame:
    """Encode every text and write one file per partition into ``folder``, each
    document followed by the vocabulary's end id.  Runs when the result is
    read; returns path and tokens of each file.  Null texts count as empty."""
    if len(vocabulary.pieces) > 1 << 16:
        raise ValueError("ids don't fit 16 bits")
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = Encoder(held.value), 0
        path = f"{folder}/tokens-{TaskContext.get().partitionId():06d}.bin"
        with new_file(path) as out:
            for batch in batches:
                for part in slices(batch):
                    flat, counts = encoder.encode(part["text"])
                    closed = np.insert(flat, np.cumsum(counts), held.value.end_id).astype(DTYPE)
                    out.write(closed.tobytes())
                    size += len(closed)
        yield pa.RecordBatch.from_pydict({"path": [path], "tokens": [size]})

    return docs.select("text").mapInArrow(run, "path string, tokens long")
