"""Byte-level token ids by a tokenizers vocabulary file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken

#: How byte-level vocabularies part a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a file: printable Latin-1
    letters for themselves, and those from U+0100 on for the other bytes in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file whose ids follow its merges.

    Special tokens are left out: their strings in a text are plain text.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special, letters = {t["content"] for t in stored["added_tokens"]}, byte_letters()
    ranks = {bytes(letters[c] for c in piece): i for piece, i in stored["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts on end, and how many each has."""
    ids = [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))


def spellings(encoding: tiktoken.Encoding) -> pa.Array:
    """The bytes of every id."""
    return pa.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], pa.binary())
