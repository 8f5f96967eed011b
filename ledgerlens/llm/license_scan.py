"""Licence notices and identifier tags in whole texts.

One Aho-Corasick automaton finds all notice phrases and tags in a single pass
over the words of many texts.  The expression after a tag, such as
"(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", is put
in postfix order by a shunting yard and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import ALPHANUMERIC, Words, buffer_of, slices

#: Phrases counted in n_base, with their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, with their labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved", "bsd license": "bsd", "cc by": "cc-by", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "cc0": "cc0", "isc license": "isc", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "mozilla public license": "mpl", "public domain": "public-domain",
}
TAGS = ("spdx license identifier", "license expression")
#: How freely a text under a label may be used again, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}
#: Freedom of an identifier of no known family.
UNKNOWN_FREEDOM = 0.2
BINDING = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+|\S")

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def family(identifier: str) -> str:
    """The label of an identifier's licence family, or the identifier itself."""
    name = identifier.lower().rstrip("+.:")
    for label in sorted(FREEDOM, key=len, reverse=True):
        if name == label or name.startswith(f"{label}-"):
            return label
    return "cc0" if name.startswith("cc0") else name


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, or None if it is malformed."""
    out: list[str] = []
    held: list[str] = []
    operand = True  # what has to come next
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand != (word == "(" or word not in BINDING and word != ")"):
            return None
        if word == "(":
            held.append(word)
        elif word == ")":
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held:
                return None
            held.pop()
        elif word in BINDING:
            while held and BINDING.get(held[-1], 0) >= BINDING[word]:
                out.append(held.pop())
            held.append(word)
            operand = True
        elif re.fullmatch(r"[a-z0-9.+:-]+", word):
            out.append(token)
            operand = False
        else:
            return None
    if operand or "(" in held:
        return None
    return out + held[::-1]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels of an expression and its freedom: the freer side of OR, the
    stricter of AND; an exception (WITH) lifts its licence halfway to free."""
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in order:
        if token.lower() not in BINDING:
            label = family(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        stack.append({"or": (left | right, max(a, b)), "and": (left | right, min(a, b)),
                      "with": (left, (1 + a) / 2)}[token.lower()])
    return stack[0]


def leading(text: str) -> str:
    """The longest valid expression at the start of ``text``, or an empty string.

    A small "and", "or" or "with" before a plain word belongs to the prose behind it.
    """
    end, depth, operand, last = 0, 0, True, ""
    for match in TOKEN.finditer(text):
        token = match[0]
        word = token.lower()
        if operand != (word == "(" or word not in BINDING and word != ")"):
            break
        if word in BINDING:
            operand = True
        elif word in "()":
            depth += 1 if word == "(" else -1
        elif (not re.fullmatch(r"[a-z0-9.+:-]+", word)
              or last in BINDING and token.rstrip(".:").isalpha() and token.islower() and family(token) not in FREEDOM):
            break
        else:
            operand = False
        if depth < 0:
            break
        if not operand and not depth:
            end = match.end()
        last = token
    return text[:end]


def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for phrase in [*BASE, *NOTICES, *TAGS]:
        phrases.add_word(f"{phrase} ", phrase)
    phrases.make_automaton()
    return phrases


def _scan(texts: pa.Array, phrases: ahocorasick.Automaton) -> Iterator[dict]:
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                        pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    data, offsets = buffer_of(ended)
    words = Words(data, offsets, ALPHANUMERIC)
    mapped = ALPHANUMERIC[data]
    keep = mapped != 0
    keep[1:] |= mapped[:-1] != 0  # one separator after each word
    line = np.where(mapped == 0, 32, mapped)[keep].astype(np.uint8).tobytes().decode("latin-1")
    begins = np.append(0, np.cumsum(words.ends - words.starts + 1))
    found: dict[int, list[tuple[str, int, int]]] = {}
    for end, phrase in phrases.iter(line):
        start = end - len(phrase)
        word = int(np.searchsorted(begins, start))
        last = word + phrase.count(" ")
        row = int(np.searchsorted(words.first, word, "right")) - 1
        if begins[word] == start and last < words.first[row + 1]:
            found.setdefault(row, []).append((phrase, word - int(words.first[row]), int(words.ends[last])))
    for row, count in enumerate(words.counts.tolist()):
        base, labels, freedom, starts = set(), set(), [], []
        for phrase, start, end in found.get(row, ()):
            if phrase in BASE:
                base.add(BASE[phrase])
                starts.append(start)
            if phrase in TAGS:
                tail = data[end:offsets[row + 1]].tobytes().split(b"\n", 1)[0].decode(errors="replace")
                tail = tail.strip(" \t\r:*/#<>-\"'")
                if value := evaluate(tail) or evaluate(leading(tail)):
                    labels |= value[0]
                    freedom.append(value[1])
            else:
                label = BASE.get(phrase) or NOTICES[phrase]
                labels.add(label)
                freedom.append(FREEDOM[label])
        yield {"n_words": count, "n_base": len(starts), "first_word": min(starts, default=None),
               "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
               "labels": ",".join(sorted(labels)), "score": min(freedom, default=0.0)}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    ``n_base`` counts the places of the BASE phrases and the word columns give
    the smallest and largest start; null without any.  ``labels`` adds further
    notices and the licences of identifier tags.  ``score`` is the freedom of
    the strictest licence found, 0 without one.  Text behind a tag's
    expression is passed over; a tag without a valid expression adds nothing.  Null and empty texts have no words and no labels.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for batch in batches:
            for part in slices(batch):
                rows = pa.RecordBatch.from_pylist(list(_scan(part["text"], phrases)), schema=pa.schema([
                    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *rows.columns],
                                                 names=["doc_id", *rows.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
