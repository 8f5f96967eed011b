"""Edit distance by bit-parallel columns (Myers, 1999; Hyyrö, 2003), over any
sequences of comparable items.  Python's integers hold a column of any length."""

from __future__ import annotations

from collections.abc import Sequence


def _columns(pattern: Sequence, text: Sequence, whole: int):
    """The distance in the last row after each item of ``text``."""
    places: dict = {}
    for i, item in enumerate(pattern):
        places[item] = places.get(item, 0) | 1 << i
    full = (1 << len(pattern)) - 1
    top = 1 << len(pattern) >> 1
    up, down, score = full, 0, len(pattern)
    for item in text:
        equal = places.get(item, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 | whole, left << 1
        flat = equal | down
        up, down = (left | ~(flat | right)) & full, right & flat & full
        yield score


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``."""
    if not a or not b:
        return max(len(a), len(b))
    score = len(a)
    for score in _columns(a, b, 1):
        pass
    return score


def best_place(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """The smallest distance from ``pattern`` to any part of ``text``, and where
    the first such part ends."""
    best, end = len(pattern), 0
    for at, score in enumerate(_columns(pattern, text, 0), 1):
        if score < best:
            best, end = score, at
    return best, end
