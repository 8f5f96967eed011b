"""Text cleaning: Unicode trimming and the spreadsheet's notions of blank."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.vocab import WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_OTHER_WHITESPACE = [ch for ch in WHITESPACE if ch != " "]


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, no-break space included.

    Spark's plain ``trim`` removes only the ASCII space; this trims the same
    characters as Python's ``str.strip()``.  Plain ``trim`` runs first; the
    slower set-based trim runs only on the rare cell that still starts or
    ends with another white-space character.
    """
    spaced = F.trim(_col(c))
    edge = F.substring(spaced, 1, 1).isin(_OTHER_WHITESPACE) | F.substring(spaced, -1, 1).isin(_OTHER_WHITESPACE)
    return F.when(edge, F.trim(spaced, F.lit(WHITESPACE))).otherwise(spaced)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or null when the cell is empty or reads ``nan`` in any case."""
    t = trim_unicode(c)
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t)


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`clean_text` to the named string columns, keeping their names."""
    return df.withColumns({c: clean_text(c) for c in columns})


@cache
def _foldings() -> tuple[str, str, dict[str, str]]:
    """Unicode's full case folding: letters that fold to one letter, what these
    become, and the letters that fold to several."""
    letters = (chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000)
    folded = {c: c.casefold() for c in letters if c.casefold() != c}
    single = {c: f for c, f in folded.items() if len(f) == 1}
    return "".join(single), "".join(single.values()), {c: f for c, f in folded.items() if len(f) > 1}


def fold_case(c: Column | str) -> Column:
    """Text for comparing without regard to case, by full Unicode case folding:
    a sharp s equals ss, a final sigma any sigma, and a ligature its letters.

    Text of ASCII letters alone, told by its length in bytes, is just lower-cased.
    """
    before, after, several = _foldings()
    text = F.translate(_col(c), before, after)
    # one literal to parse, as a map of literals would repeat hundreds of them in every plan
    spelt = F.str_to_map(F.lit("|".join(f"{a}={b}" for a, b in several.items())), F.lit("[|]"), F.lit("="))
    letters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    folded = F.when(text.rlike(f"[{''.join(several)}]"), F.array_join(
        F.transform(letters, lambda x: F.coalesce(F.element_at(spelt, x), x)), "")).otherwise(text)
    return F.when(F.octet_length(_col(c)) == F.char_length(_col(c)), F.lower(_col(c))).otherwise(folded)


def name_key(c: Column | str) -> Column:
    """Matching key of a name: case-folded, trimmed, white-space runs made one space."""
    folded = fold_case(trim_unicode(c))
    return F.regexp_replace(folded, r"(?U)\s+", " ")
