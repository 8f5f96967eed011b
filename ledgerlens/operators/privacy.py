"""Pseudonyms for the people in the farm's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text, fold_case, name_key

_LETTER = r"[\p{L}\p{M}\p{N}]"


def pseudonym(cell: Column | str, secret: str) -> Column:
    """A name that only who knows ``secret`` can tell from others' by trying; equal
    name keys share it, and blank cells stay as stored."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    inner = F.sha2(F.concat(F.lit(secret), F.lit("\0"), name_key(cell)), 256)
    token = F.substring(F.sha2(F.concat(F.lit(secret), F.lit("\1"), inner), 256), 1, 32)
    return F.when(clean_text(cell).isNull(), cell).otherwise(F.concat(F.lit("person-"), token))


def _tokens(c: str) -> Column:
    return F.regexp_extract_all(fold_case(c), F.lit(f"{_LETTER}+"), F.lit(0))


def hide_names(df: DataFrame, column: str, names: DataFrame, secret: str) -> DataFrame:
    """Replace every name of ``names`` (column ``name``) that stands as whole words
    in the text ``column``, in any case, by its pseudonym.

    The runs of words of each distinct text are joined with the names, so the
    number of names doesn't matter.  Of names within each other the longest counts.
    """
    known = names.where(clean_text("name").isNotNull()).distinct().select("name", _tokens("name").alias("t")).where("size(t) > 0")
    sizes = [r[0] for r in known.select(F.size("t")).distinct().collect()]  # as many as the longest name has words
    if not sizes:
        return df
    texts = df.select(F.col(column).alias("_text")).where("_text is not null").distinct().withColumn("t", _tokens("_text"))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("t") - n + 1)
        return F.when(F.size("t") >= n, F.transform(starts, lambda i: F.array_join(F.slice("t", i, n), " "))).otherwise(F.array())

    found = texts.select("_text", F.explode(F.array_distinct(F.flatten(F.array(*map(runs, sizes))))).alias("run")).join(
        known.select("name", F.array_join("t", " ").alias("run")), "run")
    spelt = F.regexp_replace(F.regexp_replace(clean_text("name"), r"([^\p{L}\p{M}\p{N}\s])", r"\\$1"), r"(?U)\s+", r"\\s+")
    pattern = F.concat(F.lit(f"(?iuU)(?<!{_LETTER})"), spelt, F.lit(f"(?!{_LETTER})"))
    longest_first = F.sort_array(F.collect_set(F.struct(
        (-F.length("name")).alias("n"), pattern.alias("pattern"), pseudonym("name", secret).alias("by"))))
    hidden = found.groupBy("_text").agg(longest_first.alias("names")).select("_text", F.aggregate(
        "names", F.col("_text"), lambda text, x: F.regexp_replace(text, x["pattern"], x["by"])).alias("_hidden"))
    return (df.join(hidden, F.col(column) == F.col("_text"), "left")
            .withColumn(column, F.coalesce("_hidden", column)).drop("_text", "_hidden"))
