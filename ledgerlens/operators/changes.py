"""Cell-by-cell differences between two exports of a hand-edited ledger sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ledger_changes(earlier: DataFrame, later: DataFrame, table: str) -> DataFrame:
    """Lines added to or removed from a sheet, and every cell changed in the others.

    Both exports have a ``line_no`` that is unique in each, and the same text
    columns in any order; a column that one of them lacks counts as null there.
    Cells compare exactly as stored.  Only line numbers and cells are shuffled, and
    lines that didn't change leave right after the join.
    """
    columns = sorted({*earlier.columns, *later.columns} - {"line_no"})

    def side(df: DataFrame, name: str):
        cells = df.select("line_no", *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c)
                                       for c in columns])
        return cells.select("line_no", F.struct(*columns).alias(name))

    both = side(earlier, "old").join(side(later, "new"), "line_no", "full_outer").where(
        ~F.col("old").eqNullSafe(F.col("new")))
    cells = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"),
                           F.col("new")[c].alias("new_value")) for c in columns]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return both.select(F.lit(table).alias("table_name"), "line_no", change.alias("change"),
                       F.inline(F.when(change == "changed", cells).otherwise(nothing)))
