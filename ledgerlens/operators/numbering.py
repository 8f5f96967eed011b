"""Skew-safe row numbering for statements and registers.

``row_number()`` over a whole group puts that group in one task, and over a
whole table everything.  Here the sort order is cut into blocks, such as
days.  Rows are numbered within their block, and a running total of the
block sizes, a small table, gives each block's offset in its group.  A group
that holds a third of the data is thereby spread over many tasks.  The plan
is lazy and keeps no copy of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Undated rows are blocked by this many neighbouring row ids.
UNDATED_ROWS = 1 << 20
#: Names are blocked by this many leading characters.
NAME_PREFIX = 8


def newest_first() -> list[Column]:
    """Blocks for rows sorted by ``date`` and then ``row_id``, both falling, undated rows last."""
    return [-F.unix_date("date"),
            F.when(F.col("date").isNull(), -F.floor(F.col("row_id") / UNDATED_ROWS))]


def by_prefix(c: Column, length: int = NAME_PREFIX) -> Column:
    """Block for rows sorted by a text, rising; null sorts as empty text."""
    return F.coalesce(F.substring(c, 1, length), F.lit(""))


def number_rows(df: DataFrame, out: str, order: Sequence[Column], blocks: Sequence[Column],
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``partition_by`` group in ``order``.

    ``blocks``, sorted rising with nulls last, must agree with ``order``: no row
    of a later block may come before one of an earlier block.  ``order`` must be
    a total order within a group for the numbering to be reproducible; rows
    equal on every sort key are numbered in some order.
    """
    keyed = df.withColumn("_key", F.struct(*partition_by, *[b.alias(f"_b{i}") for i, b in enumerate(blocks)]))
    earlier = (Window.partitionBy(*[F.col(f"_key.{c}") for c in partition_by])
               .orderBy(*[F.col(f"_key._b{i}").asc_nulls_last() for i in range(len(blocks))])
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).select(
        "_key", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(*order))
    return (keyed.withColumn("_nth", nth).join(offsets, "_key")
            .withColumn(out, F.col("_before") + F.col("_nth")).drop("_key", "_nth", "_before"))
