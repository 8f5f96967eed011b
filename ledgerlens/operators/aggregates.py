"""Generic report shapes: period totals, extremes, top-k, shares, running sums.

Every helper works on an already aggregated table or aggregates with
map-side partial aggregation, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, when_zero: Column | float | None = 0.0) -> Column:
    """``numerator / denominator`` as double; ``when_zero`` when the divisor is 0 or null."""
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    den = denominator.cast("double")
    return F.when(F.coalesce(den, F.lit(0.0)) != 0, numerator.cast("double") / den).otherwise(fallback)


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def extremes(df: DataFrame, key: str, value: str, high: tuple[str, str], low: tuple[str, str]) -> DataFrame:
    """One row naming the keys with the largest and the smallest value.

    Ties go to the smallest key.  An empty input gives one row of nulls.
    """
    v = F.col(value)
    k = F.col(key)
    return df.agg(
        F.min_by(k, F.struct(-v, k)).alias(high[0]),
        F.max(v).alias(high[1]),
        F.min_by(k, F.struct(v, k)).alias(low[0]),
        F.min(v).alias(low[1]),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge, so only
    ``k`` rows per task ever move; ranking then runs on those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def share_of(value: Column, total: Column) -> Column:
    """``100 * value / total`` as double, 0 unless the total is above 0."""
    t = total.cast("double")
    return F.when(t > 0, F.lit(100.0) * value.cast("double") / t).otherwise(F.lit(0.0))


def running_sum(df: DataFrame, value: str, order_col: str, out: str, dtype: str) -> DataFrame:
    """Add a running sum of ``value`` ordered by ``order_col``.

    Meant for per-month tables, whose size is bounded by the calendar, so
    one ordered pass over them is cheap.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w).cast(dtype))
