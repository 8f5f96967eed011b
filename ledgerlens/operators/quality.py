"""Data-quality reports over the raw exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.dates import parse_day_first_date, parse_entry_stamp_date
from ledgerlens.functions.labels import normalize_label
from ledgerlens.functions.text import clean_text
from ledgerlens.sources.ledgers import settle
from ledgerlens.sources.raw import LINE_COLUMNS
from ledgerlens.vocab import COST_CATEGORIES, GREENHOUSES, SIZES, UNITS

# Business-date column of each raw ledger.
DATE_COLUMNS = {
    "sale_entries": "sale_date",
    "cost_entries": "cost_date",
    "deposit_entries": "deposit_date",
    "withdrawal_entries": "withdrawal_date",
    "greenhouse_harvests": "harvest_date",
}


def _cells(df: DataFrame, table: str, *choices: tuple[str, Column, Column, Column]) -> DataFrame:
    """Cells of one table that may break a closed choice, from a single scan.

    Every choice is (column name, value, owner, suspect).  Cells without a
    value or an owner never count.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value"), owner.alias("owner"),
                               suspect.alias("suspect")) for name, value, owner, suspect in choices])
    kept = F.filter(cells, lambda c: c["value"].isNotNull() & c["owner"].isNotNull() & c["suspect"])
    return df.select(F.lit(table).alias("table_name"), "line_no", F.inline(kept)).drop("suspect")


def domain_violations(sales: DataFrame, costs: DataFrame, lines: DataFrame, directory: DataFrame,
                      funding_rules: DataFrame, categories: Iterable[str] = COST_CATEGORIES,
                      greenhouses: Iterable[str] = GREENHOUSES, sizes: Iterable[str] = SIZES,
                      units: Iterable[str] = UNITS) -> DataFrame:
    """Every raw ledger cell an entry form's closed choice would refuse.

    Nulls are never violations.  Comparisons are exact and case-sensitive.
    Fixed lists are checked during the scan; customers and funding sources
    pass on to one anti-join with the values that the tables allow.  Its right
    side isn't made distinct, as an aggregate below the join would keep Spark
    from splitting a customer with very many rows.
    """
    def listed(column: str, value: Column, choices: Iterable[str]) -> tuple[str, Column, Column, Column]:
        return column, value, F.lit(""), ~value.isin(list(choices))

    customer = ("customer", clean_text("customer"), F.lit(""), F.lit(True))
    cells = _cells(sales, "sale_entries", customer, listed("size", clean_text("size"), sizes),
                   listed("unit", clean_text("unit"), units)).unionByName(
        _cells(lines, "greenhouse_harvests", customer,
               listed("greenhouse", clean_text("greenhouse"), greenhouses))).unionByName(
        _cells(costs, "cost_entries", listed("category", normalize_label(clean_text("category")), categories),
               ("source_of_funds", clean_text("source_of_funds"), clean_text("entered_by"), F.lit(True))))
    allowed = directory.select(F.lit("customer").alias("column_name"), F.col("name").alias("value"),
                               F.lit("").alias("owner")).unionByName(
        funding_rules.select(F.lit("source_of_funds").alias("column_name"), clean_text("source_of_funds").alias("value"),
                             clean_text("entered_by").alias("owner")))
    return cells.join(allowed, ["column_name", "value", "owner"], "left_anti").select(
        "table_name", "line_no", "column_name", "value")


def fingerprint(cells: Iterable[Column]) -> Column:
    """SHA-256 of cells exactly as stored.

    Each cell is length-prefixed and a null is marked apart from any text, so
    two rows share a fingerprint only when every cell is equal (null equal to
    null).  Grouping by 32 bytes instead of whole rows keeps shuffles small.
    """
    text = [c.cast("string") for c in cells]
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                                     for v in text]), 256)


def row_fingerprint(df: DataFrame, exclude: Iterable[str] = ("line_no",)) -> Column:
    """Fingerprint of every cell of a row but ``exclude``."""
    skip = set(exclude)
    return fingerprint(F.col(c) for c in df.columns if c not in skip)


def duplicate_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Groups of two or more export lines whose other cells are all equal.

    The lines of all tables are dealt out by their fingerprint once, for finding
    the repeated ones and for listing them.  The merge join keeps the repeated
    fingerprints, which grow with the tables, out of the driver's memory.
    """
    key = ["table_name", "fp"]
    lines = reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), F.unhex(row_fingerprint(df)).alias("fp"), "line_no")
        for name, df in tables.items())).repartition(*key)
    repeated = lines.groupBy(key).agg(F.min("line_no").alias("first_line_no"),
                                      F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    # only lines with copies are listed, so a row that stands alone never becomes a list
    return lines.join(repeated.hint("merge"), key).groupBy(*key, "first_line_no", "copies").agg(
        F.sort_array(F.collect_list("line_no")).alias("line_nos")).select(
        "table_name", "first_line_no", "copies", "line_nos")


def late_entries(tables: Mapping[str, DataFrame], late_after_days: int = 7) -> DataFrame:
    """Per raw table and business month: used rows, late rows, max lag, future rows."""
    result = None
    for name, df in tables.items():
        date_col = DATE_COLUMNS[name]
        parsed = settle(df.select(
            parse_day_first_date(clean_text(date_col)).alias("d"),
            parse_entry_stamp_date(clean_text("entered_at")).alias("stamp_day"),
        ))
        lagged = parsed.where(F.col("d").isNotNull() & F.col("stamp_day").isNotNull()).withColumn(
            "lag", F.datediff("stamp_day", "d"))
        g = lagged.groupBy(year_month("d").alias("month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
            F.count(F.when(F.col("lag") < 0, 1)).alias("future_rows"),
        ).select(F.lit(name).alias("table_name"), "month", "rows", "late_rows", "max_lag_days",
                 "future_rows")
        result = g if result is None else result.unionByName(g)
    return result


#: An amount as people type it: a number, thousands or millions, and a unit.
STATED_AMOUNT = r"(?i)^([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*([km]?)\s*(?:kgs?|ugx)?$"


def unreadable_cells(df: DataFrame, table: str, readings: Mapping[str, Column]) -> DataFrame:
    """Filled cells that ``readings``, the numbers that reports read from some
    columns, leave null, with the number that the text evidently states."""
    cells = df.select("line_no", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), clean_text(c).alias("value"), read.isNotNull().alias("read"))
        for c, read in readings.items()]))).where("value is not null and not read")
    text = F.regexp_replace("value", ",", "")
    times = F.element_at(F.create_map(*[F.lit(x) for x in ("", 1, "k", 1_000, "m", 1_000_000)]),
                         F.lower(F.regexp_extract(text, STATED_AMOUNT, 2)))
    number = F.regexp_extract(text, STATED_AMOUNT, 1).try_cast("decimal(28,9)")
    return cells.select(F.lit(table).alias("table_name"), "line_no", "column_name", "value",
                        F.when(text.rlike(STATED_AMOUNT), (number * times).try_cast("decimal(28,3)")).alias("suggested"))


def total_mismatches(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Entries whose stated total isn't that of their parts.

    ``sales`` have the total as entered, null where it was left out, price and
    quantity; ``lines`` are harvests with their growing lines.  Harvests whose
    lines come to nothing were entered as a total and have no parts to compare.
    """
    computed = F.bround(F.col("unit_price") * F.col("quantity"), 2)
    picked = sum((F.col(c) for c in LINE_COLUMNS[1:]), F.col(LINE_COLUMNS[0]))
    both = sales.select(F.lit("sale_entries").alias("table_name"), F.col("row_id").alias("line_no"),
                        F.col("entered_total").alias("stated_total"), computed.alias("computed_total")).unionByName(
        lines.select(F.lit("greenhouse_harvests").alias("table_name"), F.col("row_id").alias("line_no"),
                     F.col("total").alias("stated_total"), picked.alias("computed_total")).where("computed_total > 0"))
    stated, parts = (F.col(c).cast("decimal(28,3)") for c in ("stated_total", "computed_total"))
    return both.where(stated != parts).select(
        "table_name", "line_no", stated.alias("stated_total"), parts.alias("computed_total"),
        (stated - parts).cast("decimal(29,3)").alias("difference"))
