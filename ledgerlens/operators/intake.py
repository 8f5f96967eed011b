"""Validated intake of new entries.

Each validator returns every submitted row with its typed values and a
``reject_reason``: null when accepted, else the first rule that failed.
Accepted plus rejected always equals the input.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_day_first_date
from ledgerlens.functions.numbers import parse_decimal, parse_whole_number, strip_units
from ledgerlens.functions.text import clean_text, trim_unicode
from ledgerlens.operators.quality import fingerprint
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import LINE_COLUMNS
from ledgerlens.vocab import (COST_CATEGORIES, DATE_FLOOR, GREENHOUSES, LOCAL_TIME_ZONE, SIZES,
                              STAMP_SUFFIX, UNITS)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else null."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _date_fails(date_col: str, floor: _dt.date, today: _dt.date) -> Column:
    d = F.col(date_col)
    return d.isNull() | (d < F.lit(floor)) | (d > F.lit(today))


def _flag_members(df: DataFrame, members: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Left-join a distinct membership table and add a boolean ``flag``.

    The planner broadcasts ``members`` when its statistics show it small and
    shuffles both sides otherwise.  Repeated members are removed by a hash
    beside the key, so that a shuffle of their own follows: only a join right
    above two shuffles has its hot keys split by adaptive skew handling.
    """
    m = members.select(*on, F.xxhash64(*on).alias("_hash")).distinct().select(*on, F.lit(True).alias(flag))
    return df.join(m, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def stamp_audit(df: DataFrame, now: _dt.datetime | None = None, user: str | None = None) -> DataFrame:
    """Add ``entered_at`` (local time, ``dd-Mon-yyyy HH:MM:SS EAT``) and, if given, the user.

    ``now`` is a UTC time; by default the time the stamp is computed.
    """
    if now is None:
        utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
        utc = utc.cast("timestamp_ntz")
    else:
        if now.tzinfo is not None:
            now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        utc = F.lit(now).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TIME_ZONE), utc)
    out = df.withColumn("entered_at", F.concat(F.date_format(local, "dd-MMM-yyyy HH:mm:ss"),
                                               F.lit(f" {STAMP_SUFFIX}")))
    if user is not None:
        out = out.withColumn("entered_by", F.lit(user))
    return out


def with_entry_key(validated: DataFrame) -> DataFrame:
    """Add ``entry_key``, which tells submissions apart by all their raw cells."""
    cells = validated.schema["raw"].dataType.names
    return validated.withColumn("entry_key", fingerprint(F.col("raw")[c] for c in cells))


def accepted(judged: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted submissions as ledger rows; sale totals are rounded half to even to cents."""
    rows = judged.where(F.col("reject_reason").isNull()).select(*columns, "entry_key")
    if "total_price" in columns:
        rows = rows.withColumn("total_price", F.bround("total_price", 2).cast("decimal(18,2)"))
    return rows


def rejected(judged: DataFrame) -> DataFrame:
    """Rejected submissions with their raw cells and the first rule that failed."""
    return judged.where(F.col("reject_reason").isNotNull()).select("raw.*", "reject_reason", "entry_key")


def intake_costs(raw: DataFrame, funding_rules: DataFrame, today: _dt.date,
                 floor: _dt.date = DATE_FLOOR, categories: Iterable[str] = COST_CATEGORIES) -> DataFrame:
    """Judge cost submissions: date, narrative, category, total, funding, in that order."""
    p = L.prepare_costs(raw)
    rules = funding_rules.select(clean_text("entered_by").alias("entered_by"),
                                 clean_text("source_of_funds").alias("source_of_funds"))
    p = _flag_members(p, rules, ["entered_by", "source_of_funds"], "allowed")
    reason = first_failure([
        ("date", _date_fails("date", floor, today)),
        ("narrative", F.col("item").isNull()),
        ("category", F.col("category").isNull() | ~F.col("category").isin(list(categories))),
        ("total", F.col("total_cost").isNull() | (F.col("total_cost") <= 0)),
        ("funding", F.col("source_of_funds").isNull() | ~F.col("allowed")),
    ])
    return p.select("row_id", "date", "item", "category", "total_cost", "source_of_funds",
                    "entered_by", reason.alias("reject_reason"), "raw")


def intake_sales(raw: DataFrame, directory: DataFrame, today: _dt.date,
                 floor: _dt.date = DATE_FLOOR, sizes: Iterable[str] = SIZES,
                 units: Iterable[str] = UNITS) -> DataFrame:
    """Judge sale submissions; the total is quantity x unit price."""
    p = L.settle(L.prepare_sales(raw))  # apart from the rules, or the JVM finds the code too large to compile
    p = _flag_members(p, directory.select(F.col("name").alias("customer")), ["customer"], "known")
    paid = parse_decimal("amount_paid", 18, 2)
    reason = first_failure([
        ("date", _date_fails("date", floor, today)),
        ("customer", F.col("customer").isNull()),
        ("customer_unknown", ~F.col("known")),
        ("size", ~F.col("size").isin(list(sizes))),
        ("unit", ~F.col("unit").isin(list(units))),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
        ("paid", F.col("amount_paid").isNotNull() & (paid.isNull() | (paid < 0))),
    ])
    return p.select(
        "row_id", "date", "customer", "size", "unit", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,5)").alias("total_price"),
        F.when(F.col("amount_paid").isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(paid)
        .alias("amount_paid"),
        "entered_by", reason.alias("reject_reason"), "raw",
    )


def _intake_cash(raw: DataFrame, date_column: str, with_reason: bool, today: _dt.date,
                 floor: _dt.date) -> DataFrame:
    p = L.prepare_cash(raw, date_column, with_reason)
    amount = parse_whole_number("amount_text")
    valid_amount = F.when(amount > 0, amount)
    reason = first_failure([
        ("date", _date_fails("date", floor, today)),
        ("amount", valid_amount.isNull()),
    ])
    extra = [F.col("reason_text").alias("reason")] if with_reason else []
    return p.select("row_id", "date", valid_amount.alias("amount"), *extra, "entered_by",
                    reason.alias("reject_reason"), "raw")


def intake_deposits(raw: DataFrame, today: _dt.date, floor: _dt.date = DATE_FLOOR) -> DataFrame:
    """Judge deposit submissions: a date in range, then a whole amount above 0."""
    return _intake_cash(raw, "deposit_date", False, today, floor)


def intake_withdrawals(raw: DataFrame, today: _dt.date, floor: _dt.date = DATE_FLOOR) -> DataFrame:
    """As deposits, with an optional reason that never causes a rejection."""
    return _intake_cash(raw, "withdrawal_date", True, today, floor)


def intake_harvests(raw: DataFrame, directory: DataFrame, today: _dt.date,
                    floor: _dt.date = DATE_FLOOR, greenhouses: Iterable[str] = GREENHOUSES) -> DataFrame:
    """Judge line-harvest submissions; the total is the line sum when any line is above 0."""
    def line_value(c: Column) -> Column:
        return F.when(c.isNull(), F.lit(0).cast("decimal(18,3)")).otherwise(
            parse_decimal(c, 18, 3, strip_commas=False))

    p = raw.select(
        F.struct(*[F.col(c) for c in raw.columns]).alias("raw"),
        F.col("line_no").alias("row_id"),
        parse_day_first_date(clean_text("harvest_date")).alias("date"),
        clean_text("customer").alias("customer"),
        clean_text("greenhouse").alias("greenhouse"),
        *[line_value(clean_text(c)).alias(c) for c in LINE_COLUMNS],
        line_value(F.when(clean_text("total").isNotNull(), strip_units(clean_text("total"))))
        .alias("direct_total"),
    )
    p = _flag_members(p, directory.select(F.col("name").alias("customer")), ["customer"], "known")
    lines = [F.col(c) for c in LINE_COLUMNS]
    by_lines = F.greatest(*[F.coalesce(c, F.lit(0)) for c in lines]) > 0
    line_sum = lines[0]
    for c in lines[1:]:
        line_sum = line_sum + c
    total = F.when(by_lines, line_sum.try_cast("decimal(18,3)")).otherwise(F.col("direct_total"))
    bad_line = F.lit(False)
    for c in lines:
        bad_line = bad_line | c.isNull() | (c < 0)
    p = p.withColumn("total", total)
    reason = first_failure([
        ("date", _date_fails("date", floor, today)),
        ("customer", F.col("customer").isNull() | ~F.col("known")),
        ("greenhouse", F.col("greenhouse").isNull() | ~F.col("greenhouse").isin(list(greenhouses))),
        ("lines", bad_line),
        ("total", F.col("total").isNull() | (F.col("total") <= 0)),
    ])
    return p.select("row_id", "date", "customer", "greenhouse", *LINE_COLUMNS, "total",
                    reason.alias("reject_reason"), "raw")


def intake_customers(raw: DataFrame) -> DataFrame:
    """Judge new customer records: name, location, contact and phone are required."""
    cols = L.CUSTOMER_COLUMNS
    df = raw.select(F.struct(*[F.col(c) for c in raw.columns]).alias("raw"),
                    *[(trim_unicode(c) if c in raw.columns else F.lit(None).cast("string")).alias(c)
                      for c in cols])

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    reason = first_failure([
        ("name", missing("name")),
        ("location", missing("location")),
        ("contact", missing("contact_person")),
        ("phone", missing("phone_number")),
    ])
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols],
                     reason.alias("reject_reason"), "raw")
