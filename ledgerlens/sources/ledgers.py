"""Ledger loaders: raw export -> typed ledger.

Each loader first *classifies* every raw row: the result keeps the raw
cells in a ``raw`` struct, adds the cleaned and typed values, and labels
the row with an ``outcome`` (kept, dropped or rejected) and a ``reason``.
The typed ledger, the rejects table and the quality counts are all
projections of that one frame, so they can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_day_first_date
from ledgerlens.functions.labels import normalize_label
from ledgerlens.functions.numbers import parse_decimal, strip_units
from ledgerlens.functions.text import clean_text
from ledgerlens.sources.raw import LINE_COLUMNS, conform_schema, normalize_headers

KEPT, DROPPED, REJECTED = "kept", "dropped", "rejected"

SALES_REQUIRED = ("sale_date", "customer", "size", "unit", "unit_price", "quantity", "total_price")
CUSTOMER_COLUMNS = ("name", "location", "contact_person", "phone_number", "email")

COSTS_COLUMNS = ("row_id", "date", "item", "category", "total_cost", "year")
SALES_COLUMNS = ("row_id", "date", "customer", "size", "unit", "quantity", "unit_price",
                 "total_price", "year")
DEPOSITS_COLUMNS = ("row_id", "date", "amount", "entered_by", "year")
WITHDRAWALS_COLUMNS = ("row_id", "date", "amount", "reason", "entered_by", "year")
HARVEST_COLUMNS = ("source", "source_key", "date", "customer", "structure", "quantity", "entered_by")
LINE_TABLE_COLUMNS = ("row_id", "date", "customer", "greenhouse", *LINE_COLUMNS, "total")


def _raw_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns]).alias("raw")


def settle(df: DataFrame) -> DataFrame:
    """Fix the classified columns in place so that later filters stay above them.

    Catalyst pushes a filter on ``outcome`` below the projection that computes
    it (and below any repartition), inlining the parsing into the filter: the
    cells would be parsed twice, the first time before the rows are spread
    over the cluster.  A filter cannot move below a generator that produces
    the columns it reads, so the row passes through a one-element ``inline``.
    Apply it to just the columns the consumer needs: columns inside the
    generator are no longer pruned from the scan.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _outcome(rules: list[tuple[Column, str, str]]) -> tuple[Column, Column]:
    """Build ``outcome`` and its reason from ordered (condition, outcome, reason) rules."""
    outcome: Column | None = None
    reason: Column | None = None
    for cond, out, why in rules:
        outcome = (F.when(cond, F.lit(out)) if outcome is None else outcome.when(cond, F.lit(out)))
        reason = (F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why)))
    return outcome.otherwise(F.lit(KEPT)), reason.otherwise(F.lit(None).cast("string"))


def kept(classified: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The typed ledger: kept rows, in the ledger's column order."""
    fixed = settle(classified.select(*columns, "outcome"))
    return fixed.where(F.col("outcome") == KEPT).select(*columns)


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected rows with their raw cells and the reason."""
    fixed = settle(classified.select("raw", "outcome", "outcome_reason"))
    return fixed.where(F.col("outcome") == REJECTED).select(
        "raw.*", F.col("outcome_reason").alias("reject_reason"))


def outcome_counts(classified: DataFrame, table_name: str) -> DataFrame:
    """Rows per outcome and reason; a table's counts sum to its input rows."""
    return (classified.groupBy("outcome", "outcome_reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "outcome",
                    F.col("outcome_reason").alias("reason"), "rows"))


# ---------------------------------------------------------------- costs

def prepare_costs(raw: DataFrame) -> DataFrame:
    """Cleaned and typed cost cells, before any row is dropped."""
    return raw.select(
        _raw_struct(raw),
        F.col("line_no").alias("row_id"),
        clean_text("entered_at").alias("entered_at"),
        clean_text("cost_date").alias("date_text"),
        clean_text("item").alias("item"),
        clean_text("category").alias("category_text"),
        clean_text("total_cost").alias("amount_text"),
        clean_text("source_of_funds").alias("source_of_funds"),
        clean_text("entered_by").alias("entered_by"),
    ).withColumns(
        {
            "date": parse_day_first_date("date_text"),
            "category": normalize_label("category_text"),
            "total_cost": parse_decimal("amount_text", 18, 2),
        }
    )


def classify_costs(raw: DataFrame) -> DataFrame:
    p = prepare_costs(raw)
    missing = (F.col("date_text").isNull() | F.col("item").isNull()
               | F.col("category_text").isNull() | F.col("amount_text").isNull())
    outcome, reason = _outcome([
        (missing, DROPPED, "missing_field"),
        (F.col("date").isNull(), REJECTED, "bad_date"),
        (F.col("total_cost").isNull(), REJECTED, "bad_amount"),
    ])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason, "year": F.year("date")})


def clean_costs(raw: DataFrame) -> DataFrame:
    """Typed costs ledger: row_id, date, item, category, total_cost, year."""
    return kept(classify_costs(raw), COSTS_COLUMNS)


# ---------------------------------------------------------------- sales

def prepare_sales(raw: DataFrame) -> DataFrame:
    """Headers normalised, every cell cleaned, numbers parsed, totals backfilled."""
    df = normalize_headers(raw, SALES_REQUIRED)
    optional = ("entered_at", "payment_status", "amount_paid", "transport_cost", "entered_by")
    cells = {c: clean_text(c) if c in df.columns else F.lit(None).cast("string")
             for c in (*SALES_REQUIRED, *optional)}
    p = df.select(
        _raw_struct(df),
        F.col("line_no").alias("row_id"),
        *[v.alias(k) for k, v in cells.items()],
    ).withColumnsRenamed({"sale_date": "date_text", "unit_price": "price_text",
                          "quantity": "quantity_text", "total_price": "total_text"})
    p = p.withColumns(
        {
            "date": parse_day_first_date("date_text"),
            "unit_price": parse_decimal("price_text", 18, 2),
            "quantity": parse_decimal("quantity_text", 18, 3),
            "entered_total": parse_decimal("total_text", 18, 2),
        }
    )
    product = F.bround(F.col("unit_price") * F.col("quantity"), 2).try_cast("decimal(18,2)")
    return p.withColumns(
        {
            "total_price": F.coalesce(F.col("entered_total"), product),
            "year": F.year("date"),
        }
    )


def _zero_or_null(c: str) -> Column:
    return F.coalesce(F.col(c) == 0, F.lit(True))


def classify_sales(raw: DataFrame) -> DataFrame:
    p = prepare_sales(raw)
    empty = F.col("date").isNull() & _zero_or_null("quantity") & _zero_or_null("total_price")
    outcome, reason = _outcome([(empty, DROPPED, "empty_line")])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason})


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed sales ledger: row_id, date, customer, size, unit, quantity, unit_price, total_price, year."""
    return kept(classify_sales(raw), SALES_COLUMNS)


# ---------------------------------------------------------------- cash

def prepare_cash(raw: DataFrame, date_column: str, with_reason: bool) -> DataFrame:
    cols = [
        _raw_struct(raw),
        F.col("line_no").alias("row_id"),
        clean_text("entered_at").alias("entered_at"),
        clean_text(date_column).alias("date_text"),
        clean_text("amount").alias("amount_text"),
        clean_text("entered_by").alias("entered_by"),
    ]
    if with_reason:
        cols.append(clean_text("reason").alias("reason_text"))
    p = raw.select(*cols)
    return p.withColumns(
        {"date": parse_day_first_date("date_text"), "amount": parse_decimal("amount_text", 18, 2)}
    )


def _classify_cash(raw: DataFrame, date_column: str, with_reason: bool) -> DataFrame:
    p = prepare_cash(raw, date_column, with_reason)
    all_null = F.col("date_text").isNull() & F.col("amount_text").isNull() & F.col("entered_by").isNull()
    if with_reason:
        all_null = all_null & F.col("reason_text").isNull()
    outcome, reason = _outcome([
        (all_null, DROPPED, "all_null"),
        (F.col("date_text").isNotNull() & F.col("date").isNull(), REJECTED, "bad_date"),
        (F.col("amount_text").isNotNull() & F.col("amount").isNull(), REJECTED, "bad_amount"),
    ])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason, "year": F.year("date")})


def classify_deposits(raw: DataFrame) -> DataFrame:
    return _classify_cash(raw, "deposit_date", with_reason=False)


def classify_withdrawals(raw: DataFrame) -> DataFrame:
    return _classify_cash(raw, "withdrawal_date", with_reason=True).withColumnRenamed(
        "reason_text", "reason")


def clean_deposits(raw: DataFrame) -> DataFrame:
    """Typed deposits ledger: row_id, date, amount, entered_by, year."""
    return kept(classify_deposits(raw), DEPOSITS_COLUMNS)


def clean_withdrawals(raw: DataFrame) -> DataFrame:
    """Typed withdrawals ledger: row_id, date, amount, reason, entered_by, year."""
    return kept(classify_withdrawals(raw), WITHDRAWALS_COLUMNS)


# ---------------------------------------------------------------- customers

def classify_customers(raw: DataFrame) -> DataFrame:
    df = normalize_headers(raw)
    df = conform_schema(df, CUSTOMER_COLUMNS)
    p = df.select(_raw_struct(df), *[clean_text(c).alias(c) for c in CUSTOMER_COLUMNS])
    outcome, reason = _outcome([(F.col("name").isNull(), DROPPED, "no_name")])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason}).withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in CUSTOMER_COLUMNS})


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer directory: name, location, contact_person, phone_number, email.

    Nameless rows drop; missing text is the empty string; repeated rows stay.
    """
    return kept(classify_customers(raw), CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- harvests

def weight(c: Column | str) -> Column:
    """A weight cell as kg, 0 when blank or not a plain number (commas are not removed)."""
    return F.coalesce(parse_decimal(c, 18, 3, strip_commas=False), F.lit(0).cast("decimal(18,3)"))


def classify_harvest_lines(raw: DataFrame) -> DataFrame:
    """Line-harvest rows with the nine lines as kg and the harvest total."""
    p = raw.select(
        _raw_struct(raw),
        F.col("line_no").alias("row_id"),
        clean_text("entered_at").alias("entered_at"),
        clean_text("harvest_date").alias("date_text"),
        *[weight(clean_text(c)).alias(c) for c in LINE_COLUMNS],
        weight(strip_units(clean_text("total"))).alias("total"),
        clean_text("customer").alias("customer"),
        clean_text("greenhouse").alias("greenhouse"),
    ).withColumn("date", parse_day_first_date("date_text"))
    outcome, reason = _outcome([(F.col("date_text").isNull(), DROPPED, "no_date")])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason})


def clean_harvest_lines(raw: DataFrame) -> DataFrame:
    """Wide line table: row_id, date, customer, greenhouse, line_1..line_9, total."""
    return kept(classify_harvest_lines(raw), LINE_TABLE_COLUMNS)


def lines_as_harvests(lines: DataFrame) -> DataFrame:
    """Line harvests as harvest events: the greenhouse is the structure."""
    return lines.select(
        F.lit("lines").alias("source"),
        F.col("row_id").cast("string").alias("source_key"),
        "date",
        "customer",
        F.col("greenhouse").alias("structure"),
        F.col("total").alias("quantity"),
        F.lit(None).cast("string").alias("entered_by"),
    )


def classify_legacy_harvests(submissions: DataFrame, structures: DataFrame) -> DataFrame:
    """Inner 1:N join of legacy submissions and their structure rows.

    Keys compare with SQL equality, so null keys never match; orphan
    structure rows drop out of the join.
    """
    subs = settle(submissions.select(
        clean_text("instance_id").alias("instance_id"),
        F.col("harvest_date").alias("raw_harvest_date"),
        F.col("client_name").alias("raw_client_name"),
        F.col("entered_by").alias("raw_entered_by"),
    ))
    items = settle(structures.select(
        clean_text("parent_key").alias("instance_id"),
        F.col("parent_key").alias("raw_parent_key"),
        F.col("structure_name").alias("raw_structure_name"),
        F.col("qty_small").alias("raw_qty_small"),
        F.col("qty_big").alias("raw_qty_big"),
    ))
    j = items.join(subs, "instance_id", "inner")
    p = j.select(
        F.struct(
            F.col("instance_id"),
            F.col("raw_harvest_date").alias("harvest_date"),
            F.col("raw_client_name").alias("client_name"),
            F.col("raw_entered_by").alias("entered_by"),
            F.col("raw_structure_name").alias("structure_name"),
            F.col("raw_qty_small").alias("qty_small"),
            F.col("raw_qty_big").alias("qty_big"),
        ).alias("raw"),
        F.lit("legacy").alias("source"),
        F.col("instance_id").alias("source_key"),
        clean_text("raw_harvest_date").alias("date_text"),
        clean_text("raw_client_name").alias("customer"),
        clean_text("raw_structure_name").alias("structure"),
        (weight(clean_text("raw_qty_small")) + weight(clean_text("raw_qty_big")))
        .cast("decimal(18,3)").alias("quantity"),
        clean_text("raw_entered_by").alias("entered_by"),
    ).withColumn("date", parse_day_first_date("date_text"))
    missing = (F.col("date_text").isNull() | F.col("customer").isNull()
               | F.col("structure").isNull() | F.col("entered_by").isNull())
    outcome, reason = _outcome([
        (missing, DROPPED, "missing_field"),
        (F.col("date").isNull(), REJECTED, "bad_date"),
    ])
    return p.withColumns({"outcome": outcome, "outcome_reason": reason})


def join_legacy_harvests(submissions: DataFrame, structures: DataFrame) -> DataFrame:
    """Legacy harvest events, one per joined structure row."""
    return kept(classify_legacy_harvests(submissions, structures), HARVEST_COLUMNS)


def union_harvests(legacy: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """UNION ALL of legacy events and line harvests; either side may be absent."""
    parts = [d.select(*HARVEST_COLUMNS) for d in (legacy, lines) if d is not None]
    if not parts:
        raise ValueError("no harvest source given")
    out = parts[0]
    for d in parts[1:]:
        out = out.unionByName(d)
    return out
