"""Data-quality jobs over the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.numbers import parse_decimal, strip_units
from ledgerlens.functions.text import clean_text
from ledgerlens.operators import quality as Q
from ledgerlens.plans import inputs
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import LINE_COLUMNS


def ledger_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells that the entry forms' closed choices would refuse."""
    return Q.domain_violations(
        inputs.raw(spark, source_dir, "sale_entries"),
        inputs.raw(spark, source_dir, "cost_entries"),
        inputs.raw(spark, source_dir, "greenhouse_harvests"),
        inputs.directory(spark, source_dir),
        inputs.raw(spark, source_dir, "funding_rules"),
    )


def ledger_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept, dropped and rejected per raw ledger and reason."""
    def r(table: str) -> DataFrame:
        return inputs.raw(spark, source_dir, table)

    parts = [
        L.outcome_counts(L.classify_costs(r("cost_entries")), "cost_entries"),
        L.outcome_counts(L.classify_sales(r("sale_entries")), "sale_entries"),
        L.outcome_counts(L.classify_deposits(r("deposit_entries")), "deposit_entries"),
        L.outcome_counts(L.classify_withdrawals(r("withdrawal_entries")), "withdrawal_entries"),
        L.outcome_counts(L.classify_customers(r("customer_book")), "customer_book"),
        L.outcome_counts(L.classify_harvest_lines(r("greenhouse_harvests")), "greenhouse_harvests"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LEDGER_TABLES = ("sale_entries", "cost_entries", "deposit_entries", "withdrawal_entries",
                 "greenhouse_harvests")


def duplicate_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of re-pasted export lines per ledger."""
    return Q.duplicate_groups({t: inputs.raw(spark, source_dir, t) for t in LEDGER_TABLES})


def late_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and future-dated entries per ledger and business month."""
    return Q.late_entries({t: inputs.raw(spark, source_dir, t) for t in LEDGER_TABLES})


def unreadable_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts that no report counts because their cell can't be read, with a
    suggested correction."""
    def money(*columns: str) -> dict:
        return {c: parse_decimal(clean_text(c), 18, 2) for c in columns}

    kilograms = {c: parse_decimal(clean_text(c), 18, 3, strip_commas=False) for c in LINE_COLUMNS}
    kilograms["total"] = parse_decimal(strip_units(clean_text("total")), 18, 3, strip_commas=False)
    readings = {
        "sale_entries": money("unit_price", "total_price", "amount_paid") | {
            "quantity": parse_decimal(clean_text("quantity"), 18, 3)},
        "cost_entries": money("total_cost"), "deposit_entries": money("amount"), "withdrawal_entries": money("amount"),
        "greenhouse_harvests": kilograms}
    tables = {t: inputs.raw(spark, source_dir, t) for t in readings}
    tables["greenhouse_harvests"] = tables["greenhouse_harvests"].where(clean_text("harvest_date").isNotNull())
    return reduce(DataFrame.unionByName, (Q.unreadable_cells(tables[t], t, r) for t, r in readings.items()))


def total_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and harvests whose stated total differs from their parts: typing
    errors, discounts and missing kilograms."""
    sales = L.kept(L.classify_sales(inputs.raw(spark, source_dir, "sale_entries")),
                   ("row_id", "entered_total", "unit_price", "quantity"))
    return Q.total_mismatches(sales, inputs.harvest_lines(spark, source_dir))
