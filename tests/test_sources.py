"""Scans of sheet exports: CSV headers, blank header names, conformed columns."""

import datetime as dt

import pytest

from ledgerlens.operators import filters
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import conform_schema, map_positional_columns, normalize_headers, scan_ledger


def test_csv_export_with_blank_line_headers(spark, tmp_path):
    # A made-up line-harvest sheet export: only the first line and the text columns are named.
    header = "line_no,Timestamp,harvest_date,line_1," + ",".join([""] * 9) + ",customer,greenhouse"
    row = "1,,10/03/24,10," + ",".join(["2"] * 8) + ",26 KG,Acme,Block A"
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "greenhouse_harvests.csv").write_text(header + "\n" + row + "\n")
    raw = map_positional_columns(scan_ledger(spark, str(folder), "greenhouse_harvests", fmt="csv"))
    assert {f"line_{i}" for i in range(1, 10)} <= set(raw.columns) and "total" in raw.columns
    raw = raw.withColumnRenamed("Timestamp", "entered_at")
    lines = L.clean_harvest_lines(raw).first()
    assert lines.line_9 == 2 and lines.total == 26 and lines.date == dt.date(2024, 3, 10)


def test_absent_optional_source_is_empty(spark, tmp_path):
    assert scan_ledger(spark, str(tmp_path), "harvest_submissions").count() == 0
    with pytest.raises(Exception):
        scan_ledger(spark, str(tmp_path), "sale_entries").count()


def test_headers_are_normalised_and_required(spark):
    df = spark.createDataFrame([("1", "x")], "` Sale Date ` string, `Customer` string")
    assert normalize_headers(df).columns == ["sale_date", "customer"]
    with pytest.raises(ValueError, match="unit_price"):
        normalize_headers(df, ["sale_date", "unit_price"])


def test_conform_schema_adds_and_drops(spark):
    df = spark.createDataFrame([("Acme", "x")], "name string, unnamed_5 string")
    out = conform_schema(df, ["name", "email"])
    assert out.columns == ["name", "email"] and out.first().email is None


def test_customer_book_without_email_column(spark):
    # A made-up directory export lacking the email column.
    raw = spark.createDataFrame([(" Acme ", "Town", "Ann", "555", "x"), ("nan", "T", "B", "1", None)],
                                "Name string, Location string, `Contact Person` string, `Phone Number` string, "
                                "junk string")
    rows = L.clean_customers(raw).collect()
    assert [tuple(r) for r in rows] == [("Acme", "Town", "Ann", "555", "")]


def test_filter_errors(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "date date")
    with pytest.raises(filters.InvalidDateRange):
        filters.filter_date_range(df, None, dt.date(2024, 1, 1))
    with pytest.raises(filters.InvalidDateRange):
        filters.filter_date_range(df, dt.date(2024, 2, 1), dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        filters.filter_months(df, ["Smarch"])
    assert filters.filter_months(df, ["march"]).count() == 1
    assert filters.filter_months(df, []).count() == 1
    assert filters.filter_years(df.union(spark.createDataFrame([(None,)], "date date")), [2024]).count() == 1


def test_sales_export_missing_a_required_column_fails(spark):
    raw = spark.createDataFrame([(1, "05/03/24")], "line_no long, sale_date string")
    with pytest.raises(ValueError, match="customer"):
        L.clean_sales(raw)
