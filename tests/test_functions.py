"""Column functions on hand-picked cells, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (clean_text, count_label, date_text, kg_text, money_text, normalize_label, parse_day_first_date,
                                  parse_decimal, parse_entry_stamp_date, short_label, strip_units)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_clean_text(spark):
    values = ["  Acme ", "", "   ", "nan", "NaN", None, "\tx y\n", "nanny"]
    assert one_column(spark, values, clean_text) == ["Acme", None, None, None, None, None, "x y", "nanny"]


@pytest.mark.parametrize("cell,expected", [
    ("05/03/24", dt.date(2024, 3, 5)),
    ("6/3/2024", dt.date(2024, 3, 6)),
    ("20/04/24", dt.date(2024, 4, 20)),
    ("05/Mar/2024", dt.date(2024, 3, 5)),
    ("5/mar/2024", dt.date(2024, 3, 5)),
    ("15/JAN/2023", dt.date(2023, 1, 15)),
    ("01/01/95", dt.date(1995, 1, 1)),
    ("01/01/69", dt.date(1969, 1, 1)),
    ("01/01/68", dt.date(2068, 1, 1)),
    ("29/02/24", dt.date(2024, 2, 29)),
    ("31/02/24", None),
    ("29/02/23", None),
    ("00/01/24", None),
    ("05/13/24", None),
    ("05/Mar/24", None),
    ("05-03-2024", None),
    ("soon", None),
    ("2024", None),
    ("5/3/024", None),
    (None, None),
])
def test_parse_day_first_date(spark, cell, expected):
    assert one_column(spark, [cell], parse_day_first_date) == [expected]


def test_parse_decimal(spark):
    values = ["1,250,000", ".50", "12.", "-3", "1.2m", "see receipt", "12.5 kg", "n/a", "-", None, "1e5"]
    got = one_column(spark, values, lambda c: parse_decimal(c, 18, 2))
    assert got == [Decimal("1250000.00"), Decimal("0.50"), Decimal("12.00"), Decimal("-3.00"),
                   None, None, None, None, None, None, None]


def test_parse_decimal_keeps_commas_when_asked(spark):
    got = one_column(spark, ["1,250", "40"], lambda c: parse_decimal(c, 18, 3, strip_commas=False))
    assert got == [None, Decimal("40.000")]


def test_strip_units(spark):
    values = ["182.9 KGS", "26KG", "40 kgs", "1,250", "10 Kg"]
    assert one_column(spark, values, strip_units) == ["182.9", "26", "40", "1,250", "10"]


def test_normalize_label(spark):
    values = ["farm_labour", "farm labour", "Farm Labour", "FARM_LABOUR", "irrigation_&_water", "Soil & Compost"]
    assert one_column(spark, values, normalize_label) == [
        "Farm Labour", "Farm Labour", "Farm Labour", "Farm Labour", "Irrigation & Water", "Soil & Compost"]


def test_entry_stamp_date(spark):
    values = ["05-Mar-2024 10:11:12 EAT", "31-Feb-2024 10:11:12 EAT", "05-Mar-2024 10:11 EAT", None]
    assert one_column(spark, values, parse_entry_stamp_date) == [dt.date(2024, 3, 5), None, None, None]


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 5), Decimal("2.50"), Decimal("0.250"), "A customer with a long name"),
         (None, None, None, "Short"),
         (dt.date(2024, 12, 25), Decimal("1234567.50"), Decimal("1234.550"), "x" * 20)],
        "d date, money decimal(18,2), kg decimal(18,3), name string")
    rows = df.select(date_text("d"), money_text("money"), kg_text("kg"), short_label("name")).collect()
    assert [tuple(r) for r in rows] == [
        ("05/Mar/2024", "2", "0.2", "A customer with a lo..."),
        ("", "0", "0", "Short"),
        ("25/Dec/2024", "1,234,568", "1,234.6", "x" * 20),
    ]


def test_count_label(spark):
    got = one_column(spark, ["0", "1", "3"], lambda c: count_label(c.cast("int"), "line item"))
    assert got == ["0 line items", "1 line item", "3 line items"]
