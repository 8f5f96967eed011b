"""Column expressions shared by every ledger job.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from ledgerlens.functions.text import clean_text, clean_columns, name_key
from ledgerlens.functions.dates import parse_day_first_date, parse_entry_stamp_date
from ledgerlens.functions.numbers import parse_decimal, parse_whole_number, strip_units
from ledgerlens.functions.labels import normalize_label
from ledgerlens.functions.calendar import (
    add_calendar_columns,
    month_name,
    year_month,
)
from ledgerlens.functions.formatting import (
    count_label,
    date_text,
    money_text,
    kg_text,
    short_label,
)

__all__ = [
    "clean_text",
    "clean_columns",
    "name_key",
    "parse_day_first_date",
    "parse_entry_stamp_date",
    "parse_decimal",
    "parse_whole_number",
    "strip_units",
    "normalize_label",
    "add_calendar_columns",
    "month_name",
    "year_month",
    "count_label",
    "date_text",
    "money_text",
    "kg_text",
    "short_label",
]
