"""Raw export schemas and scans.

Every raw cell is a nullable string holding the text as typed; only the
export line number is numeric.  Scans never infer types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.vocab import HARVEST_LINES


def _schema(columns: Sequence[str], line_no: bool = True) -> StructType:
    fields = [StructField("line_no", LongType(), True)] if line_no else []
    fields += [StructField(c, StringType(), True) for c in columns]
    return StructType(fields)


LINE_COLUMNS = tuple(f"line_{i}" for i in range(1, HARVEST_LINES + 1))

RAW_SCHEMAS: dict[str, StructType] = {
    "sale_entries": _schema(
        ["entered_at", "sale_date", "customer", "size", "unit", "unit_price", "quantity",
         "total_price", "payment_status", "amount_paid", "transport_cost", "entered_by"]
    ),
    "cost_entries": _schema(
        ["entered_at", "cost_date", "item", "category", "total_cost", "source_of_funds", "entered_by"]
    ),
    "deposit_entries": _schema(["entered_at", "deposit_date", "amount", "entered_by"]),
    "withdrawal_entries": _schema(["entered_at", "withdrawal_date", "amount", "reason", "entered_by"]),
    "customer_book": _schema(
        ["name", "location", "contact_person", "phone_number", "email"], line_no=False
    ),
    "harvest_submissions": _schema(
        ["instance_id", "harvest_date", "client_name", "entered_by"], line_no=False
    ),
    "harvest_structures": _schema(
        ["parent_key", "structure_name", "qty_small", "qty_big"], line_no=False
    ),
    "greenhouse_harvests": _schema(
        ["entered_at", "harvest_date", *LINE_COLUMNS, "total", "customer", "greenhouse"]
    ),
    "funding_rules": _schema(["entered_by", "source_of_funds"], line_no=False),
}

# Tables whose absence means "no rows yet" rather than an error.
OPTIONAL_TABLES = frozenset(
    {"harvest_submissions", "harvest_structures", "greenhouse_harvests"}
)


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[table])


#: Setting that spreads every raw scan over so many tasks.  It helps exports written as
#: one Parquet row group, which a single task would read and clean; unset, scans stay as they are.
SCAN_TASKS_KEY = "ledgerlens.scan.tasks"


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Text exports of a spreadsheet, every cell a string.

    Cells can span lines, so a file is read by one task; a large export is best
    saved in several files.
    """
    return spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', mode="PERMISSIVE").csv(path)


def scan_ledger(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet",
                optional: bool | None = None) -> DataFrame:
    """Read one raw export as all-string columns.

    ``fmt`` is ``parquet`` or ``csv`` (header row, no type inference; quoted cells
    may hold commas, doubled quotes and line breaks, as spreadsheets write them).
    An absent optional source is an empty table; any other read error propagates.
    """
    optional = table in OPTIONAL_TABLES if optional is None else optional
    path = table_path(source_dir, table, fmt)
    try:
        if fmt == "csv":
            df = read_sheet(spark, path)
            if "line_no" in df.columns:
                df = df.withColumn("line_no", F.col("line_no").cast("bigint"))
        else:
            df = spark.read.parquet(path)
    except AnalysisException as exc:
        if optional and "PATH_NOT_FOUND" in str(exc):
            return empty_table(spark, table)
        raise
    tasks = spark.conf.get(SCAN_TASKS_KEY, None)
    return df.repartition(int(tasks)) if tasks else df


def normalize_headers(df: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Trim and lower-case headers, turning inner spaces into underscores.

    Raises ``ValueError`` naming every required column that is absent.
    """
    names = ["_".join(c.strip().lower().split()) for c in df.columns]
    out = df.toDF(*names)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return out


def map_positional_columns(df: DataFrame, first_line: str = "line_1") -> DataFrame:
    """Name the blank headers of a line-harvest sheet export by position.

    The export labels only the first growing line; Spark reads the blank
    headers after it as ``_c<position>``.  The eight blank columns after the
    first line are lines 2-9 and the ninth is the total.  The first line is
    the column named ``first_line`` or, failing that, the third column, as in
    the sheet itself.  Named columns pass through.
    """
    cols = df.columns
    start = cols.index(first_line) if first_line in cols else 2
    renames = {}
    for offset in range(1, HARVEST_LINES + 1):
        pos = start + offset
        if pos < len(cols) and cols[pos] == f"_c{pos}":
            renames[cols[pos]] = f"line_{offset + 1}" if offset < HARVEST_LINES else "total"
    return df.withColumnsRenamed(renames)


#: Headings of the line-harvest sheet, without regard to case, and the columns they name.
SHEET_HEADINGS = {"timestamp": "entered_at", "date of harvest": "harvest_date", "customer/destination": "customer",
                  "greenhouse": "greenhouse"}


def name_harvest_sheet(sheet: DataFrame) -> DataFrame:
    """The line-harvest sheet with its raw column names: headings by their text,
    the first growing line by standing third, and the blank ones after it by position."""
    named = sheet.withColumnsRenamed({c: SHEET_HEADINGS[c.strip().lower()] for c in sheet.columns
                                      if c.strip().lower() in SHEET_HEADINGS})
    named = map_positional_columns(named.withColumnRenamed(named.columns[2], "line_1"))
    return conform_schema(normalize_headers(named, ("harvest_date", *LINE_COLUMNS, "total")),
                          [f.name for f in RAW_SCHEMAS["greenhouse_harvests"].fields])


def conform_schema(df: DataFrame, columns: Sequence[str], default: object = None) -> DataFrame:
    """Keep exactly ``columns`` in that order, adding absent ones as ``default``."""
    lit = F.lit(default).cast("string")
    return df.select(*[(F.col(c) if c in df.columns else lit).alias(c) for c in columns])
