"""Copies of all tables that outsiders may see."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.privacy import hide_names, pseudonym
from ledgerlens.plans import inputs
from ledgerlens.session import staged, store_root, temporary_tables
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.store import new_run_id, read_table, write_version

PEOPLE = ("customer", "client_name", "name", "entered_by")
PRIVATE = ("contact_person", "phone_number", "email", "unnamed_5")
NARRATIVES = ("item", "reason")


def shareable_ledgers(spark: SparkSession, source_dir: str, secret: str, store: str | None = None) -> DataFrame:
    """Write a copy of every raw table in which customers and users have pseudonyms
    and other personal data is gone; all other cells stay as stored.

    The same ``secret`` gives the same pseudonyms in every run.  Returns the
    customer and the user of every numbered row as they stand in the copies.
    """
    root, run = f"{store_root(spark, store)}/shareable", new_run_id()
    tables = {t: inputs.raw(spark, source_dir, t) for t in RAW_SCHEMAS}
    with temporary_tables():  # the list of names goes once the copies are written
        return _write_copies(spark, tables, secret, root, run)


def _people(df: DataFrame) -> DataFrame:
    """The customers and users of one table, read in a single scan."""
    return df.select(F.explode(F.array(*[F.col(c) for c in PEOPLE if c in df.columns])).alias("name")).distinct()


def _write_copies(spark: SparkSession, tables: dict[str, DataFrame], secret: str, root: str, run: str) -> DataFrame:
    names = staged(reduce(DataFrame.union, (_people(df) for df in tables.values() if {*PEOPLE} & {*df.columns})).distinct(),
                   "names")
    rows = []
    for table, df in tables.items():
        columns = df.columns
        for c in NARRATIVES:
            df = hide_names(df, c, names, secret) if c in columns else df
        df = df.select(*[(pseudonym(c, secret) if c in PEOPLE else F.lit(None).cast("string") if c in PRIVATE else F.col(c))
                         .alias(c) for c in columns])
        copy = read_table(spark, write_version(df, root, table, run_id=run), df)
        key = next((c for c in ("line_no", "instance_id") if c in columns), None)
        if key:
            people = {"customer": next((c for c in ("customer", "client_name") if c in columns), None),
                      "entered_by": "entered_by" if "entered_by" in columns else None}
            rows.append(copy.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                                    *[(F.col(c) if c else F.lit(None).cast("string")).alias(out) for out, c in people.items()]))
    return reduce(DataFrame.unionByName, rows)
