"""Batch intake jobs: validate submissions, stamp and append the accepted ones
to their ledger, and quarantine the rest with the first failed rule.

A submission is known by its content, line number included, and not by the file
that brings it.  Taking in the same export again adds nothing, wherever it is
saved, and an export with old and new lines adds the new ones.  A rejected entry
is judged anew each time, so it is accepted once its customer or funding source
is listed.  Every run's verdicts stay under ``verdicts/``.

``references`` is the folder of the customer book and the funding rules, by
default the submissions' own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import intake as V
from ledgerlens.plans import inputs
from ledgerlens.session import store_root
from ledgerlens.sources.store import append_batch, new_run_id, read_appended, read_table, write_version
from ledgerlens.vocab import DATE_FLOOR, today_local


def _submissions(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Numbered submissions, dealt out by line: new entries often stand in a few files,
    whose tasks would judge them all."""
    return inputs.raw(spark, source_dir, table).repartition("line_no")


def _append_new(entries: DataFrame, path: str, run: str, partition_by: tuple[str, ...] = (),
                copies: bool = False) -> None:
    """Append the entries whose content the table doesn't hold yet.

    Where lines have no number, equal ones are told apart only by how many there
    are: with ``copies``, those that go beyond the number held are added.
    """
    held = read_appended(entries.sparkSession, path)
    if held is not None:
        known = held.join(entries.select("entry_key"), "entry_key", "left_semi")
        if copies:
            one = entries.groupBy("entry_key").agg(F.count(F.lit(1)).alias("n"),
                                                   F.first(F.struct(*entries.columns)).alias("entry"))
            known = known.groupBy("entry_key").agg(F.count(F.lit(1)).alias("held"))
            more = F.col("n") - F.coalesce("held", F.lit(0))
            entries = (one.join(known, "entry_key", "left").where(more > 0)
                       .select("entry", F.explode(F.sequence(F.lit(1).cast("long"), more))).select("entry.*"))
        else:
            entries = entries.join(known.select("entry_key"), "entry_key", "left_anti")
    append_batch(entries, path, run, partition_by)


def _commit(validated: DataFrame, ledger: str, store: str | None, accepted_cols: list[str],
            result_cols: list[str], now: _dt.datetime | None, partition_by: tuple[str, ...] = ("year",),
            numbered: bool = True) -> DataFrame:
    """Write the verdicts, then add new accepted rows to the ledger and new
    rejected ones to quarantine; return the verdicts as written.

    The verdicts are written before anything is read from them, so each row is
    judged once.  A run cut short is completed by the next one.
    """
    spark, root, run = validated.sparkSession, store_root(validated.sparkSession, store), new_run_id()
    keyed = V.with_entry_key(validated)
    judged = read_table(spark, write_version(keyed, root, f"verdicts/{ledger}", run_id=run), keyed)
    accepted = V.stamp_audit(V.accepted(judged, accepted_cols), now)
    if "year" in partition_by:
        accepted = accepted.withColumn("year", F.year("date"))
    _append_new(accepted, f"{root}/ledgers/{ledger}", run, partition_by, not numbered)
    _append_new(V.rejected(judged), f"{root}/quarantine/{ledger}", run, (), not numbered)
    return judged.select(*result_cols)


def cost_entry_intake(spark: SparkSession, source_dir: str, today: _dt.date | None = None,
                      floor: _dt.date = DATE_FLOOR, store: str | None = None, now: _dt.datetime | None = None,
                      references: str | None = None) -> DataFrame:
    """Validate cost submissions and commit them; returns one row per submission."""
    validated = V.intake_costs(_submissions(spark, source_dir, "cost_entries"),
                               inputs.raw(spark, references or source_dir, "funding_rules"),
                               today or today_local(), floor)
    cols = ["row_id", "date", "item", "category", "total_cost", "source_of_funds", "entered_by"]
    return _commit(validated, "costs", store, cols, [*cols, "reject_reason"], now)


def sale_entry_intake(spark: SparkSession, source_dir: str, today: _dt.date | None = None,
                      floor: _dt.date = DATE_FLOOR, store: str | None = None, now: _dt.datetime | None = None,
                      references: str | None = None) -> DataFrame:
    """Validate sale submissions, derive totals and commit them."""
    validated = V.intake_sales(_submissions(spark, source_dir, "sale_entries"),
                               inputs.directory(spark, references or source_dir), today or today_local(), floor)
    cols = ["row_id", "date", "customer", "size", "unit", "quantity", "unit_price", "total_price",
            "amount_paid"]
    return _commit(validated, "sales", store, [*cols, "entered_by"], [*cols, "reject_reason"], now)


def deposit_entry_intake(spark: SparkSession, source_dir: str, today: _dt.date | None = None,
                         floor: _dt.date = DATE_FLOOR, store: str | None = None,
                         now: _dt.datetime | None = None) -> DataFrame:
    """Validate deposit submissions and commit them."""
    validated = V.intake_deposits(_submissions(spark, source_dir, "deposit_entries"), today or today_local(), floor)
    cols = ["row_id", "date", "amount", "entered_by"]
    return _commit(validated, "deposits", store, cols, [*cols, "reject_reason"], now)


def withdrawal_entry_intake(spark: SparkSession, source_dir: str, today: _dt.date | None = None,
                            floor: _dt.date = DATE_FLOOR, store: str | None = None,
                            now: _dt.datetime | None = None) -> DataFrame:
    """Validate withdrawal submissions and commit them."""
    validated = V.intake_withdrawals(_submissions(spark, source_dir, "withdrawal_entries"), today or today_local(), floor)
    cols = ["row_id", "date", "amount", "reason", "entered_by"]
    return _commit(validated, "withdrawals", store, cols, [*cols, "reject_reason"], now)


def harvest_entry_intake(spark: SparkSession, source_dir: str, today: _dt.date | None = None,
                         floor: _dt.date = DATE_FLOOR, store: str | None = None, now: _dt.datetime | None = None,
                         references: str | None = None) -> DataFrame:
    """Validate line-harvest submissions, derive totals and commit them."""
    validated = V.intake_harvests(_submissions(spark, source_dir, "greenhouse_harvests"),
                                  inputs.directory(spark, references or source_dir), today or today_local(), floor)
    cols = ["row_id", "date", "customer", "greenhouse", *[f"line_{i}" for i in range(1, 10)], "total"]
    return _commit(validated, "harvest_lines", store, cols, [*cols, "reject_reason"], now, ())


def customer_entry_intake(spark: SparkSession, source_dir: str, store: str | None = None,
                          now: _dt.datetime | None = None) -> DataFrame:
    """Validate new customer records and commit them to the directory.

    These records have no line number: a record sent twice in one export stands
    twice in the directory, and sending that export again adds neither.
    """
    cols = ["name", "location", "contact_person", "phone_number", "email"]
    return _commit(V.intake_customers(inputs.raw(spark, source_dir, "customer_book")), "customers", store, cols,
                   [*cols, "reject_reason"], now, (), numbered=False)
