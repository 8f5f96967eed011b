"""Sinks: typed round trips, idempotent appends and keyed merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ingest, inputs, intake, loads
from ledgerlens.sources import store as store_module
from ledgerlens.sources.store import append_batch, merge_by_key, read_appended, read_merged
from tests.compare import normalise
from tests.rows import write_raw


def test_load_round_trip(spark, sf001, store):
    written = loads.sales_ledger_load(spark, sf001, store)
    assert written.schema == inputs.sales(spark, sf001).schema
    assert normalise(map(tuple, written.collect())) == normalise(map(tuple, inputs.sales(spark, sf001).collect()))
    years = {r.year for r in spark.read.parquet(f"{store}/sales").select("year").distinct().collect()}
    assert 2024 in years


def test_loads_never_replace_an_earlier_run(spark, sf001, store):
    loads.deposits_ledger_load(spark, sf001, store)
    loads.deposits_ledger_load(spark, sf001, store)
    assert spark.read.parquet(f"{store}/deposits").select("run").distinct().count() == 2


def test_append_batch_is_idempotent(spark, store):
    df = spark.range(5).withColumn("year", F.lit(2024))
    assert append_batch(df, f"{store}/t", "b1", ("year",))
    assert not append_batch(df, f"{store}/t", "b1", ("year",))
    assert append_batch(df, f"{store}/t", "b2", ("year",))
    assert spark.read.parquet(f"{store}/t").count() == 10


def cut_short(monkeypatch, writer_name: str):
    """Make the next write of a record fail, as if the job was killed just before it."""
    def fail(*_):
        raise RuntimeError("killed")

    monkeypatch.setattr(store_module, writer_name, fail)


def test_append_cut_short_is_repeated_in_full(spark, store, monkeypatch):
    df = spark.range(10).withColumn("year", F.lit(2024))
    append_batch(df.where("id < 2"), f"{store}/t", "b0", ("year",))
    with monkeypatch.context() as m:
        cut_short(m, "_record")
        with pytest.raises(RuntimeError):  # 4 of the batch's 10 rows are written, and no record
            append_batch(df.where("id < 4"), f"{store}/t", "b1", ("year",))
    assert read_appended(spark, f"{store}/t").count() == 2
    assert append_batch(df, f"{store}/t", "b1", ("year",))
    got = read_appended(spark, f"{store}/t").groupBy("batch_id").agg(F.count_distinct("id"), F.count("id")).collect()
    assert sorted(map(tuple, got)) == [("b0", 2, 2), ("b1", 10, 10)]


def test_merge_cut_short_changes_nothing(spark, store, monkeypatch):
    # made-up ledger rows
    schema = "row_id string, amount int, year int"
    spark.createDataFrame([("a", 1, 2023), ("b", 2, None)], schema).write.partitionBy("year").parquet(f"{store}/m")
    batch = spark.createDataFrame([("b", 7, 2023), ("c", 3, None)], schema)
    with monkeypatch.context() as m:
        cut_short(m, "_record")
        with pytest.raises(RuntimeError):
            merge_by_key(batch, f"{store}/m", "row_id", "year")
    got = read_merged(spark, f"{store}/m", batch.schema, "year").collect()
    assert sorted(r.row_id for r in got) == ["a", "b"]
    got = merge_by_key(batch, f"{store}/m", "row_id", "year").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 2023), ("b", 7, 2023), ("c", 3, None)]


def test_merge_replaces_and_is_repeatable(spark, sf001, store):
    sales = inputs.sales(spark, sf001)
    existing = sales.where((F.col("date") < F.lit(dt.date(2025, 1, 1))) | F.col("date").isNull())
    batch = sales.where(F.col("date") >= F.lit(dt.date(2024, 12, 1)))
    ledger = f"{store}/ledger"
    existing.write.partitionBy("year").parquet(ledger)
    once = ingest.sales_ledger_merge(spark, batch, ledger)
    expected = normalise(map(tuple, sales.collect()))
    assert normalise(map(tuple, once.collect())) == expected
    twice = ingest.sales_ledger_merge(spark, batch, ledger)
    assert normalise(map(tuple, twice.collect())) == expected


def test_merge_moves_the_only_row_of_a_partition(spark, store):
    # made-up ledger rows
    schema = "row_id string, amount int, year int"
    spark.createDataFrame([("a", 1, 2023), ("b", 2, 2024)], schema).write.partitionBy("year").parquet(f"{store}/m")
    batch = spark.createDataFrame([("a", 5, 2024), ("a", 3, 2024)], schema)
    for _ in range(2):
        merge_by_key(batch, f"{store}/m", "row_id", "year")
        got = read_merged(spark, f"{store}/m", batch.schema, "year").collect()
        assert sorted(map(tuple, got)) == [("a", 5, 2024), ("b", 2, 2024)]


def test_new_export_at_a_known_path_is_appended(spark, sf001, tmp_path, store):
    deposits = spark.read.parquet(f"{sf001}/deposit_entries.parquet").orderBy("line_no")
    accepted = 0
    for low in (0, 40):
        path = f"{tmp_path}/deposit_entries.parquet"
        deposits.where((F.col("line_no") > low) & (F.col("line_no") <= low + 40)).write.mode("overwrite").parquet(path)
        for _ in range(2):
            verdicts = intake.deposit_entry_intake(spark, str(tmp_path), today=dt.date(2025, 12, 31), store=store)
            now = verdicts.where("reject_reason is null").count()
        accepted += now
        assert spark.read.parquet(f"{store}/ledgers/deposits").count() == accepted


def test_only_new_entries_of_an_export_are_added(spark, sf001, tmp_path, store):
    deposits = spark.read.parquet(f"{sf001}/deposit_entries.parquet")
    today = dt.date(2025, 12, 31)
    for name, last in (("monday", 30), ("tuesday", 30), ("wednesday", 80)):  # the second export repeats the first
        deposits.where(F.col("line_no") <= last).write.parquet(f"{tmp_path}/{name}/deposit_entries.parquet")
        verdicts = intake.deposit_entry_intake(spark, f"{tmp_path}/{name}", today=today, store=store).collect()
        held = read_appended(spark, f"{store}/ledgers/deposits").select("row_id").collect()
        refused = read_appended(spark, f"{store}/quarantine/deposits").select("line_no").collect()
        assert sorted(r.row_id for r in held) == sorted(r.row_id for r in verdicts if r.reject_reason is None)
        assert sorted(r.line_no for r in refused) == sorted(r.row_id for r in verdicts if r.reject_reason)


def test_repeated_customer_records_are_counted(spark, tmp_path, store):
    # made-up customers; the first is entered twice
    schema = "name string, location string, contact_person string, phone_number string, email string"
    one, two = ("Ann", "Town", "A", "1", None), ("Bob", "Town", "B", "2", None)
    for day, rows in enumerate(([one, one], [one, one], [two, one, one, one])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{day}/customer_book.parquet")
        intake.customer_entry_intake(spark, f"{tmp_path}/{day}", store=store)
        held = read_appended(spark, f"{store}/ledgers/customers").select("name").collect()
        assert sorted(r.name for r in held) == sorted(r[0] for r in rows)


def test_rejected_entry_is_accepted_once_its_source_is_listed(spark, tmp_path, store):
    # a made-up cost entry
    cost = {"cost_date": "05/03/24", "item": "fuel", "category": "Fuel & Power", "total_cost": "100",
            "source_of_funds": "Bank", "entered_by": "Ayo"}
    for day, rules in enumerate(([], [{"entered_by": "Ayo", "source_of_funds": "Bank"}])):
        folder = write_raw(spark, f"{tmp_path}/{day}", {"cost_entries": [cost], "funding_rules": rules})
        intake.cost_entry_intake(spark, folder, today=dt.date(2025, 12, 31), store=store)
        held = read_appended(spark, f"{store}/ledgers/costs")
        assert (held.count() if held is not None else 0) == day


def test_rows_are_dealt_out_before_they_are_sorted_by_key(spark):
    plan = store_module._greatest_rows(spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string"), "k")
    assert [tuple(r) for r in plan.collect()] == [(1, "b")]
    text = plan._jdf.queryExecution().sparkPlan().toString()
    assert text.rindex("Exchange") > text.rindex("Aggregate")  # plans are printed from their end


def test_submissions_of_one_file_are_judged_by_several_tasks(spark, tmp_path, store):
    # made-up sales lines
    sales = [dict(sale_date="05/03/24", customer="Ayo", size="big", unit="kg", unit_price="10", quantity=str(n + 1)) for n in range(40)]
    folder = write_raw(spark, str(tmp_path / "raw"), {"sale_entries": sales, "customer_book": [dict(name="Ayo")]})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins shares as small as these
    try:
        judged = intake.sale_entry_intake(spark, folder, dt.date(2024, 12, 31), store=store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert judged.where("reject_reason IS NULL").count() == 40
    assert len(judged.inputFiles()) > 1
