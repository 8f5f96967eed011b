"""Physical plan checks: no Python in the report path, filters and columns
pushed to the scan, no single-task window over a ledger."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import costs as C
from ledgerlens.operators import filters, intake
from ledgerlens.plans import costs, customers, harvests, loads, quality, sales


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [costs.cost_kpis, sales.sales_kpis, customers.customer_summary,
                                 harvests.harvest_daily, costs.cost_statement, sales.sales_register])
def test_no_python_udf(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_date_filters_reach_the_scan(spark, sf001, store):
    ledger = loads.costs_ledger_load(spark, sf001, store)
    p = plan(filters.filter_date_range(ledger, dt.date(2024, 3, 5), dt.date(2024, 11, 30)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-03-05)" in p
    y = plan(filters.filter_years(ledger, [2023]))
    assert "GreaterThanOrEqual(date,2023-01-01)" in y


def test_column_pruning(spark, sf001, store):
    ledger = loads.costs_ledger_load(spark, sf001, store)
    p = plan(C.cost_by_category(ledger))
    assert "ReadSchema: struct<category:string,total_cost:decimal(18,2)>" in p


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    p = plan(costs.cost_by_category(spark, sf001))
    assert "entered_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_statements_do_not_use_one_task(spark, sf001):
    numbered = costs.cost_statement(spark, sf001)
    assert "SinglePartition" not in plan(numbered)


def test_one_group_is_numbered_in_many_tasks(spark, monkeypatch):
    from ledgerlens.operators import numbering

    monkeypatch.setattr(numbering, "UNDATED_ROWS", 100)
    # Half of the rows are undated; later ids have later dates.
    ledger = spark.range(0, 10000).select(
        F.lit("one").alias("g"), F.col("id").alias("row_id"),
        F.when(F.col("id") >= 5000, F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 100).cast("int"))).alias("date"))
    numbered = numbering.number_rows(ledger, "n", [F.col("date").desc_nulls_last(), F.col("row_id").desc()],
                                     numbering.newest_first(), partition_by=["g"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert len(numbered.groupBy(F.spark_partition_id()).count().collect()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = numbered.select("row_id", "n").collect()
    assert len(rows) == 10000 and all(r.n == 10000 - r.row_id for r in rows)


def test_building_a_statement_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("numbering", "numbering")
    ledger = spark.createDataFrame([(1, dt.date(2024, 1, 1), "x", "c", 1)],
                                   "row_id long, date date, item string, category string, total_cost int")
    C.cost_statement(ledger)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("numbering")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _report_jobs():
    import inspect

    from ledgerlens.plans import analytics, cash, quality

    jobs = []
    for module in (costs, sales, customers, harvests, cash, quality, analytics):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs.append(pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}"))
    return jobs


@pytest.mark.parametrize("job", _report_jobs())
def test_no_nested_loop_or_cartesian_join(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


@pytest.fixture()
def small_skew(spark):
    """No broadcasts, and thresholds at which a few rows of one key count as skew."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0", "ledgerlens.scan.tasks": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return plan(df).split("Initial Plan")[0]


def test_domain_check_scans_each_ledger_once_and_splits_a_hot_customer(spark, sf001, small_skew):
    p = final_plan(quality.ledger_domain_violations(spark, sf001))
    for ledger in ("sale_entries", "cost_entries", "greenhouse_harvests"):
        assert p.count(f"/{ledger}.parquet") == 1
    assert "skew=true" in p


def test_intake_splits_a_hot_customer(spark, small_skew):
    entries = spark.range(0, 20000, 1, 8).select(
        "id", F.when(F.col("id") % 3 > 0, "Ann").otherwise(F.concat(F.lit("c"), "id")).alias("customer"))
    book = spark.createDataFrame([("Ann",), ("Ann",), ("c3",)], "customer string")
    flagged = intake._flag_members(entries, book, ["customer"], "known")
    assert "skew=true" in final_plan(flagged)
    assert flagged.count() == 20000 and flagged.where("known").count() == 13334
