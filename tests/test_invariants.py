"""Laws the jobs must keep on real-sized inputs."""

from pyspark.sql import functions as F

from ledgerlens.operators import customers as U
from ledgerlens.plans import inputs, intake, quality, sales
from ledgerlens.sources.raw import scan_ledger


def test_quality_summary_accounts_for_every_row(spark, sf001):
    summary = quality.ledger_quality_summary(spark, sf001)
    for r in summary.groupBy("table_name").agg(F.sum("rows").alias("n")).collect():
        assert r.n == scan_ledger(spark, sf001, r.table_name).count(), r.table_name


def test_intake_keeps_every_submission(spark, sf001, store):
    validated = intake.deposit_entry_intake(spark, sf001, store=store)
    accepted = validated.where(F.col("reject_reason").isNull()).count()
    rejected = validated.where(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == scan_ledger(spark, sf001, "deposit_entries").count()
    assert spark.read.parquet(f"{store}/ledgers/deposits").count() == accepted
    assert spark.read.parquet(f"{store}/quarantine/deposits").count() == rejected


def test_intake_appends_a_batch_once(spark, sf001, store):
    intake.withdrawal_entry_intake(spark, sf001, store=store)
    first = spark.read.parquet(f"{store}/ledgers/withdrawals").count()
    intake.withdrawal_entry_intake(spark, sf001, store=store)
    assert spark.read.parquet(f"{store}/ledgers/withdrawals").count() == first


def test_monthly_revenue_plus_undated_is_total(spark, sf001):
    ledger = inputs.sales(spark, sf001)
    monthly = sales.revenue_by_month(spark, sf001).agg(F.sum("revenue")).first()[0]
    undated = ledger.where(F.col("date").isNull()).agg(F.coalesce(F.sum("total_price"), F.lit(0))).first()[0]
    total = sales.sales_overview(spark, sf001).first().revenue
    assert monthly + undated == total


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ledger = inputs.sales(spark, sf001)
    a = sorted(map(tuple, U.customer_summary(ledger).collect()))
    b = sorted(map(tuple, U.customer_summary(ledger.repartition(3, "row_id")).collect()))
    c = sorted(map(tuple, U.customer_summary(ledger.repartition(13)).collect()))
    assert a == b == c


def test_statement_numbers_are_gapless(spark, sf001):
    from ledgerlens.plans import customers

    st = customers.customer_statement(spark, sf001)
    bad = st.groupBy("customer").agg(F.count(F.lit(1)).alias("n"), F.max("line_number").alias("m"),
                                     F.count_distinct("line_number").alias("d")) \
        .where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d")))
    assert bad.count() == 0


def test_intake_stamp_is_local_time(spark, store):
    import datetime as dt

    from ledgerlens.operators.intake import stamp_audit

    df = spark.createDataFrame([(1,)], "row_id long")
    now = dt.datetime(2024, 3, 5, 21, 30, 15, tzinfo=dt.timezone.utc)
    row = stamp_audit(df, now, user="Ayo").first()
    assert (row.entered_at, row.entered_by) == ("06-Mar-2024 00:30:15 EAT", "Ayo")


def test_cohort_offset_zero_is_whole_cohort(spark, sf001):
    from ledgerlens.plans import customers

    ret = customers.customer_cohort_retention(spark, sf001)
    zero = ret.where(F.col("month_offset") == 0)
    assert zero.where(F.col("active") != F.col("cohort_size")).count() == 0
    assert zero.agg(F.sum("cohort_size")).first()[0] == sales.sales_overview(spark, sf001).first().customers - \
        inputs.sales(spark, sf001).where(F.col("date").isNull() & F.col("customer").isNotNull()).select(
            "customer").subtract(inputs.sales(spark, sf001).where(F.col("date").isNotNull()).select("customer")).count()
