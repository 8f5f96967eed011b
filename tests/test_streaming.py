"""Streaming jobs over made-up files that arrive in two rounds with a restart."""

from decimal import Decimal

from ledgerlens.streaming import jobs as S
from tests.rows import raw_table


def stage(spark, table, rows, folder, first_line):
    df = raw_table(spark, table, rows)
    from pyspark.sql import functions as F

    df.withColumn("line_no", F.col("line_no") + first_line - 1).coalesce(1).write.parquet(folder)


def test_monthly_revenue_updates_a_late_month_after_restart(spark, tmp_path):
    base = str(tmp_path)
    # Made-up sales lines; the second round holds a line entered late for March.
    stage(spark, "sale_entries", [dict(sale_date="05/03/24", quantity="1", total_price="100"),
                                  dict(sale_date="05/04/24", quantity="2", total_price="200")],
          f"{base}/in/part-0", 1)
    S.await_all(S.start_sales_monthly_revenue(spark, f"{base}/in/*", f"{base}/cp", f"{base}/out"))
    stage(spark, "sale_entries", [dict(sale_date="30/03/24", quantity="3", total_price="50"),
                                  dict(sale_date="junk", quantity="1", total_price="999")],
          f"{base}/in/part-1", 3)
    S.await_all(S.start_sales_monthly_revenue(spark, f"{base}/in/*", f"{base}/cp", f"{base}/out"))
    got = {r.month: (r.revenue, r.transactions) for r in S.read_sales_monthly_revenue(spark, f"{base}/out").collect()}
    assert got == {"2024-03": (Decimal("150.00"), 2), "2024-04": (Decimal("200.00"), 1)}


def test_dedup_keeps_first_copy_across_restart(spark, tmp_path):
    base = str(tmp_path)
    a = dict(sale_date="05/03/24", customer="Acme", quantity="1")
    b = dict(sale_date="05/03/24", customer="Acme ", quantity="1")
    stage(spark, "sale_entries", [a, b, a], f"{base}/in/part-0", 1)
    S.await_all(S.start_sales_dedup(spark, f"{base}/in/*", f"{base}/cp", f"{base}/out"))
    stage(spark, "sale_entries", [a, b, {}], f"{base}/in/part-1", 4)
    S.await_all(S.start_sales_dedup(spark, f"{base}/in/*", f"{base}/cp", f"{base}/out"))
    assert sorted(r.line_no for r in S.read_sales_dedup(spark, f"{base}/out").collect()) == [1, 2, 6]


def test_ingest_appends_each_file_once(spark, tmp_path):
    base = str(tmp_path)
    stage(spark, "sale_entries", [dict(sale_date="05/03/24", quantity="1", total_price="10")],
          f"{base}/in/part-0", 1)
    S.await_all(S.start_sales_ingest(spark, f"{base}/in/*", f"{base}/cp", f"{base}/t"))
    S.await_all(S.start_sales_ingest(spark, f"{base}/in/*", f"{base}/cp", f"{base}/t"))
    stage(spark, "sale_entries", [dict(sale_date="06/03/24", quantity="2", total_price="20")],
          f"{base}/in/part-1", 2)
    S.await_all(S.start_sales_ingest(spark, f"{base}/in/*", f"{base}/cp", f"{base}/t"))
    assert sorted(r.row_id for r in S.read_sales_table(spark, f"{base}/t").collect()) == [1, 2]


def test_cash_stream_writes_rejects_and_balance(spark, tmp_path):
    base = str(tmp_path)
    # Made-up deposits and withdrawals; one deposit has an impossible date.
    stage(spark, "deposit_entries", [dict(deposit_date="05/01/24", amount="1,000"),
                                     dict(deposit_date="31/02/24", amount="50")], f"{base}/d/part-0", 1)
    stage(spark, "withdrawal_entries", [dict(withdrawal_date="10/Jan/2024", amount="300", reason="fuel")],
          f"{base}/w/part-0", 1)
    S.await_all(S.start_cash_balance(spark, f"{base}/d/*", f"{base}/w/*", f"{base}/cp", f"{base}/out"))
    stage(spark, "deposit_entries", [dict(deposit_date="03/02/24", amount="200")], f"{base}/d/part-1", 3)
    S.await_all(S.start_cash_balance(spark, f"{base}/d/*", f"{base}/w/*", f"{base}/cp", f"{base}/out"))
    got = {r.month: (r.deposits, r.withdrawals, r.running_balance)
           for r in S.read_cash_balance(spark, f"{base}/out").collect()}
    assert got == {"2024-01": (Decimal("1000.00"), Decimal("300.00"), Decimal("700.00")),
                   "2024-02": (Decimal("200.00"), Decimal("0.00"), Decimal("900.00"))}
    rejects = spark.read.parquet(f"{base}/out/rejects/deposits").collect()
    assert [(r.line_no, r.reject_reason) for r in rejects] == [(2, "bad_date")]


def test_waiting_files_share_a_micro_batch(spark, tmp_path):
    base = str(tmp_path)
    for i in range(3):  # made-up sales lines
        stage(spark, "sale_entries", [dict(sale_date="05/03/24", quantity="1", total_price="10")], f"{base}/in/part-{i}", i + 1)
    [query] = S.start_sales_dedup(spark, f"{base}/in/*", f"{base}/cp", f"{base}/out")
    S.await_all([query])
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [3]
    assert [r.line_no for r in S.read_sales_dedup(spark, f"{base}/out").collect()] == [1]
