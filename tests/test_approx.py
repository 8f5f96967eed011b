"""Sketch-based statistics stay within their promised error."""

from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.plans import analytics, inputs


def test_distinct_customers_per_month(spark, sf001):
    exact = {r.month: r.n for r in inputs.sales(spark, sf001).where(
        F.col("date").isNotNull() & F.col("customer").isNotNull()).groupBy(
        year_month("date").alias("month")).agg(F.count_distinct("customer").alias("n")).collect()}
    est = {r.month: r.customers_estimate for r in analytics.approx_customers_by_month(spark, sf001).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        if n <= 100:
            assert est[m] == n
        else:
            assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_are_values_with_small_rank_error(spark, sf001):
    ledger = inputs.sales(spark, sf001).where(F.col("date").isNotNull() & F.col("total_price").isNotNull())
    values = {}
    for r in ledger.select(year_month("date").alias("m"), F.col("total_price").cast("double").alias("v")).collect():
        values.setdefault(r.m, []).append(r.v)
    for r in analytics.approx_sale_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r.month])
        assert r.lines == len(vs)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vs
            lo = sum(1 for v in vs if v < q)
            hi = sum(1 for v in vs if v <= q)
            target = p * len(vs)
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1


def test_heavy_customers(spark, sf001):
    ledger = inputs.sales(spark, sf001)
    n = ledger.count()
    exact = {r.customer: r["count"] for r in ledger.where(F.col("customer").isNotNull())
             .groupBy("customer").count().collect()}
    got = {r.customer: r.lines_estimate for r in analytics.approx_heavy_customers(spark, sf001).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    for c, k in got.items():
        assert exact[c] >= 0.009 * n
        assert abs(k - exact[c]) <= 0.001 * n
