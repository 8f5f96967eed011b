"""Forecasts recover known series; the classifier beats the majority guess."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import classify
from ledgerlens.operators.forecast import daily_forecast, monthly_forecast
from ledgerlens.plans import models


def test_daily_forecast_recovers_trend_and_weekday(spark):
    start = dt.date(2024, 1, 1)
    # A made-up series: a straight line times a weekday factor (Sundays double).
    rows = []
    for i in range(182):
        d = start + dt.timedelta(days=i)
        factor = 2.0 if d.weekday() == 6 else 1.0
        rows.append(("g", d, (100.0 + 0.5 * i) * factor))
    f = daily_forecast(spark.createDataFrame(rows, "k string, date date, y double"), ["k"], horizon_days=14)
    got = {r.date: r.forecast for r in f.collect()}
    assert len(got) == 14
    last = start + dt.timedelta(days=181)
    for h in (1, 7, 14):
        d = last + dt.timedelta(days=h)
        truth = (100.0 + 0.5 * (181 + h)) * (2.0 if d.weekday() == 6 else 1.0)
        assert got[d] == pytest.approx(truth, rel=0.05)


def test_monthly_forecast_of_a_flat_series(spark):
    rows = [("s", dt.date(2023, m, 1), 1000.0) for m in range(1, 13)] + \
           [("s", dt.date(2024, m, 1), 1000.0) for m in range(1, 13)]
    f = monthly_forecast(spark.createDataFrame(rows, "k string, month_start date, y double"), ["k"], 3)
    assert [round(r.forecast, 6) for r in f.orderBy("horizon_month").collect()] == [1000.0] * 3


def test_harvest_forecast_covers_every_greenhouse(spark, sf001):
    f = models.harvest_volume_forecast(spark, sf001)
    per = f.groupBy("structure").count().collect()
    assert per and all(r["count"] == 28 for r in per)
    assert f.where(F.col("forecast_kg") < 0).count() == 0


def test_revenue_forecast_has_six_months(spark, sf001):
    f = models.revenue_forecast(spark, sf001).collect()
    assert [r.horizon_month for r in sorted(f, key=lambda r: r.horizon_month)] == [1, 2, 3, 4, 5, 6]
    assert all(r.net_forecast == pytest.approx(r.revenue_forecast - r.cost_forecast) for r in f)


def test_classifier_beats_majority_on_held_out_rows(spark, sf001):
    acc = models.cost_category_accuracy(spark, sf001).first()
    assert acc.test_rows > 100
    assert acc.accuracy > acc.majority_accuracy


def test_classifier_on_made_up_narratives(spark):
    # Made-up narratives with an obvious word per category.
    rows = [(i, "fuel for pump", "Fuel & Power", "Fuel & Power") for i in range(20)] + \
           [(100 + i, "seed trays", "Seed Stock", "Seed Stock") for i in range(20)] + \
           [(200, "more pump fuel", None, None), (201, "new seed", "Misc", "Misc")]
    df = spark.createDataFrame(rows, "row_id long, item string, category string, category_text string")
    got = {r.row_id: r.suggested_category for r in classify.suggest_categories(df).collect()}
    assert got == {200: "Fuel & Power", 201: "Seed Stock"}


def test_classifier_suggests_for_blank_or_unknown_only(spark, sf001):
    from ledgerlens.vocab import COST_CATEGORIES

    out = models.cost_category_classifier(spark, sf001)
    assert out.where(F.col("entered_category").isin(list(COST_CATEGORIES))).count() == 0
    assert out.where(~F.col("suggested_category").isin(list(COST_CATEGORIES))).count() == 0
