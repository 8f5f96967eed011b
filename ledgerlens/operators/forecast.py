"""Trend-and-season forecasts fitted with grouped aggregates.

For every series (a greenhouse, or revenue and costs) the model is a least
squares line over its whole history, times a seasonal factor (day of week
for daily series, month of year for monthly ones) estimated as the mean
of actual / trend.  Both weigh a point half as much for every half-life that
it lies back, so the forecast follows recent growth.  The normal equations
need only weighted sums, so fitting is one grouped aggregation per series,
however long the history; no data reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.labels import normalize_label
from ledgerlens.session import ensure_checkpoint_dir


def _fit_lines(df: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Per-series intercept and slope of y on t by least squares weighted by ``w``."""
    w = F.col("w")
    sums = df.groupBy(*keys).agg(
        F.sum(w).alias("n"), F.sum(w * F.col(t)).alias("st"), F.sum(w * F.col(y)).alias("sy"),
        F.sum(w * F.col(t) * F.col(t)).alias("stt"), F.sum(w * F.col(t) * F.col(y)).alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    return sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))


def _seasonal(df: DataFrame, lines: DataFrame, keys: Sequence[str], t: str, y: str, season: Column) -> DataFrame:
    """Weighted mean ratio of actual to fitted trend per series and season, 1 when undefined."""
    fitted = df.join(lines.select(*keys, "slope", "intercept"), list(keys)).withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.col(t))
    ratios = fitted.where(F.col("trend") > 0).withColumn("season", season).groupBy(*keys, "season").agg(
        (F.sum(F.col("w") * F.col(y) / F.col("trend")) / F.sum("w")).alias("factor"))
    return ratios


def daily_forecast(daily: DataFrame, keys: Sequence[str], horizon_days: int = 28,
                   half_life_days: int = 91, until: _dt.date | None = None) -> DataFrame:
    """Forecast a daily series per ``keys`` for the ``horizon_days`` after ``until``,
    by default the last day of all series together.

    ``daily`` holds keys, ``date`` and ``y`` for days with activity.  Days
    without rows from a series' first day to ``until`` count as 0, so a series
    that has ended fades out.
    """
    last = F.lit(until or daily.agg(F.max("date")).first()[0]).cast("date")
    span = daily.where(F.col("date") <= last).groupBy(*keys).agg(F.min("date").alias("first")).withColumn("last", last)
    days = span.select(*keys, "last", F.explode(F.sequence(F.col("first"), F.col("last"))).alias("date"))
    filled = days.join(daily, [*keys, "date"], "left").select(
        *keys, "date", "last", F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y"),
        F.datediff("date", "last").cast("double").alias("t")).withColumn(
        "w", F.pow(F.lit(2.0), F.col("t") / half_life_days))
    lines = _fit_lines(filled, keys, "t", "y")
    dow = F.dayofweek("date")
    factors = _seasonal(filled, lines, keys, "t", "y", dow)
    ahead = lines.join(span.select(*keys, "last"), list(keys)).select(
        *keys, "slope", "intercept", "last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"))
    ahead = ahead.withColumn("date", F.date_add("last", F.col("h"))).withColumn("season", F.dayofweek("date"))
    out = ahead.join(factors, [*keys, "season"], "left").withColumn(
        "trend_kg", F.col("intercept") + F.col("slope") * F.col("h"))
    return out.select(
        *keys, "date", F.col("h").cast("int").alias("horizon_day"),
        F.greatest(F.lit(0.0), F.col("trend_kg") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast"),
        F.col("trend_kg"), F.coalesce(F.col("factor"), F.lit(1.0)).alias("season_factor"))


def monthly_forecast(monthly: DataFrame, keys: Sequence[str], horizon_months: int = 6,
                     half_life_months: int = 18) -> DataFrame:
    """Forecast a monthly series (keys, ``month_start`` date, ``y``) for the
    ``horizon_months`` after the last month of all series together.

    A month without rows counts as 0 between a series' first and last month; after
    its last month it isn't known yet.
    """
    last = F.lit(monthly.agg(F.max("month_start")).first()[0]).cast("date")
    span = monthly.groupBy(*keys).agg(F.min("month_start").alias("first"), F.max("month_start").alias("own_last")
                                      ).withColumn("last", last)
    months = span.select(*keys, "last", F.explode(
        F.sequence(F.col("first"), F.col("own_last"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = months.join(monthly, [*keys, "month_start"], "left").select(
        *keys, "month_start", F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y"),
        F.months_between("month_start", "last").cast("double").alias("t")).withColumn(
        "w", F.pow(F.lit(2.0), F.col("t") / half_life_months))
    lines = _fit_lines(filled, keys, "t", "y")
    factors = _seasonal(filled, lines, keys, "t", "y", F.month("month_start"))
    ahead = lines.join(span.select(*keys, "last"), list(keys)).select(
        *keys, "slope", "intercept", "last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("h"))
    ahead = ahead.withColumn("month_start", F.add_months("last", F.col("h"))).withColumn(
        "season", F.month("month_start"))
    out = ahead.join(factors, [*keys, "season"], "left").withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.col("h"))
    return out.select(
        *keys, "month_start", F.col("h").cast("int").alias("horizon_month"),
        F.greatest(F.lit(0.0), F.col("trend") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast"),
        "trend", F.coalesce(F.col("factor"), F.lit(1.0)).alias("season_factor"))


def harvest_volume_forecast(harvests: DataFrame, horizon_days: int = 28, half_life_days: int = 91,
                            until: _dt.date | None = None) -> DataFrame:
    """Daily kilograms per greenhouse for the ``horizon_days`` after ``until``, by
    default the last harvest of the farm.  Later harvests are never read."""
    daily = harvests.where(F.col("date").isNotNull() & F.col("structure").isNotNull()).groupBy(
        normalize_label("structure").alias("structure"), "date").agg(F.sum("quantity").alias("y"))
    # One row per greenhouse and day: small, and read by every step of the fit.
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    f = daily_forecast(daily, ["structure"], horizon_days, half_life_days, until)
    return f.select("structure", "date", "horizon_day", F.col("forecast").alias("forecast_kg"),
                    "trend_kg", "season_factor")


def harvest_backtest(harvests: DataFrame, first_week: _dt.date, weeks: int = 8) -> DataFrame:
    """Forecast and actual kilograms per greenhouse for ``weeks`` weeks from the
    Monday ``first_week``, beside those of the week 52 weeks earlier.

    The forecast learns from the days before ``first_week`` alone.
    """
    known = harvests.where(F.col("date").isNotNull() & F.col("structure").isNotNull())
    week = F.trunc("date", "week").alias("week_start")
    ahead = harvest_volume_forecast(known.where(F.col("date") < F.lit(first_week)), 7 * weeks,
                                    until=first_week - _dt.timedelta(days=1)).groupBy(
        F.col("structure").alias("greenhouse"), week).agg(F.sum("forecast_kg").alias("forecast_kg"))
    picked = known.groupBy(normalize_label("structure").alias("greenhouse"), week).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(28,3)").alias("kg"))
    year_later = picked.select("greenhouse", F.date_add("week_start", 364).alias("week_start"), F.col("kg").alias("naive"))
    none = F.lit(0).cast("decimal(28,3)")
    return (ahead.join(picked, ["greenhouse", "week_start"], "left").join(year_later, ["greenhouse", "week_start"], "left")
            .select("greenhouse", "week_start", F.coalesce("kg", none).alias("actual_kg"),
                    F.coalesce("naive", none).alias("naive_kg"), "forecast_kg"))


def revenue_cost_forecast(sales: DataFrame, costs: DataFrame, horizon_months: int = 6,
                          half_life_months: int = 18) -> DataFrame:
    """Monthly revenue and cost forecasts and the implied net cash flow."""
    rev = sales.where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.sum("total_price").alias("y")).withColumn("series", F.lit("revenue"))
    cost = costs.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.sum("total_cost").alias("y")).withColumn("series", F.lit("costs"))
    series = rev.unionByName(cost)
    ensure_checkpoint_dir(series.sparkSession)
    f = monthly_forecast(series.checkpoint(eager=True), ["series"], horizon_months, half_life_months)
    wide = f.groupBy("month_start", "horizon_month").agg(
        F.max(F.when(F.col("series") == "revenue", F.col("forecast"))).alias("revenue_forecast"),
        F.max(F.when(F.col("series") == "costs", F.col("forecast"))).alias("cost_forecast"))
    return wide.select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "horizon_month",
        F.coalesce("revenue_forecast", F.lit(0.0)).alias("revenue_forecast"),
        F.coalesce("cost_forecast", F.lit(0.0)).alias("cost_forecast"),
        (F.coalesce("revenue_forecast", F.lit(0.0)) - F.coalesce("cost_forecast", F.lit(0.0))).alias("net_forecast"))
