"""Forecasting and classification jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import classify, forecast
from ledgerlens.plans import inputs
from ledgerlens.sources import ledgers as L


def harvest_volume_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily kilograms per greenhouse for the next four weeks."""
    return forecast.harvest_volume_forecast(inputs.harvests(spark, source_dir), horizon_days)


def harvest_forecast_backtest(spark: SparkSession, source_dir: str, first_week: _dt.date, weeks: int = 8) -> DataFrame:
    """The harvest forecast on held-out weeks, beside last year's figures as a naive one."""
    return forecast.harvest_backtest(inputs.harvests(spark, source_dir), first_week, weeks)


def revenue_forecast(spark: SparkSession, source_dir: str, horizon_months: int = 6) -> DataFrame:
    """Monthly revenue, cost and net forecasts for the next six months."""
    return forecast.revenue_cost_forecast(inputs.sales(spark, source_dir), inputs.costs(spark, source_dir),
                                          horizon_months)


def cost_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested categories for cost rows entered with a blank or unknown category."""
    return classify.suggest_categories(L.prepare_costs(inputs.raw(spark, source_dir, "cost_entries")))


def cost_category_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the category classifier against the majority guess."""
    return classify.holdout_accuracy(L.prepare_costs(inputs.raw(spark, source_dir, "cost_entries")))
