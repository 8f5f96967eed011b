"""Harvest page jobs over the legacy forms and the line-harvest export.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import harvests as H
from ledgerlens.operators.deliveries import unbilled_deliveries as unbilled
from ledgerlens.plans import inputs


def harvest_kpis(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Events, kilograms, mean per event and greenhouses in use."""
    return H.harvest_kpis(inputs.harvests(spark, source_dir, **options))


def harvest_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Kilograms per harvest date."""
    return H.harvest_daily(inputs.harvests(spark, source_dir, **options))


def unpivot_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """One row per line harvest and growing line with a positive yield."""
    return H.unpivot_lines(inputs.harvest_lines(spark, source_dir, **options))


def line_performance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Mean, count and sum of positive yields per greenhouse and line."""
    return H.line_performance(inputs.harvest_lines(spark, source_dir, **options))


def stock_balance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Harvested against sold kilograms within the harvest date range."""
    return H.stock_balance(inputs.harvests(spark, source_dir, **options), inputs.sales(spark, source_dir, **options))


def top_greenhouses(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Six greenhouses with the most kilograms."""
    return H.top_greenhouses(inputs.harvests(spark, source_dir, **options))


def harvest_register(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """All harvest events numbered newest first."""
    return H.harvest_register(inputs.harvests(spark, source_dir, **options))


def harvest_by_customer(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Kilograms, events and dates per destination customer."""
    return H.harvest_by_customer(inputs.harvests(spark, source_dir, **options))


def harvest_vs_sales_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Monthly harvested against sold kilograms with the running stock."""
    return H.harvest_vs_sales_monthly(inputs.harvests(spark, source_dir, **options), inputs.sales(spark, source_dir, **options))


def greenhouse_monthly_yield(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Kilograms per greenhouse per month with its share of the month."""
    return H.greenhouse_monthly_yield(inputs.harvests(spark, source_dir, **options))


def join_legacy_harvests(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Legacy harvest events: each structure row joined to its submission."""
    return inputs.legacy_harvests(spark, source_dir, **options)


def clean_harvest_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The cleaned wide line-harvest table: nine lines and the total as kg."""
    return inputs.harvest_lines(spark, source_dir, **options)


def greenhouse_line_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Monthly mean positive yield per greenhouse and growing line."""
    return H.greenhouse_line_trend(inputs.harvest_lines(spark, source_dir, **options))


def unbilled_deliveries(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Harvests whose customer wasn't billed within ``days`` days."""
    return unbilled(inputs.harvests(spark, source_dir), inputs.sales(spark, source_dir), days)
