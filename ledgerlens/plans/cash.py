"""Deposit and withdrawal page jobs.

``options`` choose the rows that a report covers; see :mod:`ledgerlens.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cash as K
from ledgerlens.plans import inputs


def deposit_monthly(spark: SparkSession, source_dir: str, merge_years: bool = False, **options) -> DataFrame:
    """Deposits per month: total, count and latest date."""
    return K.cash_monthly(inputs.deposits(spark, source_dir, **options), "deposits", merge_years)


def withdrawal_monthly(spark: SparkSession, source_dir: str, merge_years: bool = False, **options) -> DataFrame:
    """Withdrawals per month: total, count and latest date."""
    return K.cash_monthly(inputs.withdrawals(spark, source_dir, **options), "withdrawals", merge_years)


def deposit_statement(spark: SparkSession, source_dir: str, merge_years: bool = False, **options) -> DataFrame:
    """Per-month deposit statement, newest first."""
    return K.cash_statement(inputs.deposits(spark, source_dir, **options), merge_years=merge_years)


def withdrawal_statement(spark: SparkSession, source_dir: str, merge_years: bool = False, **options) -> DataFrame:
    """Per-month withdrawal statement with reasons, newest first."""
    return K.cash_statement(inputs.withdrawals(spark, source_dir, **options), extra=("reason",),
                            merge_years=merge_years)


def cash_position_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Monthly deposits, withdrawals, net flow and running balance."""
    return K.cash_position_monthly(inputs.deposits(spark, source_dir, **options), inputs.withdrawals(spark, source_dir, **options))


def withdrawal_by_reason(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Withdrawals per stated reason."""
    return K.withdrawal_by_reason(inputs.withdrawals(spark, source_dir, **options))


def cash_by_user(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Deposits and withdrawals per recording user."""
    return K.cash_by_user(inputs.deposits(spark, source_dir, **options), inputs.withdrawals(spark, source_dir, **options))
