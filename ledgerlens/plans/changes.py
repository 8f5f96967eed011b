"""What was edited in the ledger sheets between two exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.changes import ledger_changes
from ledgerlens.plans import inputs
from ledgerlens.plans.quality import LEDGER_TABLES


def change_log(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame]) -> DataFrame:
    """All changes between two sets of raw ledgers, given by table name."""
    return reduce(DataFrame.unionByName, (ledger_changes(earlier[t], later[t], t) for t in earlier))


def ledger_change_log(spark: SparkSession, earlier_dir: str, later_dir: str) -> DataFrame:
    """All changes between two folders of raw exports."""
    earlier, later = ({t: inputs.raw(spark, d, t) for t in LEDGER_TABLES} for d in (earlier_dir, later_dir))
    return change_log(earlier, later)
