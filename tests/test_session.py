"""Intermediate tables and their removal."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerlens.plans import analytics
from ledgerlens.session import ensure_checkpoint_dir, staged, temporary_tables
from tests.rows import write_raw


def _held(spark) -> set[str]:
    return {p.name for p in Path(urlparse(ensure_checkpoint_dir(spark)).path).iterdir()}


def test_a_block_removes_only_its_own_tables(spark, tmp_path):
    # made-up customers, two of whom share a phone number
    folder = write_raw(spark, str(tmp_path / "raw"), {"customer_book": [
        dict(name="Ann", phone_number="0700 000001"), dict(name="Ann B", phone_number="0700000001"), dict(name="Cy")]})
    kept = staged(spark.range(5).toDF("id"), "kept")
    before = _held(spark)
    with temporary_tables():
        outer = staged(spark.range(3).toDF("id"), "outer")
        with temporary_tables():
            names = analytics.customer_identity_resolution(spark, folder).collect()
            assert len(_held(spark)) > len(before) + 1
        assert len(_held(spark)) == len(before) + 1 and outer.count() == 3
    assert len(names) == 3 and _held(spark) == before and kept.count() == 5


def test_a_failed_job_leaves_nothing(spark):
    before = _held(spark)
    with pytest.raises(Exception, match="broken cell"), temporary_tables():
        staged(spark.range(5).selectExpr("id", "if(id = 4, raise_error('broken cell'), 0) AS v"), "failing")
    assert _held(spark) == before
    staged(spark.range(1).toDF("id"), "later")
    assert len(_held(spark)) == len(before) + 1
