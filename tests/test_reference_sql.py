"""Every job with reference SQL matches DuckDB over the same raw tables."""

import pytest

from ledgerlens.plans import reference_sql as R
from ledgerlens.plans import (accounts, analytics, cash, costs, customers, harvests, intake, loads, quality,
                              sales)
from tests.compare import diff, duckdb_for

JOBS = {}
for module in (accounts, loads, costs, sales, customers, harvests, cash, quality, analytics):
    for name in R.QUERIES:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)
JOBS["customer_entry_intake"] = intake.customer_entry_intake


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    problems = diff(JOBS[name](spark, sf001), duckdb_for(sf001), R.QUERIES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd, name):
    problems = diff(JOBS[name](spark, odd), duckdb_for(odd), R.QUERIES[name])
    assert not problems, "\n".join(problems)


def test_every_reference_statement_has_a_job():
    assert set(R.QUERIES) == set(JOBS)
