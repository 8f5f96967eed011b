"""Structured Streaming versions of the ledger jobs.

Each ``start_*`` function starts a query over a watched folder of raw
export files and returns the ``StreamingQuery`` handles; the matching
``read_*`` function reads the current result.  Progress and aggregation
state live in the checkpoint folder, so a stopped query resumes where it
left off without counting a file twice.
"""
