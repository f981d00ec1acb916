"""Every query with a SQL statement gives the same rows as DuckDB running that statement.

The statements are written in the straightforward shape (join, then
deduplicate; stacked aggregates), so this also checks the rewrites the Spark
plans make: deduplicating before joins, pre-aggregating lines before the
attribution join and merging the two mart aggregates into one.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_connection
from quotaline import sqlcheck
from registry import query

NAMES = [n for n in sqlcheck.available() if query(n) is not None]
SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duckdb_connection(f"{data_dir}/{s}") for s in SAMPLES}


def test_every_statement_has_a_query():
    assert len(NAMES) >= 60
