"""Tests that queries return the same rows as their reference SQL statements."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tickertide.plans import sql
from tickertide.plans.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.mark.parametrize(
    "name",
    ["score_headlines", "latest_headlines", "indicator_panel", "holdout_sequences"],
)
def test_query_matches_reference_sql_on_sample_tables(spark, small, name):
    assert_same_rows(QUERIES[name](spark, small), run_reference_sql(small, name))
