"""Tests that every query runs on empty tables, as in a fresh installation."""

import pytest

from tests.odd_tables import make_weight_rows
from tests.support import append_parquet_files, collect_sorted_tuples
from tickertide.plans.catalog import QUERIES
from tickertide.sources.tables import SCHEMAS

EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "headline_quality": [(0, 0, 0, 0, 0, 0)],
    "data_coverage": [
        ("sentiment", series, None, None, 0) for series in ("all", "period")
    ],
    "missing_after_fill": [(False, 0, 0, 0)],
    "sequence_counts": [
        (split, 0, 0, None, None, None, None) for split in ("test", "train")
    ],
    "overall_rating": [(0, 0, None, None, "NEEDS IMPROVEMENT")],
    "stored_model_loss": [("test", 0, None), ("train", 0, None)],
    "fine_tune_stored_model": [("test", 0, None, None), ("train", 0, None, None)],
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    tables = {name: [] for name in SCHEMAS} | {"network_weights": make_weight_rows()}
    return append_parquet_files(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_only_default_rows_on_empty_input(spark, empty, name):
    assert collect_sorted_tuples(
        QUERIES[name](spark, empty)
    ) == EXPECTED_ROWS_ON_EMPTY_INPUT.get(name, [])
