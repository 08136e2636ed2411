"""Tests for price queries whose results or saved reports have no single reference SQL statement."""

import numpy as np
import pytest

from tests.support import (
    day,
    run_reference_sql,
    open_output_table,
    collect_sorted_tuples,
)
from tickertide.plans import prices
from tickertide.settings import Period


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_approx_quantiles_are_observed_returns_within_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = run_reference_sql(data_dir, "bar_returns").to_pandas()
    actual = (
        prices.approx_return_quantiles(spark, data_dir).orderBy("percentile").toPandas()
    )
    returns_by_year = rows.groupby([date.year for date in rows.trade_date]).daily_return
    assert len(actual) == 5 * returns_by_year.ngroups
    for year, returns in returns_by_year:
        quantiles = actual[actual.trade_year == year]
        sorted_returns = np.sort(returns)
        assert quantiles.percentile.tolist() == [1, 5, 50, 95, 99]
        assert (
            quantiles.return_count == len(sorted_returns)
        ).all() and quantiles.daily_return.is_monotonic_increasing
        for percentile, value in zip(quantiles.percentile, quantiles.daily_return):
            ranks = (
                np.flatnonzero(np.isclose(sorted_returns, value, rtol=0, atol=1e-9)) + 1
            )
            assert (
                abs(ranks - len(sorted_returns) * percentile / 100).min()
                <= len(sorted_returns) / 1000 + 1
            )


def test_requested_symbols_without_bars_are_reported(spark, odd, tmp_path):
    prices.load_price_history(spark, odd, str(tmp_path))
    report_df = open_output_table(
        spark, tmp_path, "reports/symbols_without_data"
    ).read()
    assert collect_sorted_tuples(report_df) == [("NONE",), ("halt",)]


def test_watchlist_is_audited_against_its_own_trading_calendar(spark, odd, tmp_path):
    def read_report(name):
        return open_output_table(spark, tmp_path, f"reports/{name}").read()

    period = Period(day(0), day(9))
    symbols = ["ONE", "VOID", "NONE", "ONE"]
    assert (
        prices.watchlist_price_analysis(
            spark, odd, str(tmp_path), period, symbols
        ).count()
        == 6
    )
    assert collect_sorted_tuples(read_report("members_without_data")) == [(0, "NONE")]
    assert collect_sorted_tuples(read_report("missing_after_fill")) == [(0, 3, True)]
    missing_volume_df = read_report("missing_before_fill").filter("field = 'volume'")
    assert collect_sorted_tuples(missing_volume_df, "symbol", "missing_count") == [
        ("ONE", 1),
        ("VOID", 1),
    ]


def test_close_table_selects_most_followed_or_requested_symbols(spark, odd):
    assert prices.close_table(spark, odd, count=3).columns == [
        "trade_date",
        "HALT",
        "JUST",
        "ZERO",
    ]
    closes_df = prices.close_table(spark, odd, Period(day(1), day(3)), ["ONE", "FLAT"])
    assert collect_sorted_tuples(closes_df) == [
        (day(1), 1.0, 7.1),
        (day(2), 2.0, 7.1),
        (day(3), None, 7.1),
    ]
