"""Deduplicate and filter daily bars, flatten downloads and select the latest revisions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, inline, isnan, lit, struct

from tickertide.functions.numeric import nan_to_null, relative_change
from tickertide.operators.distribution import repartition_if_small
from tickertide.settings import BAR_FIELDS, BAR_KEY, PRICE_FIELDS, STUDY_PERIOD, Period

# For a given symbol and day, the quote that sorts last by these columns takes precedence.
REVISION_ORDER = ("fetched_at", "download_id")


def replace_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null so that missing values have a single representation."""
    return bars.withColumns({name: nan_to_null(name) for name in PRICE_FIELDS})


def is_complete() -> Column:
    """Check that a bar has all four prices and a volume. NaN counts as missing; zero does not."""
    not_null_checks = [col(name).isNotNull() for name in BAR_FIELDS]
    return reduce(and_, not_null_checks + [~isnan(name) for name in PRICE_FIELDS])


def distinct(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Deduplicate to one row per symbol and day in the period, including incomplete bars.

    Duplicates are dropped map-side before the shuffle. Having at most one row per symbol and
    calendar day bounds the size of every downstream per-symbol window and group in the library.
    """
    period_bars = bars.filter(period.contains("trade_date"))
    return replace_nan_prices(period_bars.dropDuplicates(BAR_KEY))


def get_complete_bars(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the deduplicated bars in the period that have no missing fields."""
    return distinct(bars.filter(is_complete()), period)


def get_price_histories(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return close and volume of deduplicated complete bars, partitioned for per-symbol windows.

    Each task aggregates its bars into one set per symbol, which drops duplicates and is bounded
    by the number of dates. Deduplication and downstream windows then share a single shuffle.
    """
    complete_bars = repartition_if_small(
        bars.filter(is_complete() & period.contains("trade_date")), "symbol"
    )
    # Adding zero normalizes -0.0 to 0.0 so that both have the same binary representation.
    bar = struct(
        "trade_date", (col("close_price") + 0.0).alias("close_price"), "volume"
    )
    return complete_bars.groupBy("symbol").agg(inline(collect_set(bar)))


def filter_by_symbols(bars: DataFrame, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """Filter to the symbols in a short list or a DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return bars.join(symbols, "symbol", "left_semi")
    return bars.filter(col("symbol").isin(list(symbols)))


def pivot_by_symbol(
    bars: DataFrame, symbols: Sequence[str], field: str = "close_price"
) -> DataFrame:
    """Pivot ``field`` for a short list of symbols to one row per date and one column per symbol."""
    unique_symbols = list(dict.fromkeys(symbols))
    return (
        filter_by_symbols(bars, unique_symbols)
        .groupBy("trade_date")
        .pivot("symbol", unique_symbols)
        .max(field)
    )


def explode_quotes(downloads: DataFrame) -> DataFrame:
    """Explode wide download panels to one row per quote, dropping all-null padding entries."""
    entries = downloads.select(
        "download_id", "fetched_at", "trade_date", inline("quotes")
    )
    return (
        replace_nan_prices(entries)
        .dropna(how="all", subset=BAR_FIELDS)
        .select("download_id", *BAR_KEY, "fetched_at", *BAR_FIELDS)
        .withColumn("is_complete", is_complete())
    )


def explode_distinct_quotes(downloads: DataFrame) -> DataFrame:
    """Apply ``explode_quotes`` and deduplicate quotes from redelivered panel rows."""
    return explode_quotes(downloads).dropDuplicates(["download_id", *BAR_KEY])


def to_initial_revision(bars: DataFrame) -> DataFrame:
    """Convert stored bars to the ``get_latest_revisions`` schema, ranked below any download."""
    return bars.select(
        *BAR_KEY,
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(None).cast("bigint").alias("download_id"),
        *BAR_FIELDS,
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each symbol and day."""
    return _max_by_key(revisions, BAR_KEY, REVISION_ORDER)


def get_latest_complete_quotes(downloads: DataFrame) -> DataFrame:
    """Return the most recently fetched complete quote for each symbol and day."""
    return get_latest_revisions(explode_quotes(downloads).filter("is_complete"))


def get_latest_bar_per_symbol(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each symbol's most recent trade date."""
    return _max_by_key(revisions, ["symbol"], ["trade_date", *REVISION_ORDER])


def audit_revisions(stored_bars: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Summarize per symbol how upserting the latest quotes would change deduplicated stored bars.

    A quote is ``added`` if there is no bar, ``completed`` if the bar lacks a field, ``confirmed``
    if all fields match and ``revised`` otherwise. ``largest_close_change`` is the maximum absolute
    relative change to a stored close; a large value suggests a stock split or a bad download.
    """
    existing = stored_bars.select(
        *BAR_KEY,
        struct(*BAR_FIELDS).alias("before"),
        is_complete().alias("was_complete"),
    )
    was_complete = col("was_complete")
    is_unchanged = col("before") == struct(*BAR_FIELDS)
    close_change = relative_change(col("close_price"), col("before.close_price"))
    return (
        latest_quotes.join(existing, list(BAR_KEY), "left")
        .groupBy("symbol")
        .agg(
            count_if(was_complete.isNull()).alias("added"),
            count_if(~was_complete).alias("completed"),
            count_if(was_complete & ~is_unchanged).alias("revised"),
            count_if(was_complete & is_unchanged).alias("confirmed"),
            F.max(F.abs(close_change)).alias("largest_close_change"),
        )
    )


def _max_by_key(
    revisions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, regardless of input order, batching or duplicates."""
    max_row = F.max(struct(*order_by, *BAR_FIELDS)).alias("winner")
    return revisions.groupBy(*keys).agg(max_row).select(*keys, "winner.*")
