"""Window functions partitioned by symbol and ordered by date. Frames count rows, not days.

All windows share the same partitioning by symbol, so chaining them costs a single shuffle. They
expect one row per symbol and day, which bounds each partition by the number of calendar days.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, last, lead, lit, nvl, when

# EMA weights below this threshold are far beyond double precision and can be ignored.
_NEGLIGIBLE_WEIGHT = 2.0**-100


def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def expanding_window(offset: int = 0) -> WindowSpec:
    """Return a window from the symbol's first row to ``offset`` rows from the current row."""
    return history().rowsBetween(Window.unboundedPreceding, offset)


def unbounded_window() -> WindowSpec:
    """Return a window over all of a symbol's rows.

    It is ordered only so that Spark evaluates it in the same pass as the other windows.
    """
    return expanding_window(Window.unboundedFollowing)


def lag_by_symbol(value: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows earlier, or null if the symbol has no such row."""
    return lag(value, offset).over(history())


def lead_by_symbol(value: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows later, or null if the symbol has no such row."""
    return lead(value, offset).over(history())


def last_non_null(value: Column | str, offset: int = 0) -> Column:
    """Return the last non-null value up to the current row, or up to ``offset`` rows from it."""
    return last(value, ignorenulls=True).over(expanding_window(offset))


def rolling(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    size: int,
    offset: int = 0,
) -> Column:
    """Aggregate over a rolling window of ``size`` rows ending ``offset`` rows from the current row.

    The result is null unless the window contains ``size`` non-null values.
    """
    frame = history().rowsBetween(offset - size + 1, offset)
    return when(count(value).over(frame) == size, agg_func(value).over(frame))


def with_exponential_averages(
    df: DataFrame, *spec_groups: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add recursive exponential moving averages (EMAs), each specified as ``name: (value, span)``.

    Each EMA is seeded with the symbol's first value and uses the smoothing factor
    ``2 / (span + 1)``. All inputs must start on the same row and have no nulls after it. Later
    mappings may reference EMAs from earlier ones.

    A window function cannot reference its own output, so the recursion is unrolled. With per-row
    decay ``d``, the gap ``value - EMA`` is a running sum of ``d * change / d**i``, multiplied by
    ``d**i``. Using differences keeps a constant series exactly constant at any price. Resetting
    ``i`` in each block of rows keeps the powers finite, and blocks are long enough that only the
    immediately preceding block has non-negligible weight.
    """
    values, spans = zip(*(spec for specs in spec_groups for spec in specs.values()))
    temp_cols = {}
    for span in sorted(set(spans) - {1}):
        size = _block_size(span)
        temp_cols[f"_block_{size}"] = floor(col("_index") / size)
        temp_cols[f"_fade_{span}"] = F.pow(
            lit(_decay_factor(span)), col("_index") % size
        )
    ema_df = df.withColumn(
        "_index", count(values[0]).over(expanding_window()) - 1
    ).withColumns(temp_cols)

    for specs in spec_groups:
        steps = (
            {
                name: _ema_gap_increment(value, span)
                for name, (value, span) in specs.items()
            },
            {
                name: _ema_gap_within_block(col(name), span)
                for name, (_, span) in specs.items()
            },
            {
                name: value - _add_previous_block_carry(col(name), span)
                for name, (value, span) in specs.items()
            },
        )
        ema_df = reduce(DataFrame.withColumns, steps, ema_df)
    return ema_df.drop("_index", *temp_cols)


def _decay_factor(span: float) -> float:
    if span < 1:
        raise ValueError(f"span must be at least 1, not {span}")
    return 1 - 2 / (span + 1)


def _block_size(span: float) -> int:
    """Return a power-of-four block size, so that similar spans share blocks and a single sort."""
    min_rows = math.log(_NEGLIGIBLE_WEIGHT) / math.log(_decay_factor(span))
    return 4 ** math.ceil(math.log(min_rows, 4))


def _block_ordered_window(span: float) -> WindowSpec:
    """Return a per-symbol window ordered by block, then date.

    This is equivalent to date order, but lets Spark reuse the block window's sort.
    """
    return Window.partitionBy("symbol").orderBy(
        f"_block_{_block_size(span)}", "trade_date"
    )


def _ema_gap_increment(value: Column, span: float) -> Column:
    """Return the contribution of each row's change to the gap ``value - EMA``."""
    if span == 1:
        return lit(0.0)
    return nvl(
        value - lag(value).over(_block_ordered_window(span)), lit(0.0)
    ) * _decay_factor(span)


def _ema_gap_within_block(increment: Column, span: float) -> Column:
    """Return the decayed running sum of gap increments within the current block."""
    if span == 1:
        return increment
    block_window = Window.partitionBy("symbol", f"_block_{_block_size(span)}").orderBy(
        "trade_date"
    )
    decay_weight = col(f"`_fade_{span}`")
    return (
        F.sum(increment / decay_weight).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        * decay_weight
    )


def _add_previous_block_carry(block_gap: Column, span: float) -> Column:
    """Add the previous block's final gap, decayed to the current row, to ``block_gap``."""
    if span == 1:
        return block_gap
    size = _block_size(span)
    window = _block_ordered_window(span)
    block_end_gap = last(
        when(col("_index") % size == size - 1, block_gap), ignorenulls=True
    )
    carry = nvl(
        block_end_gap.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    return block_gap + carry * _decay_factor(span) * col(f"`_fade_{span}`")
