"""Align all symbols to a shared calendar of the dates on which any symbol has a row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    nvl,
    sequence,
    when,
)

from tickertide.functions.numeric import relative_change
from tickertide.operators.distribution import estimate_task_count
from tickertide.operators.windows import lead_by_symbol, last_non_null, lag_by_symbol
from tickertide.settings import BAR_FIELDS, BAR_KEY
from tickertide.sources.tables import create_local_table


class CalendarGrid:
    """A dense grid of symbols and market dates over deduplicated bars.

    The grid is built without a cross join. Each bar is exploded over the gap that follows it,
    within its symbol's partition, so only the input bars are shuffled. Counts are computed
    without generating the grid.
    """

    def __init__(self, bars: DataFrame) -> None:
        self._bars = bars
        # A few bars can explode to many rows, so partitions must not be coalesced by input size.
        self._by_symbol = bars.repartition(estimate_task_count(bars), "symbol")
        # At most 366 dates a year regardless of bar count, so safe to collect and broadcast.
        self._dates = sorted(
            row[0] for row in bars.select("trade_date").distinct().collect()
        )
        indexed_dates = enumerate(self._dates)
        calendar = create_local_table(
            bars.sparkSession, indexed_dates, "dates_before int, trade_date date"
        )
        self._calendar = broadcast(calendar)

    def aligned(self) -> DataFrame:
        """Return one row per symbol and date, with null fields where ``has_bar`` is false."""
        has_bar = col("trade_date") == col("bar_date")
        return self._stretch(self._by_symbol).select(
            *BAR_KEY,
            has_bar.alias("has_bar"),
            *(when(has_bar, col(name)).alias(name) for name in BAR_FIELDS),
        )

    def filled(self, field: str = "close_price") -> DataFrame:
        """Forward-fill ``field`` over the grid, with each value's source date as ``observed_on``.

        There is no fill limit. Dates before a symbol's first value stay null.
        """
        filled_bars = self._by_symbol.select(
            *BAR_KEY,
            last_non_null(field).alias(field),
            last_non_null(_date_if_not_null(field)).alias("observed_on"),
        )
        is_listed = col("trade_date") >= col("bar_date")
        return self._stretch(filled_bars).select(
            *BAR_KEY,
            *(
                when(is_listed, col(name)).alias(name)
                for name in (field, "observed_on")
            ),
        )

    def carried(self) -> DataFrame:
        """Return the rows of ``filled`` with a non-null close, from each symbol's first close on."""
        closes = self._by_symbol.select(*BAR_KEY, "close_price").dropna()
        return self._stretch(closes, from_start=False).select(*closes.columns)

    def unlisted(self) -> DataFrame:
        """Return the symbol-date pairs not in ``carried``, using only each symbol's first close."""
        first_close = F.min(_date_if_not_null("close_price")).alias("first_close")
        start_dates = self._bars.groupBy("symbol").agg(first_close)
        min_date, max_date = self._ends()
        end_date = nvl(date_sub("first_close", 1), max_date)
        offsets = when(
            end_date >= min_date, sequence(lit(0), datediff(end_date, min_date))
        )
        return (
            start_dates.repartition(estimate_task_count(self._bars), "symbol")
            .withColumn("_offset", explode(offsets))
            .select("symbol", date_add(min_date, "_offset").alias("trade_date"))
            .join(self._calendar, "trade_date", "left_semi")
        )

    def filled_gaps(self) -> DataFrame:
        """Return one row per run of market dates over which ``filled`` forward-fills a close.

        ``resumed_on`` and ``resume_return`` are null for a gap that reaches the calendar's end.
        """
        close = col("close_price")
        position = col("dates_before")
        next_position = nvl(lead_by_symbol(position), lit(len(self._dates)))
        return (
            self._bars.filter(close.isNotNull())
            .join(self._calendar, "trade_date")
            .select(
                "symbol",
                col("trade_date").alias("observed_on"),
                close,
                (next_position - position - 1).alias("filled_days"),
                lead_by_symbol("trade_date").alias("resumed_on"),
                relative_change(lead_by_symbol(close), close).alias("resume_return"),
            )
            .filter(col("filled_days") > 0)
        )

    def missing_counts(self) -> DataFrame:
        """Count the market dates with a missing value for each symbol and field."""
        n_dates = lit(len(self._dates)).cast("bigint")
        return (
            self._bars.groupBy("symbol")
            .agg(*((n_dates - count(name)).alias(name) for name in BAR_FIELDS))
            .unpivot("symbol", BAR_FIELDS, "field", "missing_count")
            .select("symbol", "field", n_dates.alias("calendar_days"), "missing_count")
        )

    def missing_after_fill(self, field: str = "close_price") -> DataFrame:
        """Summarize in one row the nulls that ``filled`` leaves before each symbol's first value."""
        start_dates = self._bars.groupBy("symbol").agg(
            F.min(_date_if_not_null(field)).alias("trade_date")
        )
        n_dates = lit(len(self._dates))
        leading_nulls = nvl("dates_before", n_dates)
        return start_dates.join(self._calendar, "trade_date", "left").agg(
            (count_if(leading_nulls > 0) > 0).alias("any_missing"),
            (count("*") * n_dates).alias("total_cells"),
            nvl(F.sum(leading_nulls), lit(0)).alias("missing_cells"),
            count_if(leading_nulls > 0).alias("symbols_affected"),
        )

    def _ends(self) -> list[Column]:
        return [lit(agg_func(self._dates, default=date.max)) for agg_func in (min, max)]

    def _stretch(self, df: DataFrame, from_start: bool = True) -> DataFrame:
        """Explode each row over all market dates until the symbol's next row.

        The original date is kept as ``bar_date``. A symbol's last row covers all later dates.
        If ``from_start`` is set, its first row also covers all earlier dates.
        """
        min_date, max_date = self._ends()
        trade_date = col("trade_date")
        start_date = (
            when(lag_by_symbol(trade_date).isNull(), min_date).otherwise(trade_date)
            if from_start
            else trade_date
        )
        end_date = nvl(date_sub(lead_by_symbol(trade_date), 1), max_date)
        return (
            df.withColumns(
                {
                    "_from": datediff(start_date, trade_date),
                    "_to": datediff(end_date, trade_date),
                }
            )
            .withColumn("_offset", explode(sequence("_from", "_to")))
            .withColumns(
                {"bar_date": trade_date, "trade_date": date_add(trade_date, "_offset")}
            )
            .join(self._calendar, "trade_date", "left_semi")
        )


def _date_if_not_null(field: str) -> Column:
    return when(col(field).isNotNull(), col("trade_date"))
