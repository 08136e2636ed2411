"""Periods and model constants that the jobs share."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def ending_before(cls, first: date, end: date) -> Period:
        """Create a period from ``first`` (inclusive) to ``end`` (exclusive)."""
        return cls(first, end - timedelta(days=1))

    @property
    def exclusive_end(self) -> date:
        """The first day after the period, for systems that take half-open ranges."""
        return self.last + timedelta(days=1)

    def contains(self, column: str) -> Column:
        """Return a condition matching dates in the period; supports predicate pushdown."""
        first, last = (
            lit(day.isoformat()).cast("date") for day in (self.first, self.last)
        )
        return col(column).between(first, last)


# Date range for model training and evaluation.
STUDY_PERIOD = Period(date(2010, 1, 1), date(2024, 1, 9))
# The gap-filled price analysis excludes the study period's last day.
PANEL_PERIOD = Period.ending_before(STUDY_PERIOD.first, STUDY_PERIOD.last)
# Incrementally updated tables have no end date.
RUNNING_PERIOD = Period(STUDY_PERIOD.first)


@dataclass(frozen=True)
class StudyConfig:
    """Input selection for a feature, training or serving job.

    Empty ``symbols`` selects all symbols. ``sentiment_file`` may be a plain CSV file or a folder
    published by a news job; if it is not set, the ``market_sentiment`` table is used.
    """

    symbols: tuple[str, ...] = ()
    period: Period = STUDY_PERIOD
    sentiment_file: str = ""
    separator: str = ","


PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_KEY = ("symbol", "trade_date")

# Model inputs in the order the network expects them. The first one is also the label.
FEATURES = (
    "close_price",
    "volume",
    "rsi",
    "macd",
    "signal_line",
    "upper_band",
    "lower_band",
    "sentiment",
)
SEQUENCE_LENGTH = 60
TRAIN_RATIO = 0.8
