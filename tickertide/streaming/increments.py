"""Scheduled incremental batch updates. Each is idempotent and safe to rerun after interruption."""

from __future__ import annotations

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    lit,
    struct,
    to_timestamp,
    xxhash64,
)

from tickertide.functions.times import to_utc_date
from tickertide.operators import bars, headlines, indicators, scoring, sentiment
from tickertide.operators.distribution import broadcast_if_small
from tickertide.operators.scoring import Lexicon
from tickertide.settings import BAR_KEY, RUNNING_PERIOD, Period
from tickertide.sources.storage import materialize
from tickertide.sources.versions import VersionedTable
from tickertide.streaming.prices import usable_bars

ARRIVAL_TOTALS_SCHEMA = f"received_on date, news_date date, {sentiment.TOTALS_SCHEMA}, last_received_at timestamp"


def seed_history(history: VersionedTable, raw_bars: DataFrame) -> None:
    """Initialize the history table with deduplicated bars for all dates, if it does not exist."""
    if not history.exists():
        history.replace(bars.to_initial_revision(bars.distinct(raw_bars, Period())))


def merge_downloads(history: VersionedTable, downloads: DataFrame) -> None:
    """Upsert bars into the history table from complete quotes.

    Each stored bar records its fetch time, so replayed or out-of-order downloads never overwrite
    a newer quote with an older one. Only quotes newer than the stored revision are merged, so
    unchanged partitions are not rewritten.
    """
    join_keys = list(BAR_KEY)
    revision = struct(*bars.REVISION_ORDER)
    latest_quotes = materialize(
        bars.get_latest_complete_quotes(downloads), "winning-quotes"
    )
    revised_bars = history.read(history.partitions_of(latest_quotes)).filter(
        "download_id IS NOT NULL"
    )
    joined = latest_quotes.join(
        revised_bars.select(*join_keys, revision.alias("stored")), join_keys, "left"
    )
    is_newer = col("stored").isNull() | (revision > col("stored"))
    newer_quotes = materialize(joined.filter(is_newer).drop("stored"), "newer-quotes")
    upsert_keys = broadcast_if_small(newer_quotes.select(*join_keys))

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(upsert_keys, join_keys, "left_anti").unionByName(updates)

    if not newer_quotes.isEmpty():
        history.update(newer_quotes, upsert)


def refresh_indicators(
    table: VersionedTable, history: VersionedTable, period: Period = RUNNING_PERIOD
) -> DataFrame:
    """Update an indicator table to the current history version and return the recomputed symbols.

    The table checkpoints the last history version it processed. Diffing the partitions written
    since then finds symbols with new or changed bars, even if the job that merged them was
    interrupted before this step. Each changed symbol is recomputed in full because its averages
    depend on all prior bars. Only the recomputed rows are written.
    """
    current_version = history.versions.current().name
    processed_version = table.progress()
    current_bars = history.read(version=current_version)
    if processed_version is None:
        table.replace(
            indicators.build_indicator_rows(usable_bars(current_bars, period)),
            progress=current_version,
        )
        return current_bars.select("symbol").distinct()

    changed_partitions = history.partitions_changed_since(processed_version)
    new_bars = usable_bars(history.read(changed_partitions, current_version), period)
    old_bars = usable_bars(history.read(changed_partitions, processed_version), period)
    changed_symbols = (
        new_bars.join(old_bars, new_bars.columns, "left_anti")
        .select("symbol")
        .distinct()
    )
    changed_symbols = materialize(changed_symbols, "changed-symbols")
    if current_version != processed_version:
        affected_bars = bars.filter_by_symbols(
            current_bars, broadcast_if_small(changed_symbols)
        )
        table.replace_keys(
            changed_symbols,
            indicators.build_indicator_rows(usable_bars(affected_bars, period)),
            current_version,
        )
    return changed_symbols


def find_pending_increments(
    table: VersionedTable, news: DataFrame, first_month: date
) -> list[dict[str, str]]:
    """Return increments mapping each new or changed arrival date to its signature.

    Dates before ``first_month`` form one increment; the rest are grouped by month. A signature
    combines a date's row count with a hash of its IDs, so new rows are detected regardless of
    ``received_at``. Only ``news_id`` and ``received_at`` are read, and one row per date is
    collected to the driver.
    """
    signature_expr = concat_ws(":", count("*"), F.hex(bit_xor(xxhash64("news_id"))))
    daily_signatures = sorted(
        news.groupBy(to_utc_date(col("received_at"))).agg(signature_expr).collect()
    )
    committed = table.progress() or {}
    pending = [
        (day, signature)
        for day, signature in daily_signatures
        if committed.get(str(day)) != signature
    ]
    monthly_groups = groupby(
        pending, lambda entry: entry[0] >= first_month and entry[0].replace(day=1)
    )
    return [
        {str(day): signature for day, signature in entries}
        for _, entries in monthly_groups
    ]


def load_increment(
    table: VersionedTable, news: DataFrame, lexicon: Lexicon, increment: dict[str, str]
) -> None:
    """Score an increment's headlines and write their totals to an ``ARRIVAL_TOTALS_SCHEMA`` table.

    The totals overwrite existing rows for the same arrival dates and are committed together with
    those dates' signatures, so the load is idempotent.
    """
    days = sorted(increment)
    received_at = col("received_at")
    # A simple range predicate is pushed down to the scan, skipping files from other increments.
    start_ts, end_ts = (
        to_timestamp(lit(f"{day} 00:00:00Z")) for day in (days[0], days[-1])
    )
    news_in_range = news.filter(
        received_at.between(start_ts, end_ts + expr("INTERVAL 26 HOURS"))
    )
    in_increment = expr(
        "received_on IN ({})".format(", ".join(f"DATE '{day}'" for day in days))
    )
    increment_news = news_in_range.withColumn(
        "received_on", to_utc_date(received_at)
    ).filter(in_increment)

    group_keys = ["received_on", "news_date"]
    valid_news = headlines.drop_undated(headlines.clean_news(increment_news))
    scored = scoring.score(valid_news, lexicon, [*group_keys, "received_at"])
    table.update(
        sentiment.totals(
            scored, group_keys, F.max(received_at).alias("last_received_at")
        ),
        lambda existing, updates: existing.filter(~in_increment).unionByName(updates),
        progress=(table.progress() or {}) | increment,
    )


def aggregate_daily_totals(arrival_totals: DataFrame) -> DataFrame:
    """Aggregate totals by publication date across all arrival dates."""
    last_received = F.max("last_received_at").alias("last_received_at")
    return sentiment.add_totals(arrival_totals, ["news_date"], last_received)
