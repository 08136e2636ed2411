"""Helpers for publication timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# The full years a nanosecond timestamp can represent; anything else is treated as a typo.
# This range also limits every table keyed by publication date to about 213,000 rows.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\d(?:[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?: UTC|Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` and time zone; null for any other text.

    The time follows a space or ``T``. The zone is `` UTC``, ``Z`` or an offset like ``-04:00``,
    and defaults to UTC.
    """
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    seconds = (local_time - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
    hours, minutes = (substring(text, pos, 2).try_cast("int") for pos in (21, 24))
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    has_offset = octet_length(text) == len("yyyy-MM-dd HH:mm:ss+HH:mm")
    offset = when(has_offset, sign * (hours * 3600 + minutes * 60)).otherwise(0)
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return when(
        in_range & text.rlike(_TIMESTAMP_PATTERN), timestamp_seconds(seconds - offset)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
