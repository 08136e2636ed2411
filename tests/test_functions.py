"""Tests for column functions against known values. The malformed strings are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from tickertide.functions import arrays, numeric, text, times
from tickertide.sources.tables import create_local_table

NAN = float("nan")


def apply(spark, column_fn, values, data_type="string"):
    df = create_local_table(
        spark, enumerate(values), f"id int, value {data_type}"
    ).orderBy("id")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def evaluate_aggregate(spark, agg_fn, pairs):
    df = create_local_table(spark, pairs, "x double, y double").repartition(3)
    return df.agg(agg_fn(col("x"), col("y"))).first()[0]


def test_has_text_treats_unicode_whitespace_and_separators_as_blank(spark):
    blank = ["", " \t\r\n", "\xa0\u2003\u3000", "\x1c\x1f\x85"]
    non_blank = [" x ", "\u200b", "\ufeff", "\x00", "NA"]
    assert len(text.WHITE_SPACE) == 29
    assert (
        apply(spark, text.has_text, [None, *blank, *non_blank])
        == [False] * 5 + [True] * 5
    )


def test_words_strips_surrounding_punctuation_and_drops_single_characters(spark):
    titles = [
        '"Up," a U.S. sell-off!',
        "📈 📈📈 (x) -- isn't",
        "one\xa0two\x1fthree\u200bfour",
        "",
    ]
    assert apply(spark, text.words, titles) == [
        ["Up", "U.S", "sell-off"],
        ["📈📈", "isn't"],
        ["one", "two", "three\u200bfour"],
        [],
    ]


def test_valid_timestamps_parse_to_instant_and_utc_date(spark):
    iso_by_raw = {
        "2021-03-04": "2021-03-04T00:00:00+00:00",
        "2021-03-04 15:30:59 UTC": "2021-03-04T15:30:59+00:00",
        "2021-09-26T02:30:00": "2021-09-26T02:30:00+00:00",
        "2020-02-29T23:59:59Z": "2020-02-29T23:59:59+00:00",
        "2021-03-04 22:00:00-04:00": "2021-03-05T02:00:00+00:00",
        "2021-03-04T01:00:00+05:30": "2021-03-03T19:30:00+00:00",
        "1969-12-31 23:59:59": "1969-12-31T23:59:59+00:00",
        "1678-01-01": "1678-01-01T00:00:00+00:00",
        "2261-12-31 12:00:00": "2261-12-31T12:00:00+00:00",
    }
    instants = [
        datetime.fromisoformat(iso).astimezone(timezone.utc)
        for iso in iso_by_raw.values()
    ]
    epoch_seconds = apply(
        spark, lambda raw: unix_seconds(times.parse_timestamp(raw)), iso_by_raw
    )
    utc_dates = apply(
        spark, lambda raw: times.to_utc_date(times.parse_timestamp(raw)), iso_by_raw
    )
    assert epoch_seconds == [instant.timestamp() for instant in instants]
    assert utc_dates == [instant.date() for instant in instants]


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        *(
            None,
            "",
            "3 hours ago",
            "17/05/2022",
            "2021-3-4",
            "2021-02-29",
            "2021-13-01",
        ),
        *("1677-12-31", "2262-01-01", "0000-00-00 00:00:00 UTC", "２０２１-03-04"),
        *(
            " 2021-03-04",
            "2021-03-04\n",
            "2021-03-04 UTC",
            "2021-03-04Z",
            "2021-03-04 15:30",
        ),
        *("2021-03-04 24:00:00", "2021-03-04 23:59:60", "2021-03-04 15:30:00.5"),
        *(
            "2021-03-04 15:30:00 EST",
            "2021-03-04 15:30:00+0530",
            "2021-03-04 15:30:00+05:60",
        ),
    ]
    assert apply(spark, times.parse_timestamp, invalid) == [None] * len(invalid)


def test_ceil_fraction_is_exact(spark):
    assert apply(
        spark, lambda n: numeric.ceil_fraction(n, 0.55), [100, 101], "int"
    ) == [55, 56]
    actual = apply(spark, lambda n: numeric.ceil_fraction(n, 0.8), range(200), "int")
    assert actual == [(4 * n + 4) // 5 for n in range(200)]
    with pytest.raises(ValueError, match="ratio"):
        numeric.ceil_fraction(lit(1), 0)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 6), (2, 4), (3, 2), (9, None)], -1),
        ([(1, 6), (2, 4), (3, None)], None),
        ([(0.1, n) for n in range(30)] + [(5, None)], None),
    ],
)
def test_correlation_requires_three_pairs_and_nonzero_variance(spark, pairs, expected):
    assert evaluate_aggregate(spark, numeric.correlation, pairs) == pytest.approx(
        expected
    )


def test_scatter_fills_missing_indices_with_null(spark):
    entries = [
        [],
        [(0, 1.0)],
        [(1, None), (3, 2.0)],
        [(0, 5.0), (1, 6.0), (2, 7.0), (3, 8.0)],
    ]
    data_type = "array<struct<index int, value double>>"
    assert apply(
        spark, lambda value: arrays.scatter(value, lit(4)), entries, data_type
    ) == [
        [None, None, None, None],
        [1.0, None, None, None],
        [None, None, None, 2.0],
        [5.0, 6.0, 7.0, 8.0],
    ]
