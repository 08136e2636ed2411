"""Small input tables that cover edge cases. All data is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.support import (
    append_parquet_files,
    make_bar_rows,
    day,
    generate_random_walk,
    make_sentiment_rows,
)
from tickertide.forecasting.network import Architecture, Model
from tickertide.forecasting.store import to_tensor_rows

NAN = float("nan")
VALENCES = {
    "gain": 2.0,
    "strong": 2.5,
    "rally": 1.5,
    "weak": -1.5,
    "crash": -3.0,
    "calm": 0.1,
    "déçu": -1.2,
    "sell-off": -2.0,
    "unused": 1.0,
}
MODIFIER_KINDS = {
    "very": "booster",
    "slightly": "dampener",
    "not": "negator",
    "isn't": "negator",
}

_WORDS = [*VALENCES][:-1] + [
    *MODIFIER_KINDS,
    "but",
    "shares",
    "a",
    "27%",
    "📈",
    "株価",
    "İ",
    "u.s.",
    "--",
]
_SEPARATORS = [" "] * 9 + ["  ", "\t", "\n", "\xa0", "\u2003", "\x1f", "\x85", "\u200b"]
_PUNCTUATION = [""] * 9 + ["!", "?", ",", '"', "...", "!?", "”"]


def make_timestamp(day_offset: int, hours: float = 0) -> datetime:
    return datetime(2020, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day_offset, hours=hours
    )


def make_edge_case_title(rng: random.Random, num_words: int | None = None) -> str:
    parts = []
    for _ in range(num_words or rng.randint(1, 9)):
        word = rng.choice([str, str, str.upper, str.title])(rng.choice(_WORDS))
        parts += [
            rng.choice(_PUNCTUATION),
            word,
            rng.choice(_PUNCTUATION),
            rng.choice(_SEPARATORS),
        ]
    return rng.choice([str] * 5 + [str.upper])("".join(parts))


def make_news_rows(num_rows: int = 900) -> list[tuple]:
    rng, rows = random.Random(1), []
    formats = ["%F %T UTC", "%FT%TZ", "%F %T-04:00", "%FT%T+05:30", "%F %T", "%F"]
    edge_case_timestamps = [
        None,
        "",
        "soon",
        "2021-02-30",
        "1500-01-01",
        "2042-03-05",
        "1969-12-31 23:59:59",
    ]
    edge_case_timestamps += ["1678-01-01 00:00:00+05:30", "2261-12-31T23:59:59-04:00"]
    for news_id in range(num_rows):
        published_at = make_timestamp(rng.randint(0, 70), rng.randint(0, 23))
        raw_timestamp = published_at.strftime(rng.choice(formats))
        title = make_edge_case_title(rng)
        symbol = rng.choice(["LONG", "GAPS", "ZERO", "long", "NONE", None])
        if news_id % 3 == 0:
            published_at = make_timestamp(45)
            raw_timestamp = "2020-02-15 00:00:00 UTC"
            symbol = "LONG"
        if news_id % 17 == 0:
            raw_timestamp = rng.choice(edge_case_timestamps)
        if news_id % 19 == 0:
            title = rng.choice([None, "", " \t", "\u3000", "\u200b", "NA", "!"])
        received_at = published_at + timedelta(
            hours=rng.choice([-1, 0, 5, 168, 169, 35_000, 36_000])
        )
        rows.append(
            (
                7 * news_id - 50,
                raw_timestamp,
                title,
                symbol,
                rng.choice(["Wire", "", None]),
                received_at,
            )
        )
    return rows


def make_news_file_rows() -> list[tuple]:
    body = '2020-01-02,"Shares, ""very""\nstrong"\r\n\r\nNA,gain\n2020-01-03\n2020-01-03,weak!,x'
    texts = [
        None,
        "",
        "\ufeff\n",
        "Date,Article_title",
        'Date,Article_title\n1,"cut',
        "date\n1",
    ]
    texts += [f"\ufeffDate,Article_title\n{body}"] * 2
    return [
        (file_id, f"export-{file_id}.csv", text) for file_id, text in enumerate(texts)
    ]


def make_edge_case_bar_rows() -> list[tuple]:
    closes = generate_random_walk(3, 140)
    rows = [
        *make_bar_rows("LONG", generate_random_walk(1, 1150)),
        *(
            row
            for row in make_bar_rows("GAPS", generate_random_walk(2, 300))
            if row[1].day % 20 > 8
        ),
        *make_bar_rows(
            "HALT",
            closes[:50] + [closes[50]] * 40 + closes[51:100] + [closes[100]] * 30,
        ),
        *make_bar_rows(
            "ZERO", closes[:30] + [0.0, 0.0] + closes[30:120] + [0.0] + closes[120:]
        ),
        *make_bar_rows("SPIKE", closes[:25] + [1e6] + closes[25:]),
        *make_bar_rows(
            "LATE.B", [None, NAN, *closes[:60], NAN, None, *closes[60:]], first=200
        ),
        *make_bar_rows("BELOW", [-close for close in closes]),
        *make_bar_rows("FLAT", [7.1] * 50),
        *make_bar_rows("VOID", [None, NAN]),
        *make_bar_rows("ONE", [3.0]),
        *make_bar_rows("TWENTY", closes[:20]),
        *make_bar_rows("BRIEF", closes[:25]),
        *make_bar_rows("SHORT", closes[:92], first=400),
        *make_bar_rows("JUST", closes[:93], first=400),
        *make_bar_rows("UNHEARD", closes[:30], first=1400),
        *((*row[:-1], 0) for row in make_bar_rows("IDLE", closes)),
        ("ONE", day(1), 1.0, None, 1.0, 1.0, 5),
        ("ONE", day(2), 1.0, 1.0, 1.0, 2.0, None),
        ("OLD", date(2009, 12, 31), 1.0, 1.0, 1.0, 1.0, 1),
        *(
            ("EDGE", date(2024, 1, day_of_month), 1.0, 1.0, 1.0, 1.0, 2**40)
            for day_of_month in (8, 9, 10)
        ),
    ]
    return rows + rows[::11] + [rows[45]] * 1500


def make_download_rows() -> list[tuple]:
    def make_quote(symbol: str, close: float | None, volume: int | None = 9) -> tuple:
        return symbol, close, close, close, close, volume

    rows = [
        (
            5,
            make_timestamp(1500),
            day(30),
            [make_quote("LONG", 55.0), make_quote("ONE", None, None)],
        ),
        (
            2,
            make_timestamp(1501),
            day(30),
            [make_quote("LONG", 56.0), make_quote("GAPS", NAN)],
        ),
        (3, make_timestamp(1501), day(30), [make_quote("LONG", 57.0)]),
        (4, make_timestamp(1502), day(30), [make_quote("LONG", 58.0, None)]),
        (
            4,
            make_timestamp(1502),
            day(29),
            [make_quote("FLAT", 8.0), make_quote("LONG", 0.0, 0)],
        ),
        (6, make_timestamp(1502), day(31), []),
        (
            6,
            make_timestamp(1502),
            day(0),
            [make_quote("ONE", 3.0, 100), make_quote("VOID", 2.0)],
        ),
        *(
            (7, make_timestamp(1400), day(n), [make_quote("NEW", 10.0 + n % 5)])
            for n in range(1500, 1525)
        ),
        *(
            (8, make_timestamp(1400), day(n), [make_quote("TWENTY", 4.0)])
            for n in range(20)
        ),
    ]
    return rows + rows[:3]


def make_lexicon_tables() -> dict[str, list[tuple]]:
    return {
        "sentiment_lexicon": [*VALENCES.items()],
        "sentiment_modifiers": [*MODIFIER_KINDS.items()],
    }


def make_weight_rows() -> list[tuple]:
    return to_tensor_rows(Model.untrained(Architecture(), seed=5))


def write_edge_case_tables(data_dir: Path) -> str:
    watchlists = [
        [],
        ["NONE"],
        ["HALT", "halt", "ZERO", "HALT", "VOID", "FLAT"],
        ["JUST", "SHORT", "ONE"],
        ["GAPS", "LONG", "JUST"],
        ["ZERO", "HALT"],
    ]
    return append_parquet_files(
        data_dir,
        news_articles=make_news_rows(),
        news_files=make_news_file_rows(),
        daily_bars=make_edge_case_bar_rows(),
        price_downloads=make_download_rows(),
        watchlists=enumerate(watchlists),
        market_sentiment=[
            row for n, row in enumerate(make_sentiment_rows(1200)) if n > 350 or n % 13
        ],
        network_weights=make_weight_rows(),
        **make_lexicon_tables(),
    )
