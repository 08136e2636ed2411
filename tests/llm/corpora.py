"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickertide.sources.tables import create_local_table

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key_id key_text row copy kept bits count data start end spans words hash score lang_pred "
    "slot block before size section found a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, a very long text, duplicates, a reused id and Unicode."""
    long_text = "\n".join(generate_text(100 + line, 60) for line in range(400))
    duplicate_text = "\n".join(generate_text(line, 50) for line in range(3))
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, "one"),
        (4, long_text),
        (5, long_text[50_000:90_000]),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(7, 120)),
        (7, generate_text(8, 120)),
        (None, generate_text(8, 120)),
        (None, generate_text(9, 120)),
        (None, None),
        (-8, "数据 🙂 İstanbul ÉCOLE x\x00y " * 30),
    ]


def make_duplicate_rows() -> list[tuple[int | None, str | None]]:
    """Return two large groups of identical rows, plus a row that shares lines with one group."""
    text = "\n".join(generate_text(30 + line, 40) for line in range(3))
    return (
        [(None, None)] * 150 + [(41, f"{text}\nend")] * 200 + [(40, f"start\n{text}")]
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string" + extra_schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def query_duckdb_multiset(statement: str, **tables: DataFrame) -> Counter:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return Counter(conn.sql(statement).fetchall())
