"""Tests for ingesting raw CSV exports. The malformed files are synthetic test data."""

import random
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.odd_tables import make_news_file_rows, make_lexicon_tables
from tests.support import append_parquet_files, table, collect_sorted_tuples
from tickertide.functions.csv import MISSING_MARKERS
from tickertide.operators import headlines
from tickertide.plans import news
from tickertide.sources import news_csv
from tickertide.sources.outputs import JobOutput
from tickertide.sources.tables import MissingColumnError
from tickertide.sources.versions import VersionedFolder


def read_with_reference_parser(files):
    """Return the audit rows and records produced by the character-by-character reference parser."""
    audit, parsed_records = [], []
    for file_id, name, text in files:
        records = None if text is None else plain.parse_csv_records(text)
        if not records or not {"Date", "Article_title"} <= set(records[0]):
            header_error = "missing_column" if records else "empty"
            reject_reason = "unclosed_quote" if records is None else header_error
            audit.append(
                (
                    file_id,
                    name,
                    "not_found" if text is None else reject_reason,
                    None,
                    None,
                    None,
                )
            )
            continue
        column_indices = [
            records[0].index(header) for header in ("Date", "Article_title")
        ]
        values = [
            ["".join(record[i : i + 1]) for i in column_indices]
            for record in records[1:]
        ]
        values = [
            [None if value in MISSING_MARKERS else value for value in row]
            for row in values
        ]
        parsed_records += [
            (file_id, record_no, *row) for record_no, row in enumerate(values, start=1)
        ]
        null_counts = [sum(row[i] is None for row in values) for i in (1, 0)]
        audit.append((file_id, name, "ok", len(values), *null_counts))
    return sorted(audit), sorted(parsed_records)


def assert_matches_reference_parser(spark, files):
    audit, records = read_with_reference_parser(files)
    files_df = table(spark, "news_files", files)
    assert collect_sorted_tuples(news_csv.audit_files(files_df)) == audit
    assert collect_sorted_tuples(news_csv.parse_file_records(files_df)) == records
    return audit, records


def test_edge_case_files_have_expected_statuses_and_records(spark):
    audit, records = assert_matches_reference_parser(spark, make_news_file_rows())
    statuses = [
        "not_found",
        "empty",
        "empty",
        "ok",
        "unclosed_quote",
        "missing_column",
        "ok",
        "ok",
    ]
    assert [row[2] for row in audit] == statuses
    assert records[:4] == [
        (6, 1, "2020-01-02", 'Shares, "very"\nstrong'),
        (6, 2, None, "gain"),
        (6, 3, "2020-01-03", None),
        (6, 4, "2020-01-03", "weak!"),
    ]


def test_random_files_match_reference_parser(spark):
    rng = random.Random(0)
    headers = [
        "Date,Article_title\n",
        '\ufeff"Article_title",x,Date,Date\r\n',
        '\n\r\n"a,\nb",Date,Article_title\n',
        "\ufeff\ufeffDate,Article_title\n",
        "Date,Article_title",
        "",
    ]
    tokens = [
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "NA",
        "é📈",
        "\ufeff",
        "\\",
    ]
    texts = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for _ in range(3000)
    )
    assert_matches_reference_parser(
        spark, [(file_id, "f", text) for file_id, text in enumerate(texts)]
    )


def test_sample_files_match_reference_parser(spark, small):
    files = pq.read_table(f"{small}/news_files.parquet").to_pylist()
    audit, records = read_with_reference_parser(tuple(row.values()) for row in files)
    assert collect_sorted_tuples(news.news_file_audit(spark, small)) == audit
    assert collect_sorted_tuples(news.ingest_news_files(spark, small)) == records


def test_parses_large_file_with_long_field(spark):
    title = 'say ""x"",\n' * 50_000
    text = f'Date,Article_title\n2020-01-01,"{title}"\n' + "2020-01-02,short\n" * 50_000
    records_df = news_csv.parse_file_records(
        table(spark, "news_files", [(1, "long.csv", text)])
    )
    assert records_df.count() == 50_001
    assert records_df.filter("record_no = 1").first().title == title.replace('""', '"')


def test_daily_sentiment_matches_reference(spark, small):
    valences, modifier_types = (
        dict(
            zip(
                *pq.read_table(f"{small}/sentiment_{name}.parquet").to_pydict().values()
            )
        )
        for name in ("lexicon", "modifiers")
    )
    scores = defaultdict(list)
    for row in headlines.drop_undated(
        headlines.clean_news(news.ingest_news_files(spark, small))
    ).collect():
        scores[row.news_date].append(
            plain.score_headline(row.title, valences, modifier_types)
        )
    actual = dict(news.news_files_to_daily_sentiment(spark, small).collect())
    assert actual == pytest.approx(
        {day: fmean(values) for day, values in scores.items()}
    )


def test_job_writes_reports_and_rerun_replaces_output(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, news_files=make_news_file_rows(), **make_lexicon_tables()
    )
    output_dir = f"{tmp_path}/out"
    assert (
        news.news_files_to_daily_sentiment(
            spark, data_dir, output_dir, limit=None
        ).count()
        == 2
    )
    latest_df = news.news_files_to_daily_sentiment(spark, data_dir, output_dir, limit=1)
    assert collect_sorted_tuples(latest_df) == [(date(2020, 1, 3), -0.4199)]

    (csv_path,) = Path(
        VersionedFolder(spark, f"{output_dir}/daily_sentiment").current().path
    ).glob("*.csv")
    assert csv_path.read_text() == "date,sentiment_score_mean_day\n2020-01-03,-0.4199\n"
    output = JobOutput(spark, output_dir, "test")
    assert collect_sorted_tuples(output.table("reports/title_quality").read()) == [
        (8, 2, 0, 0, 6, 2)
    ]
    assert collect_sorted_tuples(output.table("reports/headline_cut").read()) == [
        (1, 3, date(2020, 1, 3), 1)
    ]
    assert collect_sorted_tuples(
        output.table("reports/rejected_files").read(), "file_id", "reason"
    ) == [
        (0, "not_found"),
        (1, "empty"),
        (2, "empty"),
        (4, "unclosed_quote"),
        (5, "missing_column"),
    ]


def test_job_reads_csv_from_export_path(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "Date,Article_title\n2020-01-01,Shares gain\n2020-01-01,Shares flat\n"
    )
    data_dir = append_parquet_files(tmp_path, **make_lexicon_tables())
    daily_df = news.news_files_to_daily_sentiment(
        spark, data_dir, export_path=str(export_path)
    )
    assert collect_sorted_tuples(daily_df) == [(date(2020, 1, 1), 0.2294)]


def test_read_news_csv_parses_records_and_rejects_missing_column(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    records = '"two\nlines",2020-01-01,"a ""b"", c"\n,NA,NA\n,x,""\n'
    export_path.write_text(f"Body,Date,Article_title\n{records}")
    news_df = news_csv.read_news_csv(spark, str(export_path))
    assert collect_sorted_tuples(news_df) == [
        (0, "2020-01-01", 'a "b", c'),
        (1, None, None),
        (2, "x", None),
    ]

    export_path.write_text("Date,Title\n2020-01-01,x\n")
    with pytest.raises(MissingColumnError, match="Article_title"):
        news_csv.read_news_csv(spark, str(export_path))
