"""Tests for the command-line interface."""

import logging

import pytest

from tests.support import day, collect_sorted_tuples
from tickertide.cli import build_parser, main
from tickertide.plans.catalog import QUERIES
from tickertide.session import ROCKSDB_STATE_OPTIONS


@pytest.fixture(autouse=True)
def restore_session_and_logging(spark, set_option):
    for name, value in {
        "spark.sql.session.timeZone": "UTC",
        **ROCKSDB_STATE_OPTIONS,
    }.items():
        set_option(name, value)
    yield
    logging.getLogger("tickertide").setLevel(logging.NOTSET)


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_passes_options_to_query_and_saves_result(spark, odd, tmp_path):
    period_args = ["--first", "2020-01-03", "--last", "2020-01-04"]
    main(["complete_bars", odd, *period_args, "--save", f"{tmp_path}/result"])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_tuples(saved_df.select("trade_date").distinct()) == [
        (day(2),),
        (day(3),),
    ]


def test_passes_grouped_options_to_study_config(spark, odd, tmp_path):
    study_args = ["--symbols", "LONG,IDLE", "--last", "2020-01-20"]
    main(["feature_table", odd, *study_args, "--save", f"{tmp_path}/result"])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_tuples(saved_df, "symbol", "trade_date") == [
        ("IDLE", day(19)),
        ("LONG", day(19)),
    ]


def test_job_prints_result_and_logs_reports(odd, tmp_path, capsys, caplog):
    main(["ingest_news_files", odd, "--output-dir", str(tmp_path), "--show", "2"])
    assert "record_no" in capsys.readouterr().out
    assert "unclosed_quote" in caplog.text
    assert (tmp_path / "news_records").is_dir()
