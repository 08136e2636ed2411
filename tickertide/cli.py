"""Run any query or job by name from the command line or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from typing import Any

from tickertide.plans.catalog import QUERIES
from tickertide.session import build_session

_PARSERS = {
    int: int,
    float: float,
    str: str,
    bool: lambda text: ("false", "true").index(text.lower()) == 1,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}
_HELP = {
    "first": "first day of the period",
    "last": "last day of the period",
    "model_dir": "model folder of a training job, in place of the network_weights table",
    "symbols": "comma-separated symbols, in place of all",
    "sentiment_file": "CSV file of daily sentiment, in place of market_sentiment",
    "multi_line": "false if no field holds a line break, so that large files can be split",
    "export_path": "CSV files to read in place of the news_files table",
    "deliveries": "least number of micro-batches to cut the new rows into",
    "partition_months": "months per stored partition; fewer make small updates cheaper",
    "limit": "how many of the newest headlines to keep",
}


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> None:
    """Run the selected query, then show its first rows or write the full result to Parquet."""
    options = vars(build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickertide").setLevel(logging.INFO)

    query = queries[options["query"]]
    spark = build_session(options["local_cores"])
    result_df = query(
        spark, options["data_dir"], **_build_arguments(_get_defaults(query), options)
    )
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show(options["show"], truncate=60)


def build_parser(queries: Mapping[str, Callable] = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, deriving options from the query's signature."""
    parser = argparse.ArgumentParser(prog="tickertide", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
        if "output_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output-dir", help="folder for the job's tables and reports"
            )
        for option, default in _flatten_settings(_get_defaults(query)):
            help_parts = (
                _HELP.get(option),
                None if default in ("", ()) else f"default: {default}",
            )
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=_PARSERS[type(default)],
                default=default,
                help="; ".join(filter(None, help_parts)),
            )
    return parser


def _get_defaults(query: Callable) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.items()
    return {
        name: param.default
        for name, param in parameters
        if param.default is not param.empty
    }


def _flatten_settings(defaults: dict[str, Any]) -> Iterator[tuple[str, Any]]:
    """Yield ``(name, default)`` for each parameter of a supported type, flattening dataclasses."""
    for name, default in defaults.items():
        if is_dataclass(default):
            yield from _flatten_settings(vars(default))
        elif type(default) in _PARSERS:
            yield name, default


def _build_arguments(
    defaults: dict[str, Any], options: dict[str, Any]
) -> dict[str, Any]:
    return {
        name: (
            replace(default, **_build_arguments(vars(default), options))
            if is_dataclass(default)
            else options.get(name, default)
        )
        for name, default in defaults.items()
    }
