"""CLI entry point: `python -m termwise list` and `python -m termwise run NAME --input FOLDER`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from termwise.catalog import all_queries, get_query_summary
from termwise.config import ReportConfig
from termwise.errors import TermwiseError
from termwise.session import build_session
from termwise.sources.store import StoredTable

# Job-specific options, mapping each parameter name to its CLI flag.
_JOB_OPTIONS = {
    "strict": "--strict",
    "redo": "--redo",
    "score_only": "--score-only",
    "scored_term": "--scored-term",
    "held_out_from": "--held-out-from",
    "dates": "--snapshot",
    "view": "--view",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = (
            f"{name:32}{get_query_summary(query)}\n"
            for name, query in all_queries().items()
        )
        sys.stdout.write("".join(lines))
        return 0

    query = all_queries().get(args.name)
    if query is None:
        parser.error(f"there is no query or job {args.name}; see `list`")
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    for name in options.keys() - query_params.keys():
        parser.error(f"{args.name} does not take {_JOB_OPTIONS[name]}")
    if "output" in query_params:
        options["output"] = args.output

    spark = build_session(f"termwise {args.name}")
    # Jobs log the locations of their live tables, so send logs to stdout.
    logger = logging.getLogger("termwise")
    console_handler = logging.StreamHandler(sys.stdout)
    logger.setLevel(logging.INFO)
    logger.addHandler(console_handler)
    try:
        result = query(spark, args.input, _build_config(args), **options)
        if args.output and "output" not in query_params:
            print(StoredTable(spark, args.output).publish(result).path)
        elif args.show:
            result.show(args.show)
    except TermwiseError as error:
        print(f"termwise: {error}", file=sys.stderr)
        return 1
    finally:
        logger.removeHandler(console_handler)
    return 0


def _build_config(args: argparse.Namespace) -> ReportConfig:
    config = ReportConfig(year=args.year, as_of=args.as_of, cohort_floor=args.floor)
    return config.corrected() if args.corrected else config


def _parse_date_and_year(text: str) -> tuple[date, int]:
    try:
        date_str, year_str = text.split(":")
        return date.fromisoformat(date_str), int(year_str)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not like 2020-10-15:2021"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    defaults = ReportConfig()
    parser = argparse.ArgumentParser(
        "termwise", description="Student-progress analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")
    add = subparsers.add_parser("run", help="run one query or job").add_argument
    add("name")
    add(
        "--input",
        required=True,
        help="folder of the source tables, or catalog:DATABASE",
    )
    add(
        "--output",
        help="folder in which to store the result, or in which a job keeps its tables",
    )
    add(
        "--year",
        type=int,
        default=defaults.year,
        help="academic year (default: %(default)s)",
    )
    add(
        "--floor",
        type=int,
        default=defaults.cohort_floor,
        help="term code (default: %(default)s)",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=defaults.as_of,
        help="date (default: today)",
    )
    add(
        "--corrected",
        action="store_true",
        help="repair the report's misspellings and band gaps",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    add(
        "--strict",
        action="store_true",
        help="fail while any roster lookup is ambiguous",
    )
    add("--redo", action="store_true", help="do again what an earlier run has finished")
    add(
        "--score-only",
        action="store_true",
        help="use the stored model instead of training one",
    )
    add(
        "--scored-term",
        type=int,
        metavar="TERM",
        help="term whose stop-out risk is scored",
    )
    add(
        "--held-out-from",
        type=int,
        metavar="TERM",
        help="first award term not to learn from",
    )
    add(
        "--view", help="catalog name under which reporting tools read the newest roster"
    )
    add(
        "--snapshot",
        dest="dates",
        action="append",
        type=_parse_date_and_year,
        metavar="DATE:YEAR",
        help="a snapshot to backfill; may be repeated",
    )
    return parser
