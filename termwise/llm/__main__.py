"""Command-line entry point: `python -m termwise.llm NAME --input FOLDER [--output FOLDER]`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from termwise.llm import queries
from termwise.session import build_session

QUERIES = (
    queries.archived_captures,
    queries.stratified_shards,
    queries.simhash_groups,
    queries.chunk_fingerprints,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.personal_data,
    queries.token_counts,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "termwise.llm", description="Run one corpus query."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--input", required=True, help="folder of the tables")
    parser.add_argument(
        "--output", help="new folder for the result; without one, rows are shown"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        build_session(f"termwise {args.name}"), args.input
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
