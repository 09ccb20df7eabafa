"""Command-line entry point: ``python -m shiftbite.llm JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shiftbite.llm import queries
from shiftbite.session import build_session

JOBS = (
    queries.document_quality,
    queries.near_duplicates,
    queries.personal_data,
    queries.document_languages,
    queries.document_toxicity,
    queries.document_licenses,
    queries.source_mix,
    queries.packed_sequences,
    queries.approximate_neighbours,
    queries.exact_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shiftbite.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "input_dir", help="the folder with documents, labels and embeddings"
        )
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.input_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
