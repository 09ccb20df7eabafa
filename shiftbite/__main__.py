"""Command-line entry point: ``python -m shiftbite JOB INPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from shiftbite.catalog import discover_jobs
from shiftbite.errors import MissingInputError
from shiftbite.session import build_session
from shiftbite.sources.tables import Warehouse

logger = logging.getLogger("shiftbite")

_OPTION_TYPES = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def build_arg_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="shiftbite")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="the folder with the raw tables")
        subparser.add_argument(
            "--output-dir", help="the folder in which tables are stored"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "output_dir":
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_OPTION_TYPES[param.annotation.removesuffix(" | None")],
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it writes no tables itself, ``--output-dir`` saves its result by job name."""
    parser = build_arg_parser()
    options = vars(parser.parse_args(argv))
    name, output_dir, show_rows = (
        options.pop(key) for key in ("job", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)

    spark = build_session()
    job = discover_jobs()[name]
    try:
        if "output_dir" in inspect.signature(job).parameters:
            root = Warehouse(spark, output_dir).root
            logger.info("Storing tables under %s", root)
            result = job(spark, output_dir=root, **options)
        elif output_dir:
            result = Warehouse(spark, output_dir).replace(name, job(spark, **options))
        else:
            result = job(spark, **options)
    except (MissingInputError, ValueError) as error:
        parser.exit(1, f"{name}: {error}\n")
    if show_rows:
        result.show(show_rows, truncate=False)


if __name__ == "__main__":
    main()
