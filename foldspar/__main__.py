"""Command-line entry point: ``python -m foldspar JOB SETTINGS_FILE [--mode MODE]``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import foldspar
from foldspar.jobs import JOBS, run_job
from foldspar.session import build_session
from foldspar.settings import MODES

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="foldspar", description=foldspar.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.purpose, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("settings_file", help="a YAML, TOML or JSON file")
        if name in ("select", "search"):
            subparser.add_argument(
                "--mode", choices=MODES, help="overrides the file's mode"
            )
    job_args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(foldspar.__name__).setLevel(logging.INFO)
    try:
        result = run_job(build_session(), **job_args)
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"foldspar: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
