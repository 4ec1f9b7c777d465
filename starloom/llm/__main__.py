"""Command-line interface for corpus jobs: ``python -m starloom.llm <job> --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from starloom.llm.jobs import JOBS
from starloom.session import get_session, scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Apply a corpus operator to its whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = get_session(f"starloom {options.job.__name__}")
    with scratch(spark):
        options.job(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
