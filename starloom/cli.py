"""Command-line interface: ``python -m starloom <command>`` or ``spark-submit starloom/__main__.py <command>``.

Credentials are read from environment variables whose names are passed as options, so they never
appear in the process list or shell history.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import Job, get_all_jobs
from starloom.operators.constraints import ConstraintViolation
from starloom.plans.ingestion.countries import append_places
from starloom.plans.ingestion.fetching import Geocoder, scrape_into_database
from starloom.plans.ingestion.scraping import TABLE_CLASS
from starloom.plans.warehouse.build import PAYLOAD_LAYOUTS, WRITE_MODES
from starloom.plans.warehouse.extract import (
    SOURCE_TABLES,
    build_from_database,
    extract_source,
)
from starloom.plans.warehouse.schema import register_views
from starloom.plans.warehouse.upkeep import erase_users, refresh_warehouse
from starloom.session import get_session, stage
from starloom.sources.database import Database, append_table
from starloom.sources.feeds import SCHEMAS, Feeds, SchemaMismatch
from starloom.sources.tables import TableExists
from starloom.sources.versions import ConcurrentWrite
from starloom.sources.web import Transport

# Parameters shared across jobs. Each one in a job's signature is exposed as a CLI option.
JOB_OPTIONS = {
    "target": {
        "help": "folder for the tables that the job stores (default: a new one in the shared folder)"
    },
    "mode": {
        "choices": WRITE_MODES,
        "help": "what to do about tables that exist (default: %(default)s)",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the date that splits the input (default: %(default)s)",
    },
    "payloads": {
        "choices": PAYLOAD_LAYOUTS,
        "help": "where the daily fact keeps its payloads (default: %(default)s)",
    },
    "max_distance": {
        "type": int,
        "help": "most edits between two names that match (default: %(default)s)",
    },
    "css_class": {"help": "class of the table to scrape (default: %(default)s)"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If a load is rejected, print the error and exit with status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "into", None) and not options.jdbc_url:
        parser.error("--into needs --jdbc-url")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result_df = options.run(get_session(f"starloom {options.command}"), options)
    except (ConcurrentWrite, ConstraintViolation, SchemaMismatch, TableExists) as error:
        parser.exit(1, f"starloom: {error}\n")
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a warehouse, ingestion or analytics job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job_fn: Job, handler: Job, reads_source: bool = True
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        if reads_source:
            subparser.add_argument(
                "--source", required=True, help="folder of the raw tables"
            )
        subparser.add_argument(
            "--output",
            help="new Parquet folder for the result (default: show its first rows)",
        )
        subparser.set_defaults(run=handler, job=job_fn)
        return subparser

    for name, job in sorted(get_all_jobs().items()):
        job_parser = add_command(name, job, _run_job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in JOB_OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                job_parser.add_argument(
                    flag, default=parameter.default, **JOB_OPTIONS[parameter.name]
                )

    extract_parser = add_command("extract", extract_source, _run_extract)
    extract_parser.add_argument(
        "--table", required=True, help="the database table, as schema.name"
    )
    extract_parser.add_argument(
        "--as",
        dest="name",
        required=True,
        choices=SCHEMAS,
        help="the raw table that it becomes",
    )
    extract_parser.add_argument(
        "--split-by", help="column whose range is shared among the connections"
    )
    _add_database_options(extract_parser)

    build_parser = add_command(
        "database_build", build_from_database, _run_database_build, reads_source=False
    )
    build_parser.add_argument(
        "--target", required=True, help="folder for the extracts and the warehouse"
    )
    build_parser.add_argument("--mode", default="error", **JOB_OPTIONS["mode"])
    build_parser.add_argument("--payloads", default="array", **JOB_OPTIONS["payloads"])
    for source, table_name in SOURCE_TABLES.items():
        build_parser.add_argument(
            f"--{source.replace('_', '-')}",
            default=table_name,
            help="default: %(default)s",
        )
    _add_database_options(build_parser)

    refresh_parser = add_command("refresh", refresh_warehouse, _run_refresh)
    refresh_parser.add_argument(
        "--target", required=True, help="folder of the warehouse and its source copies"
    )
    refresh_parser.add_argument(
        "--load-number", required=True, type=int, help="the batch's own positive number"
    )

    erase_parser = add_command("erase", erase_users, _run_erase, reads_source=False)
    erase_parser.add_argument(
        "--target", required=True, help="folder of the warehouse and its source copies"
    )
    erase_parser.add_argument(
        "--users", required=True, help="Parquet table with the column user_id"
    )

    _add_database_options(
        add_command("append_places", append_places, _run_append_places)
    )

    scrape_parser = add_command("scrape", scrape_into_database, _run_scrape)
    scrape_parser.add_argument(
        "--target", required=True, help="folder for fetched pages, answers and rejects"
    )
    scrape_parser.add_argument(
        "--css-class", default=TABLE_CLASS, **JOB_OPTIONS["css_class"]
    )
    scrape_parser.add_argument(
        "--endpoint", required=True, help="URL of the geocoding service"
    )
    scrape_parser.add_argument(
        "--key-variable",
        dest="key",
        required=True,
        type=_get_env_secret,
        help="variable holding its API key",
    )
    scrape_parser.add_argument(
        "--concurrency",
        type=int,
        default=Transport.concurrency,
        help="most requests open at once",
    )
    _add_database_options(scrape_parser)

    query_parser = add_command("sql", _run_query, _run_query, reads_source=False)
    query_parser.add_argument("--target", required=True, help="folder of the warehouse")
    query_parser.add_argument(
        "--into", help="database table, as schema.name, to append the result to"
    )
    query_parser.add_argument("statement")
    _add_database_options(query_parser, required=False)
    return parser


def _add_database_options(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument("--jdbc-url", required=required)
    parser.add_argument("--user")
    parser.add_argument(
        "--password-variable",
        dest="password",
        type=_get_env_secret,
        help="variable holding the password",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at once",
    )


def _get_env_secret(variable: str) -> str:
    if variable not in os.environ:
        raise argparse.ArgumentTypeError("no environment variable has that name")
    return os.environ[variable]


def _database_from_options(options: argparse.Namespace) -> Database:
    credentials = {
        name: value
        for name in ("user", "password")
        if (value := getattr(options, name)) is not None
    }
    return Database(options.jdbc_url, credentials, options.connections)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in JOB_OPTIONS
    }
    return options.job(spark, options.source, **job_kwargs)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return extract_source(
        spark,
        _database_from_options(options),
        options.table,
        options.name,
        options.source,
        options.split_by,
    )


def _run_database_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table_names = {source: getattr(options, source) for source in SOURCE_TABLES}
    return build_from_database(
        spark,
        _database_from_options(options),
        options.target,
        table_names,
        options.mode,
        options.payloads,
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return refresh_warehouse(
        Feeds(spark, options.source), options.target, options.load_number
    )


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return erase_users(spark.read.parquet(options.users), options.target)


def _run_append_places(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return append_places(
        Feeds(spark, options.source).responses, _database_from_options(options)
    )


def _run_scrape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    transport = Transport(concurrency=options.concurrency)
    geocoder = Geocoder(options.endpoint, options.key, transport)
    urls_df = Feeds(spark, options.source).read("page_urls")
    return scrape_into_database(
        urls_df,
        options.target,
        transport,
        geocoder,
        _database_from_options(options),
        options.css_class,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a stored warehouse."""
    register_views(spark, options.target)
    result_df = spark.sql(options.statement)
    if options.into:
        result_df = stage(result_df)
        append_table(result_df, _database_from_options(options), options.into)
    return result_df
