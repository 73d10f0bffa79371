"""Command-line interface: list and run jobs, load from HTTP endpoints, and query, publish or maintain staged tables."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from footfall.jobs import JOBS
from footfall.plans.inputs import read_readings
from footfall.plans.publishing import publish_staged
from footfall.plans.refresh import refresh_from_endpoints
from footfall.plans.staged_summaries import STAGED_TABLES
from footfall.plans.updates import load_new_pages, reload_counts
from footfall.session import build_session
from footfall.sources.csv_files import write_csv
from footfall.sources.jdbc_warehouse import JdbcWarehouse
from footfall.sources.paged_endpoint import (
    CONNECTIONS,
    PAGE_SIZE,
    Retries,
    http_endpoint,
)
from footfall.sources.sqlite_warehouse import SqliteWarehouse
from footfall.sources.staging import StagingArea

_JOB_OPTIONS = ("target", "ranges", "run_id", "partition_by")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    lines = [
        f"{name:32}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    ]
    print("\n".join(lines).replace("``", ""))


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = _get_job_options(arguments)
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    _output_result(job(build_session(), arguments.data, **options), arguments)


def _refresh(arguments: argparse.Namespace) -> None:
    endpoints = [
        http_endpoint(url, arguments.order_by)
        for url in (arguments.counts_url, arguments.sensors_url)
    ]
    options = _get_paging_options(arguments) | _get_job_options(arguments)
    _output_result(
        refresh_from_endpoints(build_session(), *endpoints, **options), arguments
    )


def _resume_load(arguments: argparse.Namespace) -> None:
    endpoint = http_endpoint(arguments.counts_url, arguments.order_by)
    result = load_new_pages(
        StagingArea(build_session(), arguments.target),
        endpoint,
        **_get_paging_options(arguments),
    )
    print(f"{result.records_added} records added from offset {result.start_offset}")
    if not result.complete:
        raise SystemExit("a page kept failing; run again to carry on from there")


def _run_reload(arguments: argparse.Namespace) -> None:
    spark = build_session()
    _output_result(
        reload_counts(
            StagingArea(spark, arguments.target), read_readings(spark, arguments.data)
        ),
        arguments,
    )


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    for folder in StagingArea(build_session(), arguments.target).unused_folders():
        print(folder)


def _sql(arguments: argparse.Namespace) -> None:
    _output_result(
        StagingArea(build_session(), arguments.target).sql(
            arguments.query, dict(arguments.parameters)
        ),
        arguments,
    )


def _publish_tables(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.database.startswith("jdbc:"):
        options = (
            json.loads(arguments.jdbc_options.read_text())
            if arguments.jdbc_options
            else None
        )
        warehouse = JdbcWarehouse(spark, arguments.database, options)
    else:
        warehouse = SqliteWarehouse(spark, arguments.database)
    publish_staged(StagingArea(spark, arguments.target), warehouse, arguments.tables)


def _get_paging_options(arguments: argparse.Namespace) -> dict:
    retries = Retries(arguments.attempts)
    return {
        "page_size": arguments.page_size,
        "connections": arguments.connections,
        "retries": retries,
    }


def _get_job_options(arguments: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.csv:
        write_csv(result_df, arguments.csv)
    else:
        result_df.show(arguments.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    target, paging, options, output = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser(
        "run", parents=[options, output], help="run a job on landed tables"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of landed tables")
    run.add_argument(
        "--target", help="the staging folder; without it, staged tables are not kept"
    )
    run.set_defaults(command=_run_job)

    refresh = subparsers.add_parser(
        "refresh",
        parents=[target, paging, options, output],
        help="download and stage all",
    )
    refresh.add_argument("counts_url")
    refresh.add_argument("sensors_url")
    refresh.set_defaults(command=_refresh)

    resume = subparsers.add_parser(
        "resume",
        parents=[target, paging],
        help="append the counts past the stored offset",
    )
    resume.add_argument("counts_url")
    resume.set_defaults(command=_resume_load)

    reload = subparsers.add_parser(
        "reload",
        parents=[target, output],
        help="replace the counts and log what changed",
    )
    reload.add_argument(
        "--data",
        required=True,
        help="the folder in which the next full load has landed",
    )
    reload.set_defaults(command=_run_reload)

    unused = subparsers.add_parser(
        "unused", parents=[target], help="list the folders that no table needs any more"
    )
    unused.set_defaults(command=_list_unused_folders)

    sql = subparsers.add_parser(
        "sql", parents=[target, output], help="query staged tables"
    )
    sql.add_argument("query")
    sql.add_argument(
        "--set",
        dest="parameters",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    sql.set_defaults(command=_sql)

    publish = subparsers.add_parser(
        "publish",
        parents=[target],
        help="replace tables in a SQL database with staged ones",
    )
    publish.add_argument("database", help="a JDBC URL or the path of a SQLite file")
    publish.add_argument(
        "--tables",
        nargs="+",
        default=STAGED_TABLES,
        help="by default, the eight of the refresh",
    )
    publish.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    publish.set_defaults(command=_publish_tables)
    return parser


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    target, paging, options, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    target.add_argument("--target", required=True, help="the staging folder")
    paging.add_argument("--page-size", type=int, default=PAGE_SIZE)
    paging.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="how many pages to request at a time",
    )
    paging.add_argument(
        "--attempts",
        type=int,
        default=Retries.attempts,
        help="how often to request a page at most",
    )
    paging.add_argument(
        "--order-by", help="the source column that keeps the pages in a fixed order"
    )
    options.add_argument(
        "--range",
        dest="ranges",
        nargs=2,
        action="append",
        metavar=("FIRST", "LAST"),
        help="replaces the lockdowns",
    )
    options.add_argument(
        "--run-id",
        help="a refresh that is started again under its id does only what is left",
    )
    options.add_argument(
        "--partition-by",
        action="append",
        metavar="COLUMN",
        help="splits the fact table",
    )
    output.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="otherwise, show this many rows"
    )
    return [target, paging, options, output]
