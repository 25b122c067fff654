"""Command-line interface. See ``python -m kickstand --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from kickstand import jobs
from kickstand.operators.audit import RuleViolation
from kickstand.plans.loading.reload import load_export
from kickstand.plans.reports import catalog
from kickstand.session import build_session
from kickstand.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except RuleViolation as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kickstand", description="A rental warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=jobs.__all__, metavar="job")
    run_parser.add_argument("source", help="folder of the input tables")
    run_parser.add_argument(
        "--out", dest="out_dir", help="folder to publish the results to"
    )
    run_parser.add_argument(
        "--trigger", help="keep a streaming job running, such as '1 minute'"
    )

    load_parser = add_command("load", _load_warehouse)
    load_parser.add_argument("csv_dir")
    load_parser.add_argument("out_dir")

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("source", help="folder of the warehouse")
    sql_parser.add_argument("statement")

    publish_parser = add_command("publish", _publish_database)
    publish_parser.add_argument("source", help="folder of the warehouse")
    publish_parser.add_argument("database")

    restore_parser = add_command("restore", _restore_version)
    restore_parser.add_argument("out_dir")
    restore_parser.add_argument("version", type=int)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs."""
    summaries = {
        name: inspect.getdoc(getattr(jobs, name)).splitlines()[0]
        for name in jobs.__all__
    }
    print("\n".join(f"{name:31}{summary}" for name, summary in summaries.items()))


def _run(arguments: argparse.Namespace) -> None:
    """Run a job and print the first rows of its result."""
    job = getattr(jobs, arguments.job)
    job_params = inspect.signature(job).parameters
    if arguments.trigger and "trigger" not in job_params:
        raise SystemExit(f"{arguments.job} is not a streaming job")
    cli_options = {"out_dir": arguments.out_dir, "trigger": arguments.trigger}
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }

    spark = build_session(arguments.master)
    result = job(spark, arguments.source, **job_kwargs)
    if arguments.out_dir and "out_dir" not in job_params:
        result = Store(spark, arguments.out_dir).save(arguments.job, result)
    result.show(arguments.rows, truncate=False)


def _load_warehouse(arguments: argparse.Namespace) -> None:
    """Atomically replace a warehouse's tables from a directory of nine CSV files."""
    spark = build_session(arguments.master)
    jobs.table_row_counts(
        spark, load_export(spark, arguments.csv_dir, arguments.out_dir)
    ).show()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement against a warehouse's tables, views and function."""
    spark = build_session(arguments.master)
    catalog.create_catalog_objects(spark, arguments.source)
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _publish_database(arguments: argparse.Namespace) -> None:
    """Register a warehouse's tables, views and function as a database in the metastore."""
    catalog.create_catalog_objects(
        build_session(arguments.master), arguments.source, arguments.database
    )


def _restore_version(arguments: argparse.Namespace) -> None:
    """Roll back an output directory to an earlier version."""
    version = Store(build_session(arguments.master), arguments.out_dir).restore(
        arguments.version
    )
    print(f"Version {version.number} has the tables of version {arguments.version}.")
