"""Load social feeds, build engagement marts and query them with Apache Spark."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedmart import catalog, schemas
from feedmart.dashboard.users import UserFilter
from feedmart.ingest import accounting, inference, parsing
from feedmart.ingest.staging import StagingArea, load_files
from feedmart.marts.catalog import control_totals, rebuild, register_views
from feedmart.plans import daily, erasure, feed_export, warehouse
from feedmart.quality import checks
from feedmart.session import build_session
from feedmart.sources.database import Database
from feedmart.sources.documents import read_documents
from feedmart.sources.store import Snapshot, TableStore, StoreStateError
from feedmart.sources.tables import Tables
from feedmart.streaming.inbox import JOBS, Inbox

_OPTIONS = {
    "query": {
        "choices": catalog.all_queries(),
        "metavar": "QUERY",
        "help": "see 'feedmart list'",
    },
    "statement": {"help": "such as 'SELECT * FROM tag_analysis'"},
    "job": {"choices": JOBS},
    "--feed": {
        "help": "a JSON file, a folder of them, or a .parquet table of file_id and body"
    },
    "--lines": {"action": "store_true", "help": "the feed is JSON Lines"},
    "--records": {"help": "a Parquet table of user records, each with its feed_date"},
    "--staging": {"help": "the staging tables to start from, which are only read"},
    "--output": {"help": "the table store to commit to"},
    "--data": {"help": "a table store, or a folder that holds <table>.parquet"},
    "--inbox": {
        "help": "the folder below which files arrive, in a subfolder per table"
    },
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of arriving rows",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--url": {"help": "the JDBC URL of the warehouse"},
    "--properties": {
        "type": Path,
        "help": "a file of key=value lines, such as user and password",
    },
    "--with-posts": {
        "action": "store_true",
        "help": "also merge the posts into stg_posts there",
    },
    "--accounts": {
        "help": "a Parquet table with the user_id of every account to erase"
    },
    "--folder": {"help": "a new folder for the JSON files"},
    "--genders": {
        "nargs": "*",
        "help": "of the users to show; 'null' stands for a missing one",
    },
    "--ages": {
        "nargs": 2,
        "type": int,
        "metavar": ("FROM", "TO"),
        "help": "both included",
    },
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default 20)",
    },
    "--text-ids": {
        "dest": "id_type",
        "action": "store_const",
        "const": schemas.TEXT_IDS,
        "default": schemas.NUMERIC_IDS,
        "help": "user and post ids are text, not numbers",
    },
}


def refresh(args: Namespace) -> None:
    """Run the daily pipeline: load a JSON feed, rebuild the marts and check the staging tables."""
    result = daily.refresh(
        _create_session(args),
        args.feed,
        args.staging,
        args.output,
        lines=args.lines,
        id_type=args.id_type,
    )
    _print_row_counts(result.tables)
    print(f"{len(result.checks)} checks passed")


def validate(args: Namespace) -> None:
    """Validate each file in a JSON feed without loading it."""
    documents = read_documents(_create_session(args), args.feed, args.lines)
    report = parsing.file_validation_report(documents, args.id_type)
    _deliver(report.orderBy(report["verdict"] == parsing.ACCEPTED, "file_id"), args)


def schema(args: Namespace) -> None:
    """List the fields found in a JSON feed, with undeclared fields first."""
    fields = inference.observed_schema(
        read_documents(_create_session(args), args.feed, args.lines)
    )
    _deliver(fields.orderBy("declared", "field_path"), args)


def load(args: Namespace) -> None:
    """Merge a JSON feed into the four staging tables in a single commit."""
    merged = load_files(
        _create_session(args),
        args.feed,
        args.staging,
        args.output,
        lines=args.lines,
        id_type=args.id_type,
    )
    _print_row_counts(merged)


def catch_up(args: Namespace) -> None:
    """Incrementally load all pending daily batches, backfilling any that were missed."""
    _deliver(accounting.load_incrementally(_staging_area(args), _records(args)), args)


def marts(args: Namespace) -> None:
    """Rebuild the five marts and print their control totals."""
    spark = _create_session(args)
    snapshot = rebuild(
        Tables(spark, args.staging, args.id_type), TableStore(spark, args.output)
    )
    control_totals(snapshot).show(truncate=False)


def check(args: Namespace) -> None:
    """Run data quality checks. Stored table failures are fatal; feed failures are only reported."""
    staging = Tables(_create_session(args), args.staging, args.id_type)
    results = checks.enforce_checks(
        checks.build_report(staging, _records(args) if args.records else None)
    )
    print(f"{sum(result.passed for result in results)} of {len(results)} checks passed")


def stream(args: Namespace) -> None:
    """Run a streaming job on the files that arrived since its last run."""
    staging_area = _staging_area(args)
    job = JOBS[args.job](
        Inbox(staging_area.spark, args.inbox, args.format, args.id_type), staging_area
    )
    if args.every:
        job.start(staging_area.store, args.every).awaitTermination()
    else:
        _deliver(job.catch_up(staging_area.store), args)


def import_staging(args: Namespace) -> None:
    """Import the four staging tables from a relational warehouse to seed future loads."""
    store = TableStore(_create_session(args), args.output)
    _print_row_counts(warehouse.import_staging(_database(args), store, args.id_type))


def export(args: Namespace) -> None:
    """Export the marts to a relational warehouse for dashboards to query."""
    tables = Tables(_create_session(args), args.data, args.id_type)
    warehouse.publish_marts(tables, _database(args))
    if args.with_posts:
        warehouse.publish_posts(tables.posts, _database(args))


def export_feed(args: Namespace) -> None:
    """Export the staging tables as a JSON feed that another installation can load."""
    feed_export.write_feed(
        Tables(_create_session(args), args.staging, args.id_type), args.folder
    )


def erase(args: Namespace) -> None:
    """Write a new store that excludes the given accounts and all content they authored."""
    staging = Tables(_create_session(args), args.staging, args.id_type)
    _print_row_counts(
        erasure.erase(staging.spark.read.parquet(args.accounts), staging, args.output)
    )


def query(args: Namespace) -> None:
    """Run a built-in query."""
    query_fn = catalog.all_queries()[args.query]
    database = args.url and _database(args)
    kwargs = {
        "output": args.output,
        "database": database,
        "user_filter": _user_filter(args),
    }
    kwargs = {name: value for name, value in kwargs.items() if value}
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(
            f"feedmart: {args.query} takes no {' or '.join(sorted(unsupported))}"
        )
    _deliver(query_fn(_create_session(args), args.data, **kwargs), args)


def sql(args: Namespace) -> None:
    """Run a Spark SQL statement over the staging tables and the marts."""
    tables = Tables(_create_session(args), args.data, args.id_type)
    register_views(tables)
    _deliver(tables.spark.sql(args.statement), args)


def list_queries(_: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for area in catalog.AREAS:
        print(area)
        for name, query_fn in catalog.get_area_queries(area).items():
            print(f"  {name:30} {inspect.getdoc(query_fn).splitlines()[0]}")


def status(args: Namespace) -> None:
    """Show a store's latest commit and list its unused directories."""
    store = TableStore(_create_session(args), args.data)
    _print_row_counts(store.latest())
    for folder in store.unused_folders():
        print("unused", folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.run(args)
    except (
        daily.StageFailed,
        checks.QualityError,
        StoreStateError,
        AnalysisException,
    ) as exc:
        print(f"feedmart: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as key=value"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, required: str = "", optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, **_OPTIONS[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("refresh", refresh, "--feed --output", "--staging --lines --text-ids")
    add_command("validate", validate, "--feed", "--lines --text-ids --save --rows")
    add_command("schema", schema, "--feed", "--lines --save --rows")
    add_command("load", load, "--feed --output", "--staging --lines --text-ids")
    add_command(
        "catch-up", catch_up, "--records --output", "--staging --text-ids --save --rows"
    )
    add_command("marts", marts, "--staging --output", "--text-ids")
    add_command("check", check, "--staging", "--records --text-ids")
    add_command(
        "stream",
        stream,
        "job --inbox --output",
        "--staging --format --every --text-ids --save --rows",
    )
    add_command("import", import_staging, "--url --output", "--properties --text-ids")
    add_command(
        "export", export, "--data --url", "--with-posts --properties --text-ids"
    )
    add_command("export-feed", export_feed, "--staging --folder", "--text-ids")
    add_command("erase", erase, "--accounts --staging --output", "--text-ids")
    add_command(
        "query",
        query,
        "query --data",
        "--genders --ages --output --url --properties --save --rows",
    )
    add_command("sql", sql, "statement --data", "--text-ids --save --rows")
    add_command("list", list_queries)
    add_command("status", status, "--data")
    return parser


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.master, _parse_settings(args.conf))


def _parse_settings(lines: Iterable[str]) -> dict[str, str]:
    entries = (
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return {key.strip(): value.strip() for key, _, value in entries}


def _staging_area(args: Namespace) -> StagingArea:
    return StagingArea(
        _create_session(args), args.output, seed=args.staging, id_type=args.id_type
    )


def _records(args: Namespace) -> DataFrame:
    schema = schemas.table_schemas(args.id_type)[schemas.FEED_RECORDS]
    return _create_session(args).read.schema(schema).parquet(args.records)


def _user_filter(args: Namespace) -> UserFilter | None:
    if args.genders is None and args.ages is None:
        return None
    genders = args.genders and [
        None if name == "null" else name for name in args.genders
    ]
    return UserFilter(genders, args.ages and tuple(args.ages))


def _database(args: Namespace) -> Database:
    lines = args.properties.read_text().splitlines() if args.properties else []
    return Database(args.url, _parse_settings(lines))


def _print_row_counts(snapshot: Snapshot) -> None:
    print(f"commit {snapshot.version}")
    for name in sorted(snapshot):
        print(f"  {name:24} {snapshot.row_count(name):>16,} rows")


def _deliver(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)
