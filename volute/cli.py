"""The command line: ``python -m volute COMMAND ...``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from volute.catalog import QUERIES
from volute.ingest import loads
from volute.ingest.delivery import Delivery, validate
from volute.ingest.records import LENIENT, STRICT
from volute.operators.projection import create_empty_df
from volute.plans.refresh import refresh_fleet
from volute.plans.setup import publish_views, set_up_fleet
from volute.search.index import WordIndex
from volute.search.vector_index import VectorIndex
from volute.session import build_session
from volute.sources.fleet import Fleet
from volute.sources.folders import Inbox, stream_parquet
from volute.sources.schemas import (
    CSV_TABLES,
    REPORT_CHANGES,
    REPORT_VECTORS,
    TELEMETRY,
    TableSchema,
)
from volute.sources.tables import StoredTable
from volute.streaming.files import CsvIngest
from volute.streaming.indexes import VectorIndexUpdater, WordIndexUpdater
from volute.streaming.job import StreamingJob
from volute.streaming.pumps import LatestReadings, LiveHealth, LiveRisk
from volute.streaming.vibration import HourlyVibration, VibrationEpisodes

TABLES = {table.name: table for table in CSV_TABLES}
LIVE_TABLES = {
    "health": lambda fleet, path: LiveHealth(
        path, fleet.assets, fleet.incidents, fleet.faults
    ),
    "risk": lambda fleet, path: LiveRisk(path, fleet.assets, fleet.incidents),
    "latest": lambda fleet, path: LatestReadings(fleet.spark, path),
    "hourly": lambda fleet, path: HourlyVibration(fleet.spark, path),
    "episodes": lambda fleet, path: VibrationEpisodes(fleet.spark, path),
}
# Options that are passed on to the queries that have a parameter of the same name.
QUERY_OPTIONS = {
    "as_of": date.fromisoformat,
    "cutoff": date.fromisoformat,
    "pump_id": str,
    "text": str,
    "phrase": str,
    "k": int,
    "days": int,
    "by": lambda names: [name for name in names.split(",") if name],
    "model_dir": str,
    "requests": str,
}


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return set_up_fleet(spark, args.delivery, args.reports, args.fleet)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return validate(Delivery(spark, args.delivery), StoredTable(spark, args.quarantine))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    delivery = Delivery(spark, args.delivery)
    fleet = Fleet(spark, args.fleet)
    return loads.load_table(
        delivery, fleet, TABLES[args.table], LENIENT if args.lenient else STRICT
    ).refused


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return loads.merge_table(
        Delivery(spark, args.delivery), Fleet(spark, args.fleet), TABLES[args.table]
    ).refused


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    changes = create_empty_df(spark, REPORT_CHANGES.ddl)
    if args.changes:
        changes = spark.read.schema(REPORT_CHANGES.ddl).parquet(args.changes)
    return refresh_fleet(spark, args.fleet, args.delivery, changes)


def _index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fleet = Fleet(spark, args.fleet)
    if args.vectors:
        VectorIndex(spark, fleet.vector_index_path).rebuild(fleet)
    return WordIndex(spark, fleet.index_path).rebuild(fleet).documents()


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = TABLES[args.table]
    inbox = Delivery(spark, args.delivery).inbox(table, args.files_per_batch)
    return _run_stream(CsvIngest(Fleet(spark, args.fleet), table), [inbox], args)


def _follow_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fleet = Fleet(spark, args.fleet)
    index = WordIndex(spark, fleet.index_path)
    if fleet.reports_state() and not index.exists():
        index.rebuild(fleet)
    inbox = Inbox(spark, args.reports, files_per_batch=args.files_per_batch)
    _run_stream(
        WordIndexUpdater(index),
        [inbox, _read_parquet_stream(spark, args.changes, REPORT_CHANGES, args)],
        args,
    )
    return index.documents()


def _follow_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fleet = Fleet(spark, args.fleet)
    index = VectorIndex(spark, fleet.vector_index_path)
    if fleet.state_of(REPORT_VECTORS) and not index.exists():
        index.rebuild(fleet)
    vectors = _read_parquet_stream(spark, args.vectors, REPORT_VECTORS, args)
    changes = _read_parquet_stream(spark, args.changes, REPORT_CHANGES, args)
    return _run_stream(VectorIndexUpdater(index), [vectors, changes], args)


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = LIVE_TABLES[args.name](
        Fleet(spark, args.fleet), f"{args.fleet}/live_{args.name}"
    )
    return _run_stream(
        job, [_read_parquet_stream(spark, args.readings, TELEMETRY, args)], args
    )


def _read_parquet_stream(
    spark: SparkSession, folder: str, table: TableSchema, args: argparse.Namespace
) -> DataFrame:
    return stream_parquet(spark, folder, table.ddl, args.files_per_batch)


def _run_stream(
    job: StreamingJob, sources: Sequence[DataFrame | Inbox], args: argparse.Namespace
) -> DataFrame:
    job.start(*sources, interval=args.interval).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.fleet, **_get_query_options(args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    publish_views(Fleet(spark, args.fleet), args.as_of)
    return spark.sql(args.statement)


def _get_query_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="volute", description="Analytics for a fleet of pumps."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the ready-made queries")

    def command(run, description: str, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"), help=description
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        options.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="rows to show if there is no --output"
        )
        return options

    command(
        _setup,
        "load a delivery and the reports, and index them",
        "delivery",
        "reports",
        "fleet",
    )
    command(_validate, "check a delivery without loading it", "delivery", "quarantine")
    load = command(
        _load, "replace one table and show what was refused", "delivery", "fleet"
    )
    load.add_argument("table", choices=TABLES)
    load.add_argument(
        "--lenient", action="store_true", help="read the forgiving format"
    )
    merge = command(
        _merge, "upsert into one table and show what was refused", "delivery", "fleet"
    )
    merge.add_argument("table", choices=TABLES)
    refresh = command(
        _refresh,
        "merge a delivery into all tables and show how risks moved",
        "delivery",
        "fleet",
    )
    refresh.add_argument(
        "--changes",
        metavar="FOLDER",
        help="Parquet files of report changes to apply as well",
    )
    index = command(_index, "rebuild the word index over the reports", "fleet")
    index.add_argument(
        "--vectors", action="store_true", help="and the index over their vectors"
    )
    follow = command(
        _follow, "append CSV files to a table as they arrive", "delivery", "fleet"
    )
    follow.add_argument("table", choices=TABLES)
    live = command(
        _live,
        "keep a table current from arriving Parquet files of readings",
        "readings",
        "fleet",
    )
    live.add_argument("name", choices=LIVE_TABLES)
    reports = command(
        _follow_reports, "keep the word index current", "reports", "changes", "fleet"
    )
    vectors = command(
        _follow_vectors, "keep the vector index current", "vectors", "changes", "fleet"
    )
    for streaming in (follow, live, reports, vectors):
        streaming.add_argument(
            "--interval", help='such as "1 minute"; without it, stop when caught up'
        )
        streaming.add_argument("--files-per-batch", type=int)
    query = command(_query, "run a ready-made query", "fleet")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    for name, read in QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=read)
    sql = command(_sql, "run SQL on the tables and views", "fleet")
    sql.add_argument("statement")
    sql.add_argument("--as-of", type=date.fromisoformat)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query":
        for name in (
            _get_query_options(args).keys()
            - inspect.signature(QUERIES[args.name]).parameters
        ):
            parser.error(f"{args.name} does not take --{name.replace('_', '-')}")

    result = args.run(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
