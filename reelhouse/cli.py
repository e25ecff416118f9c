"""Command-line interface: `python -m reelhouse <command>`."""

import argparse
import inspect
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.times import as_of_year
from reelhouse.jobs.change_feed import read_changes
from reelhouse.jobs.column_usage import column_usage
from reelhouse.jobs.exports import export_rejects
from reelhouse.jobs.file_accounts import reconcile_files
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.maintenance import backfill_years, compact_silver, repair_silver
from reelhouse.jobs.merges import apply_corrections, upsert_lake
from reelhouse.jobs.preview import preview_file_changes
from reelhouse.jobs.quarantine import release_corrected, release_repaired
from reelhouse.jobs.refresh import (
    refresh_from_table,
    refresh_gold_if_stale,
    refresh_lake,
    refresh_lake_if_changed,
)
from reelhouse.jobs.rollback import retract_from_lake
from reelhouse.learning.tasks import TASKS
from reelhouse.plans.notices import LAKE_BUCKET, RAW_PREFIX, get_changed_object_keys
from reelhouse.queries import all_queries
from reelhouse.schema import EVENT_SCHEMA, RAW_SCHEMA, UPLOAD_SCHEMA
from reelhouse.session import build_session
from reelhouse.sources.arrivals import FolderSource
from reelhouse.sources.discovery import register_uniform_files
from reelhouse.sources.registry import column_history
from reelhouse.streaming import monitors, records
from reelhouse.streaming.layers import start_folder_ingest, start_notification_ingest
from reelhouse.streaming.markers import refresh_gold_on_marker
from reelhouse.streaming.runner import await_all, read_file_stream

INPUT_SCHEMAS = {"raw": RAW_SCHEMA, "uploads": UPLOAD_SCHEMA, "events": EVENT_SCHEMA}

# Tables that `watch` can maintain, mapped to (job, input folder arguments, extra options).
STREAMING_TABLES = {
    records.UNIQUE_RECORDS: (records.drop_redelivered, ["raw"], []),
    records.CURRENT_TITLES: (records.keep_current_titles, ["raw"], ["run_year"]),
    monitors.DAILY_QUALITY: (monitors.monitor_quality, ["raw"], ["run_year"]),
    monitors.HOURLY_TRIGGERS: (monitors.count_triggers, ["events"], []),
    monitors.UPLOAD_BURSTS: (monitors.group_upload_bursts, ["uploads"], []),
    monitors.UPLOAD_NOTICES: (monitors.flag_missed_notices, ["uploads", "events"], []),
}


def refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Silver, Quarantine and Gold from a raw folder."""
    if args.uniform:
        table = lake.catalog_name("raw_export")
        register_uniform_files(lake.spark, table, args.raw, args.uniform)
        refresh_from_table(lake, table, args.run_year, lossless=args.lossless)
    elif args.watch:
        while True:
            refresh_lake_if_changed(
                lake, args.raw, args.run_year, lossless=args.lossless
            )
            time.sleep(args.watch)
    else:
        refresh_lake(
            lake.spark,
            args.raw,
            lake.folder,
            args.run_year,
            database=lake.database,
            lossless=args.lossless,
        )


def stream(lake: Lake, args: argparse.Namespace) -> None:
    """Incrementally update the lake from added, modified or deleted raw files."""
    ingest_args = args.raw, lake, args.run_year, args.every, args.lossless
    if args.events:
        events = read_file_stream(lake.spark, args.events, EVENT_SCHEMA)
        await_all(
            start_notification_ingest(
                get_changed_object_keys(events, args.bucket, args.prefix), *ingest_args
            )
        )
    else:
        await_all(start_folder_ingest(*ingest_args))


def follow(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Gold whenever a batch run has marked Silver as complete."""
    await_all(refresh_gold_on_marker(lake, args.every))


def watch(lake: Lake, args: argparse.Namespace) -> None:
    """Maintain a streaming table from Parquet files arriving in its input folders."""
    job, input_names, option_names = STREAMING_TABLES[args.table]
    missing_flags = [f"--{name}" for name in input_names if not getattr(args, name)]
    if missing_flags:
        raise SystemExit(f"{args.table} needs {' and '.join(missing_flags)}.")
    streams = (
        read_file_stream(lake.spark, getattr(args, name), INPUT_SCHEMAS[name])
        for name in input_names
    )
    await_all(
        job(
            *streams,
            lake,
            **{name: getattr(args, name) for name in ("every", *option_names)},
        )
    )


def suggest(lake: Lake, args: argparse.Namespace) -> None:
    """Publish model suggestions for Silver titles. The first run trains and saves the model."""
    model_folder = args.model or lake.path(f"models/{args.task}")
    lake.publish(
        f"{args.task}_suggestions",
        TASKS[args.task].run(lake.silver.read(), model_folder),
    )


def upsert(lake: Lake, args: argparse.Namespace) -> None:
    """Upsert a Parquet table of raw rows into Silver by id."""
    upsert_lake(
        lake, lake.spark.read.parquet(args.raw), args.run_year, args.keep_history
    )


def retract(lake: Lake, args: argparse.Namespace) -> None:
    """Roll back deliveries from Silver. They must have been upserted with --keep-history."""
    drop_ids_df = lake.spark.createDataFrame(
        [(drop_id,) for drop_id in args.drops], "drop_id long"
    )
    retract_from_lake(lake, drop_ids_df)


def backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild a range of release years in Silver from a Parquet table of raw rows."""
    backfill_years(lake, lake.spark.read.parquet(args.raw), *args.years, args.run_year)
    refresh_gold_if_stale(lake)


def correct(lake: Lake, args: argparse.Namespace) -> None:
    """Apply a Parquet table of editorial corrections to Quarantine and Silver."""
    corrections = lake.spark.read.parquet(args.corrections)
    release_corrected(lake, corrections, args.run_year)
    apply_corrections(lake, corrections)
    refresh_gold_if_stale(lake)


def repair(lake: Lake, args: argparse.Namespace) -> None:
    """Repair and release quarantined rows whose duration is in the rating column."""
    release_repaired(lake, args.run_year)
    refresh_gold_if_stale(lake)


def compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact small files in Silver."""
    compact_silver(lake)


def mend(lake: Lake, args: argparse.Namespace) -> None:
    """Reapply the current rules to existing Silver rows and quarantine those that still fail."""
    repair_silver(lake, args.run_year)


def view(lake: Lake, args: argparse.Namespace) -> None:
    """Register a view over a consistent snapshot of Silver and print its name."""
    print(lake.serve(lake.silver, args.as_of))


def changes(lake: Lake, args: argparse.Namespace) -> None:
    """List the rows added and removed by a range of Silver commits."""
    present(read_changes(lake.silver, args.first, args.last), args)


def columns(lake: Lake, args: argparse.Namespace) -> None:
    """List every column seen in the raw files, with its status and usage per table."""
    present(
        column_history(lake.column_registry) if args.history else column_usage(lake),
        args,
    )


def files(lake: Lake, args: argparse.Namespace) -> None:
    """List every tracked raw file with its record counts per table."""
    present(lake.ledger.history() if args.history else reconcile_files(lake), args)


def preview(lake: Lake, args: argparse.Namespace) -> None:
    """Dry run: list the changed raw files and how each would affect the lake."""
    source = FolderSource(lake.spark, args.raw)
    present(
        preview_file_changes(lake, source, args.run_year, lossless=args.lossless), args
    )


def rejects(lake: Lake, args: argparse.Namespace) -> None:
    """Export invalid rows from a Parquet table to the lake's `rejects/` as CSV per provider."""
    export_rejects(lake, lake.spark.read.parquet(args.raw), args.run_year)


def superseded(lake: Lake, args: argparse.Namespace) -> None:
    """Print the folders referenced only by older commits, so a retention job can expire them."""
    for table in lake.versioned_tables():
        for folder in table.superseded_folders(args.keep):
            print(folder)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    present(all_queries()[args.name](spark, args.data), args)


def present(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelhouse", description="A Spark lake for title catalogs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit chose"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    parsers = {}
    maintenance_jobs = (upsert, retract, backfill, correct, repair, mend, compact, view)
    report_jobs = (changes, columns, files, preview, rejects, superseded)
    for job in (
        refresh,
        stream,
        follow,
        watch,
        *maintenance_jobs,
        *report_jobs,
        suggest,
    ):
        subparser = parsers[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--lake", required=True, help="the lake's folder")
        subparser.add_argument(
            "--database", help="catalog database for the lake's tables"
        )
        subparser.add_argument(
            "--run-year", type=int, default=as_of_year(), help="default: this year"
        )
    for job in (refresh, stream, preview, upsert, backfill, rejects):
        parsers[job].add_argument(
            "--raw", required=True, help="where the raw input lies"
        )
    for job in (refresh, stream, preview):
        parsers[job].add_argument(
            "--lossless", action="store_true", help="quarantine rows without a type"
        )
    parsers[refresh].add_argument(
        "--uniform",
        choices=["csv", "json", "parquet"],
        help="all files have this format and one layout",
    )
    parsers[refresh].add_argument(
        "--watch",
        type=float,
        metavar="SECONDS",
        help="keep running, and refresh when files change",
    )
    parsers[stream].add_argument(
        "--events", help="where storage notices arrive; spares listing --raw"
    )
    parsers[stream].add_argument(
        "--bucket", default=LAKE_BUCKET, help="the notices' bucket"
    )
    parsers[stream].add_argument(
        "--prefix", default=RAW_PREFIX, help="the key prefix that is --raw"
    )
    parsers[upsert].add_argument(
        "--keep-history", action="store_true", help="allow a later retract"
    )
    parsers[retract].add_argument("drops", type=int, nargs="+", metavar="DROP_ID")
    for job in (stream, follow, watch):
        parsers[job].add_argument(
            "--every", help="keep running, with a batch every e.g. '1 minute'"
        )
    parsers[watch].add_argument("table", choices=STREAMING_TABLES)
    for name in INPUT_SCHEMAS:
        parsers[watch].add_argument(
            f"--{name}", help=f"the folder in which {name} rows arrive"
        )
    parsers[suggest].add_argument("task", choices=TASKS)
    parsers[suggest].add_argument(
        "--model", help="the model's folder; name a new one to train again"
    )
    parsers[backfill].add_argument(
        "--years", type=int, nargs=2, required=True, metavar=("FIRST", "LAST")
    )
    parsers[correct].add_argument(
        "--corrections", required=True, help="where the corrections lie"
    )
    parsers[view].add_argument(
        "--as-of", type=int, help="a commit; default: always the latest"
    )
    parsers[changes].add_argument("first", type=int, help="the first commit to report")
    parsers[changes].add_argument(
        "last", type=int, nargs="?", help="default: the latest"
    )
    for job in (columns, files):
        parsers[job].add_argument(
            "--history", action="store_true", help="list each arrival's changes"
        )
    parsers[superseded].add_argument(
        "--keep", type=int, default=10, help="commits to keep readable"
    )

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a data folder."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    for subparser in (
        query_parser,
        parsers[changes],
        parsers[columns],
        parsers[files],
        parsers[preview],
    ):
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        run_query(build_session(args.master), args)
    else:
        args.job(Lake(build_session(args.master), args.lake, args.database), args)
