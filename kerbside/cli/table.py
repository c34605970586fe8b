"""Subcommands that load, maintain and read the arrivals table."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.cli.options import (
    Subparsers,
    add_board_rule_options,
    add_clock_option,
    add_command,
    add_out_of_order_option,
    add_output_options,
    add_stream_options,
    add_response_options,
    add_start_option,
    build_board_rules,
    moment,
    print_rows,
    responses,
    build_stream_run,
)
from kerbside.feed.board import format_for_display
from kerbside.jobs.backfill import Backfill
from kerbside.jobs.maintenance import upsert_latest
from kerbside.jobs.periodic import run_refresh_loop, run_sweep_loop
from kerbside.jobs.recovery import open_replay_outcomes, replay_rejects
from kerbside.model import APPROACH_KEY
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.board_csv import write_board
from kerbside.sources.capture import STORED_SCHEMA
from kerbside.sources.logs import follow_log, open_log
from kerbside.sources.parquet import ParquetSource
from kerbside.sources.snapshots import GRACE_SECONDS
from kerbside.streaming.end_to_end import FeedToBoard
from kerbside.streaming.store import open_reject_log, start_storing


def store(spark: SparkSession, options: Namespace) -> None:
    """Insert the clean log into the arrivals table, where the first write of a key wins."""
    table = open_arrivals_table(spark, options.table)
    if options.seed:
        seed(
            table,
            rows_from_stored(ParquetSource(spark, options.seed, STORED_SCHEMA).read()),
        )
    clean_log = follow_log(spark, options.clean_log, options.files_per_batch)
    quarantine = open_reject_log(spark, options.quarantine)
    start_storing(
        clean_log, table, quarantine, build_stream_run(options), options.start
    ).awaitTermination()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Cut the over-long text of quarantined messages and offer them to the arrivals table again."""
    quarantine = open_reject_log(spark, options.quarantine)
    outcomes = open_replay_outcomes(spark, options.folder)
    replay_rejects(quarantine, open_arrivals_table(spark, options.table), outcomes)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the clean log into the arrivals table once, so that the freshest prediction of a key wins."""
    messages_df = open_log(spark, options.clean_log).read()
    upsert_latest(
        messages_df,
        open_arrivals_table(spark, options.table),
        open_reject_log(spark, options.quarantine),
    )


def sweep(spark: SparkSession, options: Namespace) -> None:
    """Wait 300 seconds and delete the expired rows of the arrivals table, again and again."""
    run_sweep_loop(
        open_arrivals_table(spark, options.table),
        options.archive,
        options.clock,
        options.as_of,
    )


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that the arrivals table has replaced and that are safe to delete, also while jobs run."""
    for folder in open_arrivals_table(spark, options.table).replaced_folders(
        options.grace
    ):
        print(folder)


def board(spark: SparkSession, options: Namespace) -> None:
    """Show the live board every 15 seconds."""

    def show(rows: DataFrame, as_of: datetime) -> None:
        _show_board(rows, as_of, options)

    run_refresh_loop(
        open_arrivals_table(spark, options.table),
        show,
        build_board_rules(options),
        options.as_of,
    )


def feed(spark: SparkSession, options: Namespace) -> None:
    """Clean, validate, store and sweep the raw log in one job; with --as-of, catch up and show the board."""
    raw_log = follow_log(spark, options.raw_log, options.files_per_batch)
    job = FeedToBoard(
        spark, raw_log, options.folder, allow_disorder=options.allow_disorder
    )
    if options.as_of:
        _show_board(
            job.board_at(options.as_of, build_board_rules(options)),
            options.as_of,
            options,
        )
    else:
        job.start(options.every).awaitTermination()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the stored predictions from the landed answers in one batch."""
    Backfill(spark, options.folder).run(responses(spark, options, streaming=False))


def _show_board(rows: DataFrame, as_of: datetime, options: Namespace) -> None:
    if options.out:
        write_board(rows, f"{options.out}/{as_of:%Y%m%dT%H%M%S}Z")
    else:
        print(f"Board at {as_of:%Y-%m-%d %H:%M:%S} UTC")
        print_rows(
            format_for_display(
                rows.orderBy("linename", "expectedarrival", *APPROACH_KEY)
            ),
            options,
        )


def add_commands(subparsers: Subparsers) -> None:
    """Register the arrivals table subcommands."""
    as_of_help = (
        "run at these moments and end, instead of following the machine's clock"
    )
    csv_help = "write each board as CSV into a subfolder named after its time"

    parser = add_command(subparsers, "store", store, "clean-log", "table", "quarantine")
    parser.add_argument(
        "--seed",
        metavar="PARQUET",
        help="the rows, with a row_id, that a new table starts with",
    )
    add_start_option(parser)
    add_stream_options(parser)

    add_command(subparsers, "replay", replay, "quarantine", "table", "folder")

    add_command(subparsers, "merge", merge, "clean-log", "table", "quarantine")

    parser = add_command(subparsers, "sweep", sweep, "table")
    parser.add_argument(
        "--archive", metavar="FOLDER", help="move the rows here instead of losing them"
    )
    parser.add_argument(
        "--as-of", type=moment, nargs="+", metavar="TIME", help=as_of_help
    )
    add_clock_option(parser)

    parser = add_command(subparsers, "unused", list_unused, "table")
    parser.add_argument(
        "--grace",
        type=int,
        default=GRACE_SECONDS,
        metavar="SECONDS",
        help="how long readers may take",
    )

    parser = add_command(subparsers, "board", board, "table")
    parser.add_argument(
        "--as-of", type=moment, nargs="+", metavar="TIME", help=as_of_help
    )
    add_board_rule_options(parser)
    add_output_options(parser, csv_help)

    parser = add_command(subparsers, "feed", feed, "raw-log", "folder")
    parser.add_argument(
        "--as-of",
        type=moment,
        metavar="TIME",
        help="stop at this moment instead of running on",
    )
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="the time from one micro-batch to the next",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most input files in one micro-batch",
    )
    add_out_of_order_option(parser)
    add_board_rule_options(parser)
    add_output_options(parser, csv_help)

    add_response_options(add_command(subparsers, "backfill", backfill, "folder"))
