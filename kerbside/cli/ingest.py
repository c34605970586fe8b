"""Ingestion subcommands that move predictions between logs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from kerbside.cli.options import (
    Subparsers,
    add_command,
    add_out_of_order_option,
    add_stream_options,
    add_response_options,
    add_start_option,
    moment,
    responses,
    build_stream_run,
)
from kerbside.feed.cleaning import peek
from kerbside.functions.clock import EPOCH
from kerbside.model import TRACKED_LINES
from kerbside.sources.logs import ParquetLog, follow_log, open_log
from kerbside.streaming.history import open_history_log, start_recording
from kerbside.streaming.ingest import (
    start_cleaning,
    start_publishing,
    start_quarantining,
    start_routing,
    unnamed_files,
)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each landed answer once to the raw log, and JSON null for each failed fetch."""
    responses_df = responses(spark, options, streaming=True)
    raw_log = open_log(spark, options.raw_log)
    file_quarantine = unnamed_files(
        spark, options.quarantine or f"{options.checkpoint}/unnamed-files"
    )
    start_publishing(
        responses_df,
        raw_log,
        build_stream_run(options),
        file_quarantine if options.json_files else None,
    ).awaitTermination()


def clean(spark: SparkSession, options: Namespace) -> None:
    """Turn each raw message into one clean message per prediction."""
    raw_log = follow_log(spark, options.raw_log, options.files_per_batch)
    clean_log = open_log(spark, options.clean_log)
    start_cleaning(
        spark, raw_log, clean_log, build_stream_run(options), options.start
    ).awaitTermination()


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Set aside the raw messages that yield no prediction, with the reason for each."""
    raw_log = follow_log(spark, options.raw_log, options.files_per_batch)
    start_quarantining(
        raw_log, ParquetLog(spark, options.quarantine), build_stream_run(options)
    ).awaitTermination()


def route(spark: SparkSession, options: Namespace) -> None:
    """Fan the clean log out into one log per line."""
    clean_log = follow_log(spark, options.clean_log, options.files_per_batch)
    start_routing(
        clean_log,
        open_log(spark, options.line_logs),
        build_stream_run(options),
        options.lines,
    ).awaitTermination()


def record(spark: SparkSession, options: Namespace) -> None:
    """Append every prediction in the clean log to the history that monitors and analyses read."""
    clean_log = follow_log(spark, options.clean_log, options.files_per_batch)
    start_recording(
        clean_log, open_history_log(spark, options.history), build_stream_run(options)
    ).awaitTermination()


def show_next_message(spark: SparkSession, options: Namespace) -> None:
    """Print the first raw message from a given moment on, without processing it."""
    peek(open_log(spark, options.raw_log).read(), options.start).show(
        truncate=False, vertical=True
    )


def add_commands(subparsers: Subparsers) -> None:
    """Register the ingestion subcommands."""
    parser = add_command(subparsers, "publish", publish, "raw-log")
    parser.add_argument(
        "--quarantine",
        help="the folder for badly named JSON files; by default in the checkpoint",
    )
    add_response_options(parser)
    add_stream_options(parser)

    parser = add_command(subparsers, "clean", clean, "raw-log", "clean-log")
    add_start_option(parser)
    add_stream_options(parser)

    add_stream_options(
        add_command(subparsers, "quarantine", quarantine, "raw-log", "quarantine")
    )

    parser = add_command(subparsers, "route", route, "clean-log", "line-logs")
    parser.add_argument(
        "--lines",
        nargs="+",
        default=TRACKED_LINES,
        help="the lines that get a log of their own",
    )
    add_stream_options(parser)

    parser = add_command(subparsers, "record", record, "clean-log", "history")
    add_out_of_order_option(parser)
    add_stream_options(parser)

    parser = add_command(subparsers, "peek", show_next_message, "raw-log")
    parser.add_argument(
        "--start",
        type=moment,
        default=EPOCH,
        help="the moment; by default the log's beginning",
    )
