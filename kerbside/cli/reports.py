"""Subcommands that monitor, analyse or train models on the prediction history."""

import inspect
from argparse import Namespace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from kerbside.cli.options import (
    Subparsers,
    add_command,
    add_out_of_order_option,
    add_output_options,
    add_stream_options,
    moment,
    print_rows,
    build_stream_run,
)
from kerbside.functions.clock import utc_now
from kerbside.jobs.daily_report import DailyReport
from kerbside.learning.arrival_error import (
    ArrivalErrorModel,
    ErrorIntervalModel,
    labelled_predictions,
)
from kerbside.learning.features import split_train_test_by_time
from kerbside.learning.link_times import LinkTimeModel, labelled_runs
from kerbside.learning.vanish_risk import VanishRiskModel, labelled_announcements
from kerbside.plans.catalog import discover_queries
from kerbside.sources.capture import HISTORY_SCHEMA
from kerbside.sources.parquet import ParquetSource
from kerbside.streaming.activity import FleetSize, LineActivity, VehicleSessions
from kerbside.streaming.alerts import DelayAlerts, DueAlerts, SilentLines
from kerbside.streaming.countdown import CountdownCheck
from kerbside.streaming.tables import Admissions, DistinctPredictions, LatestPredictions

# Unlike the board, a query result can be as large as the history, so only a preview is printed by default.
PREVIEW_ROWS = 200

MONITORS = {
    "admissions": Admissions,
    "distinct-predictions": DistinctPredictions,
    "latest-predictions": LatestPredictions,
    "line-activity": LineActivity,
    "fleet-size": FleetSize,
    "vehicle-sessions": VehicleSessions,
    "due-alerts": DueAlerts,
    "delay-alerts": DelayAlerts,
    "silent-lines": SilentLines,
    "countdown-check": CountdownCheck,
}

# Each model class and the function that builds its labelled examples from the history.
MODELS = {
    "arrival-correction": (ArrivalErrorModel, labelled_predictions),
    "arrival-range": (ErrorIntervalModel, labelled_predictions),
    "vanish-risk": (VanishRiskModel, labelled_announcements),
    "link-times": (LinkTimeModel, labelled_runs),
}


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Follow the prediction history and keep one monitor's result up to date."""
    predictions_df = ParquetSource(
        spark, options.history, HISTORY_SCHEMA, options.files_per_batch
    ).stream()
    MONITORS[options.name](spark, options.folder).start(
        predictions_df, build_stream_run(options)
    ).awaitTermination()


def report(spark: SparkSession, options: Namespace) -> None:
    """Load one day of the prediction history into the daily report, revising the earlier days that it affects."""
    history_df = ParquetSource(spark, options.history, HISTORY_SCHEMA).read()
    DailyReport(spark, options.folder).load(
        history_df, options.date or utc_now().date() - timedelta(days=1)
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Learn one model from the prediction history and save it."""
    model_class, build_examples = MODELS[options.name]
    examples_df = build_examples(
        ParquetSource(spark, options.history, HISTORY_SCHEMA).read()
    )
    train_df, _ = split_train_test_by_time(examples_df, options.as_of or utc_now())
    model_class.fit(train_df).save(options.folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries over a capture."""
    query_fn = discover_queries()[options.name]
    if options.as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{options.name} covers the whole capture and takes no --as-of."
        )
    result_df = query_fn(
        spark, options.capture, **({"as_of": options.as_of} if options.as_of else {})
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        print_rows(result_df, options)


def add_commands(subparsers: Subparsers) -> None:
    """Register the monitoring, reporting, training and query subcommands."""
    parser = add_command(subparsers, "monitor", monitor, "history", "folder")
    parser.add_argument("name", choices=MONITORS)
    add_out_of_order_option(parser)
    add_stream_options(parser)

    parser = add_command(subparsers, "report", report, "history", "folder")
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the UTC date of arrival; by default yesterday",
    )

    parser = add_command(subparsers, "train", train, "history", "folder")
    parser.add_argument("name", choices=MODELS)
    parser.add_argument(
        "--as-of", type=moment, metavar="TIME", help="learn only what was known by then"
    )

    parser = add_command(subparsers, "query", query, "capture")
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--as-of",
        type=moment,
        metavar="TIME",
        help="the moment to look at, for queries that have one",
    )
    add_output_options(parser, "write the result as Parquet into this new folder")
    parser.set_defaults(rows=PREVIEW_ROWS)
