"""Shared CLI options and helpers that build job inputs from them."""

from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.feed.board import BoardRules
from kerbside.feed.polls import merge_feeds
from kerbside.functions.clock import as_utc, utc_now
from kerbside.model import HORIZON_MINUTES, LOCAL_ZONE, TRACKED_LINES
from kerbside.session import cached
from kerbside.sources.capture import POLL_SCHEMA
from kerbside.sources.parquet import ParquetSource
from kerbside.sources.payload_files import PayloadFiles
from kerbside.streaming.run import StreamRun

Subparsers = _SubParsersAction
Job = Callable[[SparkSession, Namespace], None]

# Help text for each required location option. A log is a folder of Parquet files or kafka://<servers>/<topic>.
LOCATION_OPTIONS = {
    "raw-log": "the log of raw messages: a folder or kafka://SERVERS/TOPIC",
    "clean-log": "the log of clean messages: a folder or kafka://SERVERS/TOPIC",
    "line-logs": "where the logs of the single lines go: a folder or kafka://SERVERS/TOPIC_PREFIX",
    "history": "the folder of the prediction history",
    "table": "the folder of the arrivals table",
    "quarantine": "the folder for rejected messages",
    "folder": "the folder for everything that the job writes",
    "capture": "a folder with one Parquet table per stage of the feed",
}


def add_command(
    subparsers: Subparsers, name: str, job: Job, *required_locations: str
) -> ArgumentParser:
    """Add a subcommand for ``job`` with the required location options, using its docstring as help text."""
    parser = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
    parser.set_defaults(job=job)
    for location in required_locations:
        parser.add_argument(
            f"--{location}", required=True, help=LOCATION_OPTIONS[location]
        )
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def start_position(text: str) -> datetime | None:
    """Parse a starting position: ``earliest`` (None), ``latest`` (now) or a timestamp."""
    if text == "earliest":
        return None
    return utc_now() if text == "latest" else moment(text)


def add_start_option(parser: ArgumentParser) -> None:
    """Add the option that sets a job's starting position in its input log."""
    start_help = "where a first run starts: earliest, latest or a time; a restart goes on from its checkpoint"
    parser.add_argument(
        "--start", type=start_position, default="earliest", help=start_help
    )


def add_out_of_order_option(parser: ArgumentParser) -> None:
    """Add the option that lets order-sensitive jobs continue after an out-of-order batch."""
    parser.add_argument(
        "--allow-disorder",
        action="store_true",
        help="warn of rows that come too late; don't stop",
    )


def add_stream_options(parser: ArgumentParser) -> None:
    """Add the streaming options, including those used by :func:`build_stream_run`."""
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the job keeps its progress",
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
    parser.add_argument(
        "--drain",
        action="store_true",
        help="handle what is there and end, instead of running on",
    )
    parser.set_defaults(allow_disorder=False)


def build_stream_run(options: Namespace) -> StreamRun:
    """Build a streaming job's run configuration from the parsed options."""
    return StreamRun(
        options.checkpoint, options.every, options.drain, options.allow_disorder
    )


def add_response_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`responses`."""
    parser.add_argument(
        "--responses",
        required=True,
        nargs="+",
        help="the folders in which answers are landed",
    )
    parser.add_argument(
        "--json-files",
        action="store_true",
        help="they hold linename=LINE/POLL_ID.json, not Parquet",
    )


def responses(spark: SparkSession, options: Namespace, *, streaming: bool) -> DataFrame:
    """Read the poll responses from all landing folders into one DataFrame."""
    files_per_batch = options.files_per_batch if streaming else None
    source_factory = (
        PayloadFiles
        if options.json_files
        else partial(ParquetSource, schema=POLL_SCHEMA)
    )
    sources = [
        source_factory(spark, path, files_per_batch=files_per_batch)
        for path in options.responses
    ]
    return merge_feeds(
        {
            source.path: source.stream() if streaming else source.read()
            for source in sources
        }
    )


def add_clock_option(parser: ArgumentParser) -> None:
    """Add the option that sets the time zone in which timestamps are compared."""
    parser.add_argument(
        "--clock",
        default=LOCAL_ZONE,
        metavar="ZONE",
        help="compare times on this zone's wall clock",
    )


def add_board_rule_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`build_board_rules`."""
    parser.add_argument(
        "--lines",
        nargs="*",
        default=TRACKED_LINES,
        help="the lines to show; all if none is named",
    )
    parser.add_argument(
        "--horizon",
        type=int,
        default=HORIZON_MINUTES,
        metavar="MINUTES",
        help="how far to look ahead",
    )
    add_clock_option(parser)


def build_board_rules(options: Namespace) -> BoardRules:
    """Build the board's filter rules from the parsed options."""
    return BoardRules(options.lines or None, options.horizon, options.clock)


def add_output_options(parser: ArgumentParser, out_help: str) -> None:
    """Add the options for writing a result to a folder or printing it with :func:`print_rows`."""
    parser.add_argument("--out", metavar="FOLDER", help=out_help)
    parser.add_argument(
        "--rows", type=int, help="without --out, print only this many rows"
    )


def print_rows(df: DataFrame, options: Namespace) -> None:
    """Print all rows of ``df``, unless ``--rows`` sets a limit."""
    with cached(df):
        df.show(df.count() if options.rows is None else options.rows, truncate=False)
