"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.cli import ingest, reports, table
from kerbside.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job``, a function taking a session and the parsed options."""
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Ingest, store and analyse predicted arrivals."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for module in (ingest, table, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected by ``argv``, building a session if ``spark`` is not provided."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    options.job(spark or build_session(), options)
