"""Backfill the stored predictions from landed poll responses in a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.feed.admission import keep_first_writes
from kerbside.feed.cleaning import clean
from kerbside.feed.polls import was_answered
from kerbside.feed.validation import enforce_text_limits, has_overlong_text
from kerbside.model import PREDICTION_COLUMNS, PREDICTION_SCHEMA
from kerbside.session import cached
from kerbside.sources.snapshots import TableLayout, SnapshotTable

_SCHEMA = f"poll_id bigint, element_index int, requested_at timestamp_ntz, {PREDICTION_SCHEMA}"


class Backfill:
    """Job that rebuilds an arrivals table and a table of rows with overlong text under ``folder``.

    The arrivals table keeps the first write per key and is partitioned by poll date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(
            spark,
            f"{folder}/arrivals",
            TableLayout(_SCHEMA, "requested_at", "poll_date"),
        )
        self.overlong_rows = SnapshotTable(
            spark, f"{folder}/overlong-rows", TableLayout(_SCHEMA)
        )

    def run(self, responses: DataFrame) -> None:
        """Overwrite both tables with the predictions parsed from ``responses``. TTL expiry is not applied.

        Polls are not deduplicated up front, to avoid shuffling response bodies. Rows from duplicate
        polls are removed when the first write per key is selected.
        """
        successful_responses = responses.dropna(subset=["poll_id"]).where(
            was_answered()
        )
        successful_responses = successful_responses.withColumnRenamed(
            "response_body", "payload"
        )
        with cached(
            clean(successful_responses, keep=["poll_id", "requested_at"])
        ) as predictions:
            self.overlong_rows.replace(
                predictions.where(has_overlong_text()).distinct()
            )
            self.table.replace(
                keep_first_writes(
                    enforce_text_limits(predictions),
                    ["requested_at", "poll_id", "element_index"],
                )
            )

    def read(self) -> DataFrame:
        """Read the arrivals table, including each row's UTC poll date."""
        poll_date = col("requested_at").cast("date").alias("poll_date")
        return self.table.read().select(
            "poll_id", "element_index", poll_date, *PREDICTION_COLUMNS
        )
