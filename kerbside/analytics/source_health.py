"""Availability, staleness and schema drift reports for the upstream feed."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    reverse,
    sha2,
    struct,
    substr,
    when,
)

from kerbside.feed.polls import was_answered, with_outcome
from kerbside.functions.clock import slot_start
from kerbside.functions.json_text import (
    parse_json_elements,
    mark_strings,
    infer_marked_json_type,
    decode_utf8,
)
from kerbside.model import FIELDS
from kerbside.operators.ordered import OrderedGroups, following, last_before, previous
from kerbside.operators.projection import with_column_no_pushdown
from kerbside.operators.quantiles import group_distributions, quantile, weighted_sum

# A single failure or response does not count as a streak.
MIN_STREAK_POLLS = 2


def _get_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return deduplicated polls with their outcomes. Bodies are validated and dropped first to avoid shuffling them."""
    return with_outcome(responses).drop("response_body").distinct()


def poll_health(responses: DataFrame) -> DataFrame:
    """Report failures by type, empty responses, prediction counts and p95 latency per line and hour."""
    outcomes = {
        "no_answers": col("http_status").isNull(),
        "http_errors": col("http_status").isNotNull() & ~was_answered(),
        "bad_bodies": was_answered() & col("failed"),
        "empty_answers": col("element_count") == 0,
    }
    polls = _get_poll_outcomes(responses).withColumn(
        "hour_start", slot_start("requested_at", 60 * 60)
    )
    hourly_groups = group_distributions(
        polls,
        ["linename", "hour_start"],
        "elapsed_ms",
        "http_status",
        "failed",
        "element_count",
    )
    return hourly_groups.agg(
        F.sum("count").alias("polls"),
        *(
            weighted_sum(condition.cast("int")).alias(name)
            for name, condition in outcomes.items()
        ),
        weighted_sum(col("element_count")).alias("elements"),
        quantile("elapsed_ms", 95).alias("p95_elapsed_ms"),
    )


def _group_poll_streaks(polls: DataFrame, state: Column) -> GroupedData:
    """Group each line's consecutive polls with the same non-null ``state``. The ``after`` struct holds the next poll."""
    start_marker = when(
        ~state.eqNullSafe(col("before.state")), struct("poll_id", "requested_at")
    )
    rows = (
        OrderedGroups.of(polls, ["linename"], ["requested_at", "poll_id"], save=True)
        .scan(
            before=previous(state.alias("state")),
            after=following("requested_at", state.alias("state")),
        )
        .where(state.isNotNull())
        .scan(earlier_opening=last_before(start_marker))
        .rows
    )
    first_poll = coalesce(start_marker, "earlier_opening")
    return rows.groupBy(
        first_poll["poll_id"].alias("first_poll_id"),
        "linename",
        first_poll["requested_at"].alias("started_at"),
    )


def feed_outages(responses: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed polls per line, with their recovery times."""
    outages = _group_poll_streaks(
        _get_poll_outcomes(responses), when(col("failed"), True)
    ).agg(
        F.max("requested_at").alias("last_failed_at"),
        count("*").alias("failed_polls"),
        F.max(when(col("after.state").isNull(), col("after.requested_at"))).alias(
            "recovered_at"
        ),
    )
    return outages.where(col("failed_polls") >= MIN_STREAK_POLLS)


def frozen_feeds(responses: DataFrame) -> DataFrame:
    """Find streaks of identical non-empty responses per line, compared by SHA-256 digest."""
    hashed_polls = _get_poll_outcomes(
        responses.where(was_answered()).withColumn("digest", sha2("response_body", 256))
    )
    streaks = _group_poll_streaks(
        hashed_polls, when(col("element_count") > 0, col("digest"))
    ).agg(
        F.max("requested_at").alias("ended_at"),
        count("*").alias("polls"),
        F.max("element_count").alias("element_count"),
    )
    return streaks.where(col("polls") >= MIN_STREAK_POLLS)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each field name and JSON type in the raw log, when it was seen and whether the schema declares it."""
    marked = with_column_no_pushdown(
        messages, "marked", mark_strings(decode_utf8("payload"))
    )
    elements = marked.select(
        "arrived_at", explode(parse_json_elements(col("marked"))).alias("text")
    )
    objects = elements.where(infer_marked_json_type(col("text")) == "object").select(
        "arrived_at",
        map_entries(from_json("text", "map<string, string>")).alias("members"),
    )
    field_name = substr("key", lit(2))
    return (
        objects.select("arrived_at", inline(_deduplicate_members(col("members"))))
        .groupBy("key", infer_marked_json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("objects"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .select(
            field_name.alias("field_name"),
            "*",
            field_name.isin([field.json_name for field in FIELDS]).alias("declared"),
        )
        .drop("key")
    )


def _deduplicate_members(members: Column) -> Column:
    keys, size = members["key"], F.size(members)
    last_occurrences = F.filter(
        members,
        lambda member, i: array_position(reverse(keys), member["key"]) == size - i,
    )
    return when(F.size(array_distinct(keys)) == size, members).otherwise(
        last_occurrences
    )
