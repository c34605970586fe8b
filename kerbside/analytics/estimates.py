"""Approximate aggregations using mergeable sketches. Only bounded-size summaries are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from kerbside.analytics.quality import arrival_date
from kerbside.feed.admission import has_complete_key
from kerbside.functions.clock import seconds_between
from kerbside.model import UNIQUE_KEY

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}

# With this many counters, a frequent-items sketch has an error of at most 0.022% of its row count.
FREQUENT_ITEM_COUNTERS = 10_000
BUSY_SHARE = 0.004


def key_sketches(log: DataFrame) -> DataFrame:
    """Count the rows with a complete unique key and build an HLL sketch of those keys, per line and day."""
    return (
        log.where(has_complete_key())
        .groupBy("linename", arrival_date())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*UNIQUE_KEY), HLL_BITS).alias("sketch"),
        )
    )


def distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct key count per line and day, per line, per day and overall."""
    grain = get(lit(["line_day", "line", "day", "all"]), grouping_id().cast("int"))
    estimates = sketches.cube("linename", "arrival_date").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keys"),
    )
    return estimates.select(
        "grain", "linename", "arrival_date", "row_count", "distinct_keys"
    )


def estimate_lag_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of the fetch-to-ingestion lag in seconds for each line."""
    lag = seconds_between("timestamp_fetch", "arrived_at")
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        log.dropna(subset=["timestamp_fetch"])
        .groupBy("linename")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def estimate_busiest_stations(
    log: DataFrame, min_share: float = BUSY_SHARE
) -> DataFrame:
    """Return the stations estimated to account for at least ``min_share`` of each day's rows."""
    top_k = math.ceil(1 / min_share)
    top_stations = call_function(
        "approx_top_k", "stationname", lit(top_k), lit(FREQUENT_ITEM_COUNTERS)
    )
    return (
        log.dropna(subset=["stationname"])
        .groupBy(arrival_date())
        .agg(count("*").alias("day_rows"), top_stations.alias("busiest"))
        .select("*", inline("busiest"))
        .where(col("count") >= min_share * col("day_rows"))
        .select(
            "arrival_date",
            col("item").alias("stationname"),
            "day_rows",
            col("count").alias("estimated_rows"),
        )
    )
