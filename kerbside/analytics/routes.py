"""Route reconstruction from the fragments observed in individual responses.

A route is identified by line and destination. Links are chained by observed link-to-link transitions
rather than by station name, so routes with two stops of the same name are handled correctly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from kerbside.analytics.network import FRAGMENT_KEY, STOP_ORDER
from kerbside.analytics.visits import filter_valid_sightings
from kerbside.operators.graph import chain_positions
from kerbside.operators.ordered import OrderedGroups, following, previous, sum_before
from kerbside.operators.picks import first_per_key
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe

# To be part of a route, a link needs at least this share of both its source's outgoing observations and
# its target's incoming observations. Rarer links are caused by misspelled or missing rows.
MIN_LINK_SHARE = 0.2

ROUTE_KEY = ("linename", "destinationname")


def route_stop_order(log: DataFrame) -> DataFrame:
    """Return each route's stops with a 1-based ``stop_order`` and an observation count (``showings``).

    Disconnected parts of a route get separate ``segment`` numbers, starting at 1 for the most observed.
    """
    triples = checkpoint_dataframe(_count_stop_triples(log))
    links = checkpoint_dataframe(_get_frequent_links(triples))
    positioned_links = _add_segment_positions(
        links, _build_successor_edges(triples, links)
    )
    target_stop = struct(
        (col("hops") + 2).alias("stop_order"), col("target").alias("stationname")
    )
    first_stop = struct(lit(1).alias("stop_order"), col("source").alias("stationname"))
    stops = when(col("hops") == 0, array(first_stop, target_stop)).otherwise(
        array(target_stop)
    )
    return positioned_links.select(*ROUTE_KEY, "segment", inline(stops), "showings")


def _count_stop_triples(log: DataFrame) -> DataFrame:
    """Count consecutive (``source``, ``target``, ``onward``) stop triples per route. ``onward`` may be null."""
    with_destination = filter_valid_sightings(log).where(col("destinationname") != "")
    stops = (
        OrderedGroups.of(
            with_destination, [*FRAGMENT_KEY, "destinationname"], STOP_ORDER
        )
        .scan(before=previous("stationname"))
        .where(~col("stationname").eqNullSafe(col("before.stationname")))
        .scan(after=following("stationname"))
        .rows.where(col("before").isNotNull())
    )
    return stops.groupBy(
        *ROUTE_KEY,
        col("before.stationname").alias("source"),
        col("stationname").alias("target"),
        col("after.stationname").alias("onward"),
    ).agg(count("*").alias("showings"))


def _link_id(source_col: str, target_col: str) -> Column:
    return to_json(array(*ROUTE_KEY, source_col, target_col))


def _get_frequent_links(triples: DataFrame) -> DataFrame:
    links = triples.groupBy(*ROUTE_KEY, "source", "target").agg(
        F.sum("showings").alias("showings")
    )
    is_frequent = col("showings") >= MIN_LINK_SHARE * col("total")
    for endpoint in ("source", "target"):
        totals = triples.groupBy(*ROUTE_KEY, endpoint).agg(
            F.sum("showings").alias("total")
        )
        links = (
            links.join(totals, [*ROUTE_KEY, endpoint]).where(is_frequent).drop("total")
        )
    return links.withColumn("node", _link_id("source", "target"))


def _build_successor_edges(triples: DataFrame, links: DataFrame) -> DataFrame:
    """Build link-to-link edges with in-degree and out-degree at most one, so they form only paths and cycles."""
    edges = triples.select(
        _link_id("source", "target").alias("source"),
        _link_id("target", "onward").alias("target"),
        "showings",
    )
    for endpoint in ("source", "target"):
        edges = edges.join(links.select(col("node").alias(endpoint)), endpoint, "semi")
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        edges = first_per_key(edges, [endpoint], [desc("showings"), other_endpoint])
    return edges.select("source", "target")


def _add_segment_positions(links: DataFrame, successors: DataFrame) -> DataFrame:
    """Add each link's ``segment`` and ``hops`` from the segment start. A cycle starts at its least observed link."""
    positions = chain_positions(
        links.select("node", col("showings").alias("rank")), successors
    )
    positioned_links = checkpoint_dataframe(links.join(positions, "node"))
    chains = positioned_links.groupBy(*ROUTE_KEY, "start").agg(
        (-F.sum("showings")).alias("weakness")
    )
    ranked = (
        OrderedGroups.of(chains, ROUTE_KEY, ["weakness", "start"], save=True)
        .scan(better=sum_before(lit(1)))
        .rows
    )
    segments = ranked.select("start", (col("better") + 1).cast("int").alias("segment"))
    return SkewSafeLookup.of(segments, "start").join(positioned_links)
