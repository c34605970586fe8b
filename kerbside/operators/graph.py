"""Graph algorithms over edge tables: shortest paths, connected components and chain positions.

Each algorithm iterates joins and aggregations until convergence, checkpointing every iteration.
The edges of high-degree nodes (hubs) are salted across several tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import (
    cached,
    checkpoint_dataframe,
    checkpoint_with_total,
    get_shuffle_partitions,
)

# Approximate maximum number of edges in one adjacency list row.
EDGES_PER_SALT_BUCKET = 1_000
# Number of hops a search traverses between checkpoints.
HOPS_PER_STEP = 6


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum distance ``label`` of each ``node`` reachable from ``origins`` (node, label).

    An edge (source, target, cost) adds its non-negative integer cost to a label. With a ``departs`` column,
    labels are times: an edge is usable when ``label <= departs`` and arrives at ``departs + cost``.
    The edges are partitioned once and not reshuffled; each iteration expands only the nodes that improved.
    """
    edges = checkpoint_dataframe(
        edges
        if "departs" in edges.columns
        else edges.withColumn("departs", lit(None).cast("long"))
    )
    bucket_counts = edges.groupBy(col("source").alias("node")).agg(
        ceil(F.count("*") / EDGES_PER_SALT_BUCKET).alias("parts")
    )
    hubs = SkewSafeLookup.of(bucket_counts.where(col("parts") > 1), "node")
    labels = hubs.join(origins, "node").select(
        "node",
        _explode_salt_buckets(),
        col("label").cast("long"),
        lit(True).alias("improved"),
    )
    with cached(_salt_edges(edges, hubs)) as adjacency:
        num_improved = adjacency.count()
        while num_improved:
            frontier = labels.where("improved").drop("improved")
            for _ in range(HOPS_PER_STEP):
                frontier = _relax_edges(frontier, adjacency)
            labels, num_improved = checkpoint_with_total(
                _merge_labels(labels, frontier), col("improved")
            )
    return labels.where(col("part") == 0).select("node", "label")


def _explode_salt_buckets() -> Column:
    return explode(sequence(lit(0), coalesce("parts", lit(1)) - 1)).alias("part")


def _salt_edges(edges: DataFrame, hubs: SkewSafeLookup) -> DataFrame:
    """Group outgoing ``edges`` by ``node`` and salt bucket (``part``). Each edge stores its target's bucket count."""
    salt = pmod(xxhash64("target", "departs", "cost"), coalesce("parts", lit(1)))
    salted = hubs.join(edges, "source").withColumn("part", salt).drop("parts")
    by_bucket = hubs.join(salted, "target").groupBy(col("source").alias("node"), "part")
    adjacency = checkpoint_dataframe(
        by_bucket.agg(
            collect_set(struct("target", "parts", "departs", "cost")).alias("edges")
        )
    )
    partitioned = adjacency.repartition(
        get_shuffle_partitions(edges.sparkSession), "node", "part"
    )
    return partitioned.sortWithinPartitions("node", "part")


def _relax_edges(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Extend ``frontier`` (node, part, label) by one hop, keeping the minimum label per node and salt bucket."""

    def traverse(edge: Column) -> Column:
        label = coalesce(edge.departs, "label") + edge.cost
        buckets = sequence(lit(0), coalesce(edge.parts, lit(1)) - 1)
        return struct(
            edge.target.alias("node"), buckets.alias("parts"), label.alias("label")
        )

    def is_usable(edge: Column) -> Column:
        return edge.departs.isNull() | (edge.departs >= col("label"))

    usable_edges = F.filter(coalesce("edges", array()), is_usable)
    current_label = struct("node", array("part").alias("parts"), "label")
    return (
        frontier.join(adjacency, ["node", "part"], "left")
        .select(inline(array_append(transform(usable_edges, traverse), current_label)))
        .select("node", explode("parts").alias("part"), "label")
        .groupBy("node", "part")
        .agg(F.min("label").alias("label"))
    )


def _merge_labels(labels: DataFrame, frontier: DataFrame) -> DataFrame:
    current_labels = labels.select(
        "node", "part", "label", col("label").alias("before")
    )
    min_label = F.min("label")
    return (
        current_labels.unionByName(frontier, allowMissingColumns=True)
        .groupBy("node", "part")
        .agg(
            min_label.alias("label"),
            (~min_label.eqNullSafe(F.min("before"))).alias("improved"),
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``: the representative node of its component under edges (source, target).

    Uses star contraction: each iteration relabels every node with the lowest-ranked of itself and its neighbours.
    Two iterations with the same ranking contract any hub. The ranking is then randomised, so even a long chain
    shrinks by a constant factor.
    """
    components = nodes.withColumn("component", col("node"))
    for iteration in count():
        endpoints = least("source", "target").alias("source"), greatest(
            "source", "target"
        ).alias("target")
        edges, num_edges = checkpoint_with_total(
            edges.where("source <> target").select(*endpoints).distinct(), lit(1)
        )
        if not num_edges:
            return components
        leaders = SkewSafeLookup.of(
            _find_leaders(edges, shuffles=iteration // 2), "follower"
        )
        components = _relabel_with_leaders(components, "component", leaders)
        edges = _relabel_with_leaders(
            _relabel_with_leaders(edges, "source", leaders), "target", leaders
        )


def _find_leaders(edges: DataFrame, shuffles: int) -> DataFrame:
    """Map each ``follower`` (a node with a lower-ranked neighbour) to its ``leader``, the lowest-ranked neighbour."""

    def with_rank(endpoint: str) -> Column:
        rank = xxhash64(endpoint, lit(shuffles)) if shuffles else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    endpoints = with_rank("source"), with_rank("target")
    return edges.groupBy(greatest(*endpoints).node.alias("follower")).agg(
        F.min(least(*endpoints)).node.alias("leader")
    )


def _relabel_with_leaders(
    df: DataFrame, column: str, leaders: SkewSafeLookup
) -> DataFrame:
    return (
        leaders.join(df, column)
        .withColumn(column, coalesce("leader", column))
        .drop("leader")
    )


def chain_positions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each of ``nodes`` (node, rank), return the ``start`` of its chain or cycle and its distance in ``hops``.

    Each node may have at most one incoming and one outgoing edge (source, target). A cycle starts at its
    minimum ``rank``. Uses pointer doubling, so a chain of n nodes takes log2(n) iterations.
    """
    predecessors = edges.select(
        col("target").alias("node"), col("source").alias("back")
    )
    start_candidate = struct(col("back").isNotNull().alias("follows"), "rank", "node")
    positions = checkpoint_dataframe(
        nodes.join(predecessors, "node", "left").select(
            "node", "back", start_candidate.alias("start"), lit(0).alias("hops")
        )
    )
    for iteration in count():
        ancestors = positions.select(
            col("node").alias("at"), struct("back", "start", "hops").alias("earlier")
        )
        start_changed = col("earlier.start") < col("start")
        # A node with a null back pointer joins to itself, which avoids skew in the join key.
        updated = positions.join(
            ancestors, coalesce("back", "node") == col("at")
        ).select(
            "node",
            "earlier.back",
            least("start", "earlier.start").alias("start"),
            when(start_changed, col("earlier.hops") + 2**iteration)
            .otherwise(col("hops"))
            .alias("hops"),
            start_changed.alias("moved"),
        )
        positions, num_changed = checkpoint_with_total(updated, col("moved"))
        if not num_changed:
            return positions.select("node", col("start.node").alias("start"), "hops")
