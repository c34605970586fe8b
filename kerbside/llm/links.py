"""Compute connected components from per-task link summaries, without shuffling the matched pairs.

Identical rows share a ``digest`` and map to one graph ``node``, so duplicates are counted rather than paired.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbside.operators.graph import connected_components
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe

# Per-task summary of a node: the number of rows it links to and the minimum node in its task-local component.
LINKS_SCHEMA = "node bigint, n_links bigint, leader bigint"


def summarise_links(
    nodes: np.ndarray, row_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> Sequence[np.ndarray]:
    """Aggregate edges into ``LINKS_SCHEMA`` columns. ``src`` and ``dst`` are indices into ``nodes``."""
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, row_counts[dst])
    np.add.at(n_links, dst, row_counts[src])
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = unique_nodes[
        _union_find(len(unique_nodes), inverse[src], inverse[dst])[inverse]
    ]
    return [column[n_links > 0] for column in (nodes, n_links, roots)]


def _union_find(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def compute_class_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each equivalence class that has links.

    ``component_id`` is the minimum id in the connected component. ``classes`` holds the ``node``, ``first_id`` and
    ``copies`` of each digest. ``links`` must count each link exactly once.
    """
    links = checkpoint_dataframe(links)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = (
        classes.select("digest", "node", "first_id", "copies")
        .join(link_counts, "node", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .where(col("n_links") > 0)
    )
    edges = links.select(col("node").alias("source"), col("leader").alias("target"))
    members = checkpoint_dataframe(connected_components(linked_nodes, edges))
    lookup = SkewSafeLookup.of(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    return lookup.join(members).select("digest", "n_links", "component_id")


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Join ``components`` to ``df`` on ``digest`` and drop the key. Unmatched rows become singleton components."""
    defaults = {"n_links": lit(0), "component_id": col(id_column)}
    joined = SkewSafeLookup.of(components, "digest").join(df).drop("digest")
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
