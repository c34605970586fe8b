"""Find cliques of near-duplicate sets without pairwise comparisons.

Take any set C as a centre, and consider sets that are missing m of its elements and have e extra ones. Two such sets
have an intersection of at least |C| - m1 - m2 and a union of at most |C| + e1 + e2. All sets with
m + t * e <= (1 - t) * |C| / 2 therefore have a pairwise Jaccard similarity of at least t and form a *clique*.
The choice of centre affects only the size of the clique, not correctness.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from kerbside.llm.tasks import Batches, map_groups, map_partitions, iter_text_slices
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe, prepare_lookup

# Maximum sets sampled per candidate cluster. The centre consists of the elements found in a majority of them.
CENTRE_SAMPLE_SIZE = 15


def find_cliques(clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per clique member, with columns ``node``, ``n_links`` and ``leader``.

    ``n_links`` is the total number of copies of the other members, and ``leader`` is the clique's minimum node.
    ``clusters`` has one row per distinct set: ``crowd`` (candidate cluster id), ``node``, ``copies`` and 64-bit
    ``shingles`` in ascending order.
    """
    clusters = checkpoint_dataframe(clusters)
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("node"), "node")
    )
    sampled_nodes = clusters.select("node", sample_rank.alias("turn")).where(
        col("turn") <= CENTRE_SAMPLE_SIZE
    )
    sample = clusters.join(prepare_lookup(sampled_nodes), "node", "semi")
    centres = SkewSafeLookup.of(
        map_groups(sample, ["crowd"], _compute_centre, "crowd bigint, centre binary"),
        "crowd",
    )
    filter_fn = partial(_filter_near_centre, threshold=threshold)
    members = checkpoint_dataframe(
        map_partitions(
            centres.join(clusters),
            filter_fn,
            "crowd bigint, node bigint, copies bigint",
        )
    )
    clique_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("leader")
    )
    n_links = (col("rows") - col("copies")).alias("n_links")
    return (
        SkewSafeLookup.of(clique_stats, "crowd")
        .join(members)
        .select("node", n_links, "leader")
    )


def is_near_centre(
    elements: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether a set is close enough to ``centre`` to meet the Jaccard ``threshold`` with every other such set."""
    overlap = len(np.intersect1d(elements, centre, assume_unique=True))
    return 2 * (len(centre) - overlap + threshold * (len(elements) - overlap)) <= (
        1 - threshold
    ) * len(centre)


def _compute_centre(batches: Batches) -> Iterator[Sequence]:
    sample = pa.Table.from_batches(list(batches))
    elements, counts = np.unique(
        np.frombuffer(b"".join(sample["shingles"].to_pylist()), np.int64),
        return_counts=True,
    )
    yield [sample["crowd"][0].as_py()], [elements[2 * counts > len(sample)].tobytes()]


def _filter_near_centre(batches: Batches, threshold: Fraction) -> Iterator[Sequence]:
    for batch, shingle_sets in iter_text_slices(batches, "shingles"):
        is_member = [
            is_near_centre(
                np.frombuffer(shingles, np.int64),
                np.frombuffer(centre.as_py(), np.int64),
                threshold,
            )
            for shingles, centre in zip(shingle_sets, batch["centre"], strict=True)
        ]
        yield batch.select(["crowd", "node", "copies"]).filter(
            pa.array(is_member)
        ).columns
