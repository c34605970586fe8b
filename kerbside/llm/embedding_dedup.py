"""Find near-duplicate embeddings with random-hyperplane LSH and multi-pass sorted neighbourhood search.

Each pass hashes every vector against 64 random hyperplanes, sorts by the resulting signature, and compares each
vector with those that follow it within a sliding window. The sorted vectors are split into equal-sized blocks that
overlap by one window, so dense clusters cause no skew and no pairs are lost at block boundaries.
A pair is counted only in the first pass that makes it a candidate, so links are not double-counted across passes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from kerbside.llm.links import (
    LINKS_SCHEMA,
    compute_class_components,
    summarise_links,
    with_components,
)
from kerbside.llm.tasks import Batches, map_groups, map_partitions
from kerbside.operators.ordered import OrderedGroups, sum_before
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe, checkpoint_with_total

THRESHOLD = 0.9
WINDOW = 256
# The default number of passes targets approximately this recall for pairs exactly at the threshold.
RECALL, MIN_PASSES = 0.99, 16

_HASH_BITS = 64
_BLOCK_WINDOWS = 8
_ROUNDING_TOLERANCE = 1e-12


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding), returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their vectors are equal, or are at most ``window`` apart in some pass and have a cosine
    similarity of at least ``threshold`` in double precision. ``component_id`` is the minimum ``vec_id`` in the
    connected component, and that row is marked ``kept``. Link counts remain complete for near-duplicate clusters
    larger than the window, provided they are tightly grouped around one member.

    Vectors that are null, empty or zero or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. A row with a null id has no links, has a null ``component_id`` and is kept.
    Duplicate rows are linked like any exact duplicates. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1 or window < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and the window must hold a vector."
        )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    element_type, dtype = (
        ("float", np.float32) if is_float32 else ("double", np.float64)
    )
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    with_digests = map_partitions(
        typed, _compute_digests, "vec_id bigint, digest binary, vector binary"
    )
    duplicate_groups = with_digests.dropna().groupBy("digest", "vector")
    deduplicated = duplicate_groups.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    unique_vectors, n_vectors = checkpoint_with_total(
        deduplicated.withColumn("node", monotonically_increasing_id()), lit(1)
    )
    ranks = _compute_hash_ranks(
        unique_vectors,
        n_vectors,
        dtype,
        passes or estimate_required_passes(n_vectors, threshold, window),
        seed,
    )
    blocks = _assign_blocks(
        unique_vectors.select("node", "copies", "vector").join(ranks, "node"), window
    )
    compare = partial(_compare_block, dtype=dtype, threshold=threshold, window=window)
    links = map_groups(blocks, ["pass", "block"], compare, LINKS_SCHEMA)
    components = _add_clique_link_counts(
        compute_class_components(unique_vectors, links),
        unique_vectors,
        dtype,
        threshold,
    )
    clustered = with_components(with_digests.drop("vector"), "vec_id", components)
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def estimate_required_passes(
    n_vectors: int,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    recall: float = RECALL,
) -> int:
    """Estimate the passes needed to reach ``recall`` at the threshold, assuming uniformly distributed vectors.

    A pair becomes a candidate if it shares a hash prefix long enough to narrow ``n_vectors`` down to one window.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** math.log2(
        max(n_vectors / window, 1)
    )
    return (
        MIN_PASSES
        if collision_prob == 1
        else max(
            MIN_PASSES, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )
    )


def _compute_digests(batches: Batches) -> Iterator[Sequence]:
    """Serialize each vector and compute its digest. Both are null for rows that cannot be linked."""
    for batch in batches:
        ids, embeddings = batch["vec_id"].to_pylist(), batch["embedding"]
        values = embeddings.flatten().to_numpy(zero_copy_only=False)
        vectors = np.split(
            values, np.cumsum(embeddings.value_lengths().fill_null(0).to_numpy())[:-1]
        )
        serialized = [
            (
                vector.tobytes()
                if vec_id is not None and vector.any() and np.isfinite(vector).all()
                else None
            )
            for vec_id, vector in zip(ids, vectors, strict=True)
        ]
        yield ids, [
            vector and xxhash.xxh3_128_digest(vector) for vector in serialized
        ], serialized


def _group_by_dimension(
    serialized: list[bytes], dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per vector dimension, scaled by powers of two so squaring cannot overflow."""
    sizes = np.array([len(vector) for vector in serialized])
    for size in np.unique(sizes):
        indices = np.flatnonzero(sizes == size)
        matrix = (
            np.frombuffer(b"".join(serialized[i] for i in indices), dtype)
            .reshape(len(indices), -1)
            .astype(np.float64)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


@lru_cache(maxsize=4)
def _generate_hyperplanes(dimensions: int, passes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (passes, dimensions, _HASH_BITS)
    )


def _compute_hash_ranks(
    unique_vectors: DataFrame, n_vectors: int, dtype: type, passes: int, seed: int
) -> DataFrame:
    """Compute the ``ranks`` of each ``node``, one per pass. Only hashes are sorted, to avoid shuffling the vectors."""

    def compute_signatures(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for indices, matrix in _group_by_dimension(
                batch["vector"].to_pylist(), dtype
            ):
                id_cols = batch["digest"].take(indices), batch["node"].take(indices)
                for pass_idx, planes in enumerate(
                    _generate_hyperplanes(matrix.shape[1], passes, seed)
                ):
                    signatures = (
                        np.packbits(matrix @ planes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    yield np.full(len(indices), pass_idx), np.full(
                        len(indices), matrix.shape[1]
                    ), signatures, *id_cols

    schema = "pass bigint, length bigint, bits bigint, digest binary, node bigint"
    hashed = map_partitions(
        unique_vectors.select("digest", "node", "vector"), compute_signatures, schema
    )
    ordered = OrderedGroups.of(
        hashed, [], ["pass", "length", "bits", "digest"], save=True
    )
    global_ranks = sort_array(collect_list("overall"))
    return (
        ordered.scan(overall=sum_before(lit(1)))
        .rows.groupBy("node")
        .agg(
            transform(global_ranks, lambda rank: rank % max(n_vectors, 1)).alias(
                "ranks"
            )
        )
    )


def _assign_blocks(ranked: DataFrame, window: int) -> DataFrame:
    """Assign each vector to one block per pass, replicating it to the previous block if it lies in the overlap."""
    block_size = _BLOCK_WINDOWS * window
    block_ids = array(
        expr(f"rank div {block_size}"),
        expr(f"greatest(rank - {window}, 0) div {block_size}"),
    )
    return ranked.select("*", posexplode("ranks").alias("pass", "rank")).select(
        "pass",
        explode(array_distinct(block_ids)).alias("block"),
        F.slice("ranks", 1, col("pass")).alias("earlier_ranks"),
        *("rank", "node", "copies", "vector"),
    )


def _compare_block(
    batches: Batches, dtype: type, threshold: float, window: int
) -> Iterator[Sequence]:
    """Link each vector in a block to similar vectors in its window, excluding pairs covered by earlier passes."""
    block = pa.Table.from_batches(list(batches)).sort_by("rank")
    earlier_ranks = (
        block["earlier_ranks"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block), -1)
    )
    pairs = []
    for indices, matrix in _group_by_dimension(block["vector"].to_pylist(), dtype):
        sq_norms = np.einsum("vd,vd->v", matrix, matrix)
        for start in range(0, len(indices), window):
            queries = slice(start, start + window)
            candidates = slice(start, start + 2 * window)
            cosines = (
                matrix[queries]
                @ matrix[candidates].T
                / np.sqrt(np.outer(sq_norms[queries], sq_norms[candidates]))
            )
            pairs.append(indices[start + np.argwhere(cosines >= threshold)])
    left, right = np.concatenate(pairs).T
    in_scope = (
        (left < right) & (right <= left + window) & (left < _BLOCK_WINDOWS * window)
    )
    left, right = left[in_scope], right[in_scope]
    for ranks in earlier_ranks.T:
        is_new = np.abs(ranks[left] - ranks[right]) > window
        left, right = left[is_new], right[is_new]
    yield summarise_links(
        block["node"].to_numpy(), block["copies"].to_numpy(), left, right
    )


def _add_clique_link_counts(
    components: DataFrame, unique_vectors: DataFrame, dtype: type, threshold: float
) -> DataFrame:
    """Count the links that the windows missed in each component's central clique, without pairwise comparison.

    Vectors within half the threshold angle of a common centre are all within the threshold angle of each other.
    """

    def filter_near_centre(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            dimension_groups = (
                _group_by_dimension(batch[name].to_pylist(), dtype)
                for name in ("vector", "centre")
            )
            for (indices, vectors), (_, centres) in zip(*dimension_groups, strict=True):
                cosines = np.vecdot(vectors, centres) / np.sqrt(
                    np.vecdot(vectors, vectors) * np.vecdot(centres, centres)
                )
                clique_indices = indices[
                    cosines > math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
                ]
                yield batch.select(["digest", "component_id", "copies"]).take(
                    clique_indices
                ).columns

    members = checkpoint_dataframe(
        components.join(unique_vectors.select("digest", "copies", "vector"), "digest")
    )
    centre_vector = max_by("vector", struct("n_links", "digest")).alias("centre")
    with_centres = SkewSafeLookup.of(
        members.groupBy("component_id").agg(centre_vector), "component_id"
    ).join(members)
    cliques = checkpoint_dataframe(
        map_partitions(
            with_centres,
            filter_near_centre,
            "digest binary, component_id bigint, copies bigint",
        )
    )
    clique_degrees = SkewSafeLookup.of(
        cliques.groupBy("component_id").agg((F.sum("copies") - 1).alias("in_core")),
        "component_id",
    )
    with_degrees = members.drop("vector").join(
        clique_degrees.join(cliques).select("digest", "in_core"), "digest", "left"
    )
    return with_degrees.select(
        "digest", greatest("n_links", "in_core").alias("n_links"), "component_id"
    )
