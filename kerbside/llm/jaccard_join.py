"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Sort each shingle set by a global order, rarest shingles first.
2. Apply a prefix filter: similar sets share several shingles in their prefixes, roughly the first quarter of each
   set. Each prefix shingle maps to an *anchor* (a blocking key), and a set is replicated only to its few distinct
   anchors, which guarantees that similar sets are co-located. Most sets share too few shingles with any other set
   and are pruned. Identical sets are deduplicated before the shuffle.
3. At a hot anchor, near-duplicates close to the group's centre are guaranteed to match and form a clique. As with
   identical sets, their links are counted without enumerating pairs. They are still compared with all other sets.
4. Join the sets at each anchor using a trie. Hot anchors are split into blocks, and block pairs (*tiles*) are
   distributed across tasks. Each pair of sets is counted only at its smallest shared anchor.

Shingles are compared by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.gram_order import NgramOrder, build_ngram_order
from kerbside.llm.links import (
    LINKS_SCHEMA,
    compute_class_components,
    summarise_links,
    with_components,
)
from kerbside.llm.set_cliques import find_cliques
from kerbside.llm.set_trie import find_similar_pairs
from kerbside.llm.tasks import (
    Batches,
    map_groups_in_turn,
    map_partitions,
    iter_text_slices,
)
from kerbside.llm.words import TokenizedTexts, expand_ranges
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import (
    checkpoint_dataframe,
    checkpoint_with_total,
    prepare_lookup,
    get_shuffle_partitions,
)

SHINGLE_WORDS = 5
THRESHOLD = Fraction(80, 100)

# Fraction of the required overlap that must appear in the prefixes of both sets.
WITNESS_SHARE = Fraction(1, 16)
# Approximate maximum number of shingles per block. Each set adds a fixed overhead of ``SET_WEIGHT``.
BLOCK_WEIGHT = 1_000_000
SET_WEIGHT = 1_000
# Hot anchors are split further, down to this many sets per block, until every task has a block pair.
MIN_BLOCK_SETS = 128

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, rare array<bigint>, n_early int, spare int, anchors array<bigint>"


def jaccard_join(
    docs: DataFrame, threshold: Fraction | float = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each row of ``docs``.

    Each document is represented by its distinct shingles of ``words`` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including the row itself. There
    are no false negatives, regardless of text length or frequency.

    A text that is null or has no words has an empty set and no links. A row with a null ``doc_id`` also has no
    links, and its ``component_id`` is null. Duplicate rows are linked like any other identical texts. Other
    columns are ignored, and empty input produces empty output.
    """
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    encoder = _ShingleSetEncoder(
        build_ngram_order(docs, partial(_hash_shingles, words=words)), words, threshold
    )
    signatures = checkpoint_dataframe(
        map_partitions(docs, encoder.signatures, _SIGNATURE_SCHEMA).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    distinct_sets = checkpoint_dataframe(_build_distinct_sets(signatures, threshold))
    candidates = distinct_sets.where(size("anchors") > 0)
    cliques = _compute_clique_links(docs, candidates, encoder)
    tile_map = _assign_tiles(
        candidates.join(
            cliques.select("node", col("leader").alias("clique")), "node", "left"
        )
    )
    assigned_sets = encoder.whole(docs, candidates).join(tile_map, "digest")
    tiles = assigned_sets.select(
        "node", "copies", "clique", "anchors", "shingles", inline("tiles")
    )
    task_key = expr("hash(anchor) + high * (high + 1) div 2 + low")
    join_tile = partial(_join_tile, threshold=threshold)
    links = map_groups_in_turn(
        tiles, ["anchor", "low", "high"], task_key, join_tile, LINKS_SCHEMA
    )
    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    return with_components(
        doc_digests,
        "doc_id",
        compute_class_components(distinct_sets, links.union(cliques)),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction | float = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ``doc_id`` in each :func:`jaccard_join` component."""
    linked = checkpoint_dataframe(
        jaccard_join(docs, threshold, words).where(col("n_links") > 0)
    )
    linked_ids = prepare_lookup(linked.select(col("doc_id").alias("id")))
    min_ids = prepare_lookup(
        linked.where(col("doc_id") == col("component_id")).select(
            col("doc_id").alias("id")
        )
    )
    canonical_docs = docs.join(
        min_ids, col("doc_id") == min_ids.id, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(linked_ids, col("doc_id") == linked_ids.id, "anti").union(
        canonical_docs
    )


def _hash_shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes of ``texts``, including duplicates, and the shingle count per text."""
    tokenized = TokenizedTexts([text.lower() for text in texts])
    lengths = np.minimum(tokenized.counts, words)
    counts = np.where(lengths > 0, tokenized.counts - lengths + 1, 0)
    return (
        tokenized.run_hashes(
            expand_ranges(tokenized.firsts, counts), np.repeat(lengths, counts)
        ),
        counts,
    )


@dataclass(frozen=True)
class _ShingleSetEncoder:
    """Encodes texts as sorted sets of shingle ranks."""

    order: Broadcast[NgramOrder]
    words: int
    threshold: Fraction

    def whole(self, docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Recompute the ``digest`` and full ``shingles`` of each distinct set from its first document."""

        def serialize_sets(batches: Batches) -> Iterator[Sequence]:
            for _, texts in iter_text_slices(batches):
                sets = self._of(texts)
                yield [xxhash.xxh3_128_digest(ranks) for ranks in sets], [
                    ranks.tobytes() for ranks in sets
                ]

        first_docs = docs.join(
            prepare_lookup(distinct_sets.select(col("first_id").alias("doc_id"))),
            "doc_id",
            "semi",
        )
        return map_partitions(
            first_docs, serialize_sets, "digest binary, shingles binary"
        ).dropDuplicates(["digest"])

    def signatures(self, batches: Batches) -> Iterator[Sequence]:
        """Yield document signatures as column batches matching ``_SIGNATURE_SCHEMA``."""
        for batch, texts in iter_text_slices(batches):
            yield zip(
                *map(self._signature, batch["doc_id"].to_pylist(), self._of(texts)),
                strict=True,
            )

    def _of(self, texts: list[bytes]) -> list[np.ndarray]:
        hashes, counts = _hash_shingles(texts, self.words)
        sorted_ranks = map(
            np.sort, np.split(self.order.value.ranks(hashes), np.cumsum(counts)[:-1])
        )
        return [
            np.concatenate([ranks[:1], ranks[1:][ranks[1:] != ranks[:-1]]])
            for ranks in sorted_ranks
        ]

    def _signature(self, doc_id: int | None, ranks: np.ndarray) -> tuple:
        """Compute the prefix-filter signature of one shingle set.

        Similar sets share at least ``prefix_overlap`` prefix shingles. One is enough to co-locate them, so up to
        ``prefix_overlap - 1`` of the most frequent can be skipped. Anchors for common shingles come from the global
        order; anchors for ``rare`` shingles are resolved later. Against a set of equal or greater size, the required
        matches fall in a shorter prefix, which covers the first ``n_early`` rare shingles.
        """
        if doc_id is None or not len(ranks):
            return doc_id, len(ranks), None, ranks[:0], 0, 0, ranks[:0]
        min_overlap = math.ceil(self.threshold * len(ranks))
        prefix_overlap = math.ceil(WITNESS_SHARE * min_overlap)
        prefix = ranks[: len(ranks) - min_overlap + prefix_overlap]
        rare = prefix[prefix < 0]
        common = prefix[prefix >= 0]
        n_skipped = min(prefix_overlap - 1, len(common))
        anchors = np.unique(self.order.value.holders[common[: len(common) - n_skipped]])
        n_early = min(
            len(rare),
            math.floor(_max_missing_fraction(self.threshold) * len(ranks))
            + prefix_overlap,
        )
        return (
            doc_id,
            len(ranks),
            xxhash.xxh3_128_digest(ranks),
            rare,
            n_early,
            prefix_overlap - 1 - n_skipped,
            anchors,
        )


def _max_missing_fraction(threshold: Fraction) -> Fraction:
    """Return the maximum fraction of a set that can be missing from a similar set of equal or greater size."""
    return (1 - threshold) / (1 + threshold)


def _build_distinct_sets(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate the shingle sets and resolve their ``anchors``.

    A rare shingle's anchor is the minimum node among the sets that have it in their prefix.

    The smaller set of a pair must share a higher fraction of its shingles than the larger one, so ``may_be_smaller``
    is false for sets with too many unique shingles, such as templated pages. Only the first ``n_early`` shingles
    are checked: a later one that is in no other prefix may still occur in a matching set, just past its prefix.
    """
    shingle_window = Window.partitionBy("shingle")
    shared_shingles = (
        signatures.select(
            "node", "n_early", posexplode("rare").alias("place", "shingle")
        )
        .select("node", "shingle", (col("place") < col("n_early")).alias("is_early"))
        .withColumns(
            {
                "sets": count("*").over(shingle_window),
                "anchor": F.min("node").over(shingle_window),
            }
        )
        .where(col("sets") > 1)
        .groupBy("node", "sets", "anchor")
        .agg(
            count("*").cast("int").alias("shingles"),
            count_if("is_early").alias("early"),
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("sets", "anchor", "shingles"))).alias(
                "shared"
            ),
            F.sum("early").alias("early_shared"),
        )
    )
    sorted_anchors = flatten(
        transform("shared", lambda entry: array_repeat(entry.anchor, entry.shingles))
    )
    required_anchors = F.slice(
        sorted_anchors, 1, greatest(array_size(sorted_anchors) - col("spare"), lit(0))
    )
    n_unshared = col("n_early") - coalesce("early_shared", lit(0))
    max_missing = _max_missing_fraction(threshold)
    may_be_smaller = (
        n_unshared.cast("long") * max_missing.denominator
        <= col("n_shingles") * max_missing.numerator
    )
    return (
        signatures.dropna(subset=["digest"])
        .groupBy("digest", "n_shingles", "spare", "anchors", "n_early")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .join(shared_shingles, "node", "left")
        .withColumn(
            "anchors", array_union("anchors", coalesce(required_anchors, array()))
        )
        .withColumn("may_be_smaller", may_be_smaller)
        .drop("shared", "spare", "n_early", "early_shared")
    )


def _compute_clique_links(
    docs: DataFrame, candidates: DataFrame, sets: _ShingleSetEncoder
) -> DataFrame:
    """Return intra-clique links as ``LINKS_SCHEMA`` rows, grouping sets by their hottest anchor (``crowd``)."""
    members = candidates.where("may_be_smaller").withColumn("crowd", explode("anchors"))
    hot_keys, n_hot = checkpoint_with_total(
        members.groupBy("crowd").count().where(f"count > {MIN_BLOCK_SETS}"), lit(1)
    )
    if not n_hot:
        return docs.sparkSession.createDataFrame([], LINKS_SCHEMA).limit(0)
    hot_members = checkpoint_dataframe(
        SkewSafeLookup.of(hot_keys, "crowd")
        .join(members.select("crowd", "digest", "node", "first_id", "copies"))
        .dropna(subset=["count"])
        .groupBy("digest", "node", "first_id", "copies")
        .agg(F.max(struct("count", "crowd")).crowd.alias("crowd"))
    )
    hot_sets = (
        sets.whole(docs, hot_members)
        .join(hot_members, "digest")
        .select("crowd", "node", "copies", "shingles")
    )
    return checkpoint_dataframe(find_cliques(hot_sets, sets.threshold))


def _count_anchor_blocks(members: DataFrame) -> DataFrame:
    """Count the ``core``, ``inner`` and ``outer`` blocks for each ``anchor`` that has candidate pairs.

    At a hot anchor, core blocks hold the largest clique (``core_clique``) and outer blocks hold sets that can only
    be the larger of a pair. Core-core and outer-outer comparisons are skipped. The remaining sets go into inner
    blocks, which are compared with every block.
    """
    target_blocks = math.isqrt(2 * get_shuffle_partitions(members.sparkSession))

    def sum_if(condition: Column) -> Column:
        return struct(
            *(
                F.sum(when(condition, col(name)).otherwise(0)).alias(name)
                for name in ("sets", "weight")
            )
        )

    def count_blocks(totals: Column, exclude: Column | None = None) -> Column:
        n_sets, weight = (
            totals[name] if exclude is None else totals[name] - exclude[name]
            for name in ("sets", "weight")
        )
        min_blocks = least(n_sets, ceil(weight / BLOCK_WEIGHT))
        return greatest(
            min_blocks, least(ceil(n_sets / MIN_BLOCK_SETS), lit(target_blocks))
        )

    clique_size = [
        (col(name) * isnotnull("clique").cast("int")).alias(name)
        for name in ("sets", "weight")
    ]
    total = sum_if(lit(True))
    smaller = sum_if(col("may_be_smaller"))
    core = F.max(struct(*clique_size, "clique"))
    is_hot = count_blocks(total) > 1
    has_pair = (total.sets > 1) & (smaller.sets > 0)
    return (
        members.groupBy("anchor", "may_be_smaller", "clique")
        .agg(
            count("*").alias("sets"),
            F.sum(col("n_shingles") + SET_WEIGHT).alias("weight"),
        )
        .groupBy("anchor")
        .agg(
            when(is_hot, core.clique).alias("core_clique"),
            when(is_hot, count_blocks(core)).otherwise(0).alias("core"),
            when(is_hot, count_blocks(smaller, exclude=core))
            .otherwise(has_pair.cast("int"))
            .alias("inner"),
            when(is_hot, count_blocks(total, exclude=smaller))
            .otherwise(0)
            .alias("outer"),
        )
        .where((col("inner") > 0) | (least("core", "outer") > 0))
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each set its ``tiles``: for each of its anchors, the block pairs that include its block.

    A set that is not in a clique gets its own node as its ``clique``.
    """
    members = candidates.withColumn("anchor", explode("anchors"))
    core = col("core")
    inner = col("inner")
    outer = col("outer")
    digest_hash = xxhash64("digest")
    is_core = col("clique") == col("core_clique")
    is_outer = ~col("may_be_smaller") & (outer > 0)
    block = (
        when(is_core, pmod(digest_hash, core))
        .when(is_outer, core + inner + pmod(digest_hash, outer))
        .otherwise(core + pmod(digest_hash, inner))
    )
    tiles = transform(
        sequence(
            when(is_core, core).otherwise(0),
            core + inner + when(is_outer, 0).otherwise(outer) - 1,
        ),
        lambda other: struct(
            "anchor",
            block.alias("block"),
            least(block, other).alias("low"),
            greatest(block, other).alias("high"),
        ),
    )
    return (
        SkewSafeLookup.of(_count_anchor_blocks(members), "anchor")
        .join(members)
        .dropna(subset=["inner"])
        .groupBy("digest", "node", "copies", "anchors", "clique")
        .agg(flatten(collect_list(tiles)).alias("tiles"))
        .withColumn("clique", coalesce("clique", "node"))
    )


def _join_tile(batches: Batches, threshold: Fraction) -> Iterator[Sequence]:
    """Yield the links between a tile's two blocks, or within the block if both are the same."""
    tile = pa.Table.from_batches(list(batches))
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    cliques = tile["clique"].to_numpy()
    mask = _is_first_shared_anchor(tile["anchors"].to_pylist(), anchor, left, right) & (
        cliques[left, None] != cliques[right]
    )
    if low == high:
        mask = np.triu(mask, 1)
    if mask.any():
        sets = [
            np.frombuffer(shingles, np.int64)
            for shingles in tile["shingles"].to_pylist()
        ]
        build_sets = [sets[row] for row in left]
        probe_sets = build_sets if low == high else [sets[row] for row in right]
        left_idx, right_idx = np.nonzero(
            find_similar_pairs(build_sets, probe_sets, threshold, mask)
        )
        yield summarise_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[left_idx],
            right[right_idx],
        )


def _is_first_shared_anchor(
    anchors: list[list[int]], current: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``left`` and ``right`` row pairs that share no anchor smaller than ``current``."""
    positions_by_anchor = defaultdict(lambda: ([], []))
    for side, rows in enumerate((left, right)):
        for position, row in enumerate(rows):
            for anchor in anchors[row]:
                if anchor < current:
                    positions_by_anchor[anchor][side].append(position)
    is_first = np.ones((len(left), len(right)), bool)
    for left_positions, right_positions in positions_by_anchor.values():
        is_first[np.ix_(left_positions, right_positions)] = False
    return is_first
