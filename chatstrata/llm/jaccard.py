"""An exact Jaccard self-join on word n-grams by vertical partitioning (after Rong et al., 2017).

The global shingle ordering is partitioned into fragments, and each set is split into one segment per fragment. The
overlap of two sets is computed per fragment and summed per pair. Every link is verified this way. The other steps only
prune pairs that cannot link or are already connected, so duplicate groups are never expanded into all their pairs:

1. Deduplicate identical sets.
2. Prune sets with too many shingles that occur in no other set.
3. Bucket the sets using prefix and size filters: sets that can link share one of their rarest shingles and have
   similar sizes. A bucket's most typical member is its pivot, and buckets with the same pivot form a candidate group.
4. Compare each set with one pivot. This resolves a group of near-duplicates with one comparison per member.
5. Compare members that are still not connected to their pivot with their whole candidate group, in tiles of bounded
   size. Each tile emits only enough links to preserve connectivity.

Counting links per text cannot skip connected pairs. It processes all tiles, which emit counts instead of pairs.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from chatstrata.llm.columns import stash_columns, get_stashed_name, restore_columns
from chatstrata.llm.shingles import ShingleSets
from chatstrata.llm.texts import map_texts
from chatstrata.scaling.components import connected_components
from chatstrata.scaling.joins import broadcast_if_small, apply_bloom_filter, skew_join
from chatstrata.sinks.scratch import materialize, materialize_and_count

# Approximate upper bounds on the sets per tile side and the columns per matrix multiplication.
_MAX_SETS_PER_TILE = 1024
_MATMUL_BATCH_COLUMNS = 2048


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    tile_shingles: int = 1 << 19,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``
    (inclusive). Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    becomes one shingle, and long texts are not truncated. Shingles are compared as 64-bit hashes. ``fragments`` and
    ``tile_shingles`` only affect performance, not the result.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including duplicates. Unlike
    finding the components, this is quadratic in the number of distinct texts in a group of near-duplicates.

    Null texts and texts without words have no links. Rows with a null id have no links and a null component.
    Rows that share an id are each evaluated on their own text. Other columns are ignored; empty input returns no rows.
    """
    if min(width, fragments, tile_shingles) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width, fragments and tile_shingles must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fingerprints = materialize(_build_shingle_sets(texts, width))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    distinct_sets = materialize(
        fingerprints.filter(is_linkable)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    sets = materialize(
        _segment_sets(
            texts_with_id,
            _prune_isolated_sets(texts_with_id, distinct_sets, width, min_similarity),
            width,
            fragments,
        )
    )
    members = materialize(_build_candidate_groups(sets, min_similarity))
    pivot_links = materialize(_link_to_pivots(members, sets, min_similarity))
    tile_links = _find_links_in_tiles(
        materialize(_build_unresolved_blocks(members, pivot_links, tile_shingles)),
        sets,
        min_similarity,
        fragments,
    )
    links = materialize(pivot_links.unionByName(tile_links))

    nodes = connected_components(
        links.select(F.col("a").cast("string"), F.col("b").cast("string"))
    )
    linked_sets = materialize(
        sets.select("set", "digest", "doc_id").join(
            nodes, F.col("node").cast("long") == F.col("set")
        )
    )
    min_doc_ids = skew_join(
        linked_sets,
        linked_sets.groupBy("component").agg(F.min("doc_id").alias("reached")),
        ["component"],
    )
    labels = distinct_sets.join(
        min_doc_ids.select("digest", "reached"), "digest", "left"
    )
    labels = labels.select("digest", F.coalesce("reached", "doc_id").alias("label"))
    output_columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_linkable, F.col("label"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    ]
    if count_links:
        copies = materialize(
            fingerprints.filter(is_linkable)
            .groupBy("digest")
            .agg(F.count("*").alias("copies"))
        )
        blocks = _build_unresolved_blocks(members, None, tile_shingles)
        labels = labels.join(
            _count_links(materialize(blocks), sets, copies, min_similarity, fragments),
            "digest",
        )
        output_columns.append(
            F.when(is_linkable, F.col("n_links")).otherwise(0).alias("n_links")
        )
    return skew_join(fingerprints, labels, ["digest"], "left").select(output_columns)


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the documents with the smallest id in each component, preserving all columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together, and deduplicated by text.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    id_stats = (
        components.groupBy("doc_id")
        .agg(is_canonical.alias("leads"), F.count("*").alias("rows"))
        .dropna()
    )
    duplicate_ids, id_count = materialize_and_count(
        id_stats.filter(~F.col("leads") | (F.col("rows") > 1))
    )
    stashed = stash_columns(documents, doc_id=F.col("doc_id"))
    repeated_canonical_ids = duplicate_ids.filter("leads")
    deduplicated = stashed.join(
        broadcast_if_small(duplicate_ids, id_count), "doc_id", "left_anti"
    )
    if not repeated_canonical_ids.isEmpty():
        repeated_id_rows = stashed.join(
            broadcast_if_small(repeated_canonical_ids, id_count), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.dropDuplicates(
                ["doc_id", get_stashed_name(documents, "text")]
            )
        )
    return restore_columns(deduplicated, documents)


def _build_shingle_sets(
    texts: DataFrame,
    width: int,
    part: Callable[[ShingleSets], pa.Array] | None = None,
    part_type: str = "",
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size``, ``digest`` and optionally a ``part`` of its shingle set."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of(batch, width)
        columns = {"size": sets.sizes(), "digest": sets.digests()} | (
            {"part": part(sets)} if part else {}
        )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    set_struct = map_texts(
        "text",
        shingle_batch,
        "size long, digest binary" + (f", part {part_type}" if part else ""),
    )
    return texts.select("doc_id", set_struct.alias("made")).select("doc_id", "made.*")


def _meets_threshold(
    overlap: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check ``overlap / union >= threshold`` using integer arithmetic."""
    return overlap * threshold.denominator >= union * threshold.numerator


def _prune_isolated_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that may share enough shingles with another set to meet the threshold.

    A set is isolated if more than ``1 - threshold`` of its shingles occur in no other set. A prefix covering twice
    that fraction of the global ordering almost always proves this, so only the prefix is shuffled. Sets that it does
    not rule out are kept.
    """
    prefix_fraction = float(2 * (1 - threshold))
    set_hash = F.xxhash64("digest").alias("owner")
    prefixes = _build_shingle_sets(
        texts, width, lambda sets: sets.heads(prefix_fraction), "array<long>"
    )
    exclusive_counts = (
        prefixes.select(set_hash, F.explode("part").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter(F.col("owner") == F.col("other"))
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    sets_with_counts = distinct_sets.select("*", set_hash).join(
        exclusive_counts, "owner", "left"
    )
    # A hash collision mixes the counts of different sets, so those counts cannot be used for pruning.
    collision_free_count = F.when(
        F.count("*").over(Window.partitionBy("owner")) == 1, F.col("private")
    )
    overlap_bounds = sets_with_counts.withColumn(
        "shared", F.col("size") - F.coalesce(collision_free_count, F.lit(0))
    )
    return overlap_bounds.filter(
        _meets_threshold(F.col("shared"), F.col("size"), threshold)
    )


def _segment_sets(
    texts: DataFrame, candidates: DataFrame, width: int, fragments: int
) -> DataFrame:
    """Split each candidate set into ``segments`` and assign it a unique ``set`` id."""
    candidate_ids, id_count = materialize_and_count(candidates.select("doc_id"))
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids, id_count), "doc_id", "left_semi"
    )
    sets = _build_shingle_sets(
        candidate_texts,
        width,
        lambda shingle_sets: shingle_sets.segments(fragments),
        "array<array<long>>",
    )
    distinct_sets = sets.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.first("part").alias("segments")
    )
    return distinct_sets.withColumn("set", F.monotonically_increasing_id())


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``pivot`` and member ``set``. Any two linked sets share at least one pivot."""
    postings = sets.select("set", F.explode(F.flatten("segments")).alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    set_stats = (
        skew_join(postings, frequencies, ["shingle"])
        .repartition("set")
        .groupBy("set")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
                "shingle"
            ].alias("shared"),
            F.count("*").alias("n_shared"),
            F.sum(F.log2("frequency")).alias("commonness"),
        )
        .join(sets.select("set", "size"), "set")
        .withColumn("typicality", F.col("commonness") / F.col("size"))
    )
    # Positional filter: two sets can only overlap in their rarest common shingle and those that follow it.
    max_overlap = F.col("n_shared") - F.col("place")
    size_band = F.floor(F.log("size") / (0.01 - math.log(threshold)))
    buckets = materialize(
        set_stats.select("*", F.posexplode("shared").alias("place", "shingle"))
        .select("set", "size", "typicality", "shingle", max_overlap.alias("onward"))
        .filter(_meets_threshold(F.col("onward"), F.col("size"), threshold))
        .withColumn("band", F.explode(F.array(size_band, size_band + 1)))
    )
    bucket_stats = buckets.groupBy("shingle", "band").agg(
        F.max(F.struct("typicality", "set")).alias("leader"),
        F.min("size").alias("least"),
        F.count("*").alias("n"),
    )
    return (
        skew_join(buckets, bucket_stats.filter(F.col("n") > 1), ["shingle", "band"])
        .filter(
            _meets_threshold(
                F.col("onward"),
                F.col("size") + F.col("least") - F.col("onward"),
                threshold,
            )
        )
        .select(F.col("leader.set").alias("pivot"), "leader.typicality", "set", "size")
        .distinct()
    )


def _link_to_pivots(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set ``a`` with its most typical pivot ``b`` and return the pairs that meet the threshold."""
    best_pivot = F.max(F.struct("typicality", "pivot"))["pivot"].alias("b")
    pairs = materialize(
        members.filter(F.col("set") != F.col("pivot"))
        .groupBy(F.col("set").alias("a"))
        .agg(best_pivot)
    )

    def explode_segments(side: str) -> DataFrame:
        filtered_sets = apply_bloom_filter(
            sets.withColumnRenamed("set", side), pairs, [side]
        )
        return filtered_sets.select(
            side, F.posexplode("segments").alias("fragment", f"in_{side}")
        )

    segment_pairs = skew_join(
        pairs.join(explode_segments("a"), "a"), explode_segments("b"), ["b", "fragment"]
    )
    totals = segment_pairs.groupBy("a", "b").agg(
        F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("overlap"),
        F.sum(F.size("in_a") + F.size("in_b")).alias("sizes"),
    )
    return totals.filter(
        _meets_threshold(F.col("overlap"), F.col("sizes") - F.col("overlap"), threshold)
    ).select("a", "b")


def _build_unresolved_blocks(
    members: DataFrame, pivot_links: DataFrame | None, tile_shingles: int
) -> DataFrame:
    """Assign a ``block`` and ``partners`` count to members of candidate groups not resolved by ``pivot_links``."""
    members_with_links = members
    is_resolved = F.lit(False)
    if pivot_links is not None:
        members_with_links = skew_join(
            members, pivot_links.toDF("set", "hub"), ["set"], "left"
        )
        members_with_links = skew_join(
            members_with_links,
            pivot_links.toDF("pivot", "pivot_hub"),
            ["pivot"],
            "left",
        )
        is_resolved = F.coalesce(
            F.arrays_overlap(F.array("set", "hub"), F.array("pivot", "pivot_hub")),
            is_resolved,
        )
    load = F.greatest(F.col("size") / tile_shingles, F.lit(1 / _MAX_SETS_PER_TILE))
    flagged_members = materialize(
        members_with_links.select(
            "pivot", "set", is_resolved.alias("settled"), load.alias("load")
        )
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    # Blocks of unresolved members are numbered first. Each pair of blocks forms a tile unless both are resolved.
    is_resolved = F.col("settled")
    block_counts = flagged_members.groupBy("pivot").agg(
        count_blocks(~is_resolved).alias("open"),
        count_blocks(is_resolved).alias("closed"),
    )
    set_hash = F.xxhash64("set")
    block_id = F.when(
        is_resolved, F.col("open") + F.pmod(set_hash, "closed")
    ).otherwise(F.pmod(set_hash, "open"))
    partner_count = F.col("open") + F.when(is_resolved, 0).otherwise(F.col("closed"))
    unresolved_groups = skew_join(
        flagged_members, block_counts.filter(F.col("open") > 0), ["pivot"]
    )
    return unresolved_groups.select(
        "pivot", "set", block_id.alias("block"), partner_count.alias("partners")
    )


def _find_links_in_tiles(
    blocks: DataFrame, sets: DataFrame, threshold: Fraction, fragments: int
) -> DataFrame:
    """Return enough links (``a``, ``b``) to preserve connectivity within and between blocks."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold, fragments)

    return _group_into_tiles(
        blocks, sets.select("set", "size", "segments")
    ).applyInArrow(find_tile_links, "a long, b long")


def _count_links(
    blocks: DataFrame,
    sets: DataFrame,
    copies: DataFrame,
    threshold: Fraction,
    fragments: int,
) -> DataFrame:
    """Return ``n_links`` per ``digest``: the number of other rows linked to a row with that digest."""

    def count_in_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, threshold, fragments)

    # The collected list is bounded: a set has at most two pivots per shingle.
    pivots = blocks.groupBy("set").agg(F.collect_list("pivot").alias("pivots"))
    earlier_pivots = F.filter(
        "pivots", lambda other_pivot: other_pivot < F.col("pivot")
    )
    blocks_with_pivots = (
        blocks.join(pivots, "set").withColumn("earlier", earlier_pivots).drop("pivots")
    )
    weighted_sets = sets.join(copies, "digest").select(
        "set", "size", "segments", "digest", "copies"
    )
    near_duplicate_counts = _group_into_tiles(
        blocks_with_pivots, weighted_sets
    ).applyInArrow(count_in_tile, "digest binary, links long")
    exact_duplicate_counts = copies.select(
        "digest", (F.col("copies") - 1).alias("links")
    )
    return (
        exact_duplicate_counts.unionByName(near_duplicate_counts)
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )


def _group_into_tiles(blocks: DataFrame, sets: DataFrame) -> GroupedData:
    return (
        blocks.join(apply_bloom_filter(sets, blocks, ["set"]), "set")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .groupBy("pivot", F.least("block", "partner"), F.greatest("block", "partner"))
    )


def _compare_tile(
    tile: pa.Table, threshold: Fraction, fragments: int
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's two sides (identical for a single-block tile) and the adjacency matrix between them."""
    left = tile.filter(pc.less_equal(tile["block"], tile["partner"]))
    right = tile.filter(pc.greater_equal(tile["block"], tile["partner"]))
    overlap = np.zeros((len(left), len(right)), np.int64)
    for fragment in range(fragments if overlap.size else 0):
        overlap += _compute_partial_overlaps(
            *(pc.list_element(side["segments"], fragment) for side in (left, right))
        )
    union = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - overlap
    return left, right, _meets_threshold(overlap, union, threshold)


def _compute_tile_links(
    tile: pa.Table, threshold: Fraction, fragments: int
) -> pa.Table:
    left, right, adjacency = _compare_tile(tile, threshold, fragments)
    rows, columns = (
        np.array(list(_find_spanning_edges(adjacency)), np.int64).reshape(-1, 2).T
    )
    a = left["set"].to_numpy()[rows]
    b = right["set"].to_numpy()[columns]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _count_tile_links(tile: pa.Table, threshold: Fraction, fragments: int) -> pa.Table:
    """Count a tile's links. A pair in several candidate groups is counted only in the one with the smallest pivot."""
    left, right, adjacency = _compare_tile(tile, threshold, fragments)
    if adjacency.any():
        adjacency &= _compute_partial_overlaps(left["earlier"], right["earlier"]) == 0
    if tile["block"][0] == tile["partner"][0]:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.concatenate(
        [adjacency @ right["copies"].to_numpy(), left["copies"].to_numpy() @ adjacency]
    )
    return pa.table(
        {"digest": pa.concat_tables([left, right])["digest"], "links": link_counts}
    ).filter(link_counts > 0)


def _compute_partial_overlaps(*sides: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between two sides' segments by multiplying their incidence matrices."""
    shingles = [pc.list_flatten(side).to_numpy() for side in sides]
    row_indices = [
        np.repeat(np.arange(len(side)), pc.list_value_length(side).to_numpy())
        for side in sides
    ]
    common_shingles = np.intersect1d(*shingles)
    overlaps = np.zeros([len(side) for side in sides], np.int64)
    for start in range(0, len(common_shingles), _MATMUL_BATCH_COLUMNS):
        columns = common_shingles[start : start + _MATMUL_BATCH_COLUMNS]
        left, right = matrices = [
            np.zeros((len(side), len(columns)), np.float32) for side in sides
        ]
        for matrix, values, rows in zip(matrices, shingles, row_indices, strict=True):
            in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
            column_indices = np.searchsorted(columns, values[in_range])
            found = columns[column_indices] == values[in_range]
            matrix[rows[in_range[found]], column_indices[found]] = 1
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _find_spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield a subset of (row, column) edges that preserves the connected components of a bipartite graph."""
    labels = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        adjacent_labels, first_indices = np.unique(labels[columns], return_index=True)
        yield from ((row, column) for column in columns[first_indices])
        if len(adjacent_labels) > 1:
            labels[np.isin(labels, adjacent_labels)] = adjacent_labels[0]
