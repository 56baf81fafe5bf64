"""Build and analyze the contact graph across all archives.

Nodes are addresses. Each archive adds an edge between its owner and every contact that has a message in it. The
algorithms take *arcs*: an edge list with columns ``address`` and ``neighbour`` and one row per edge and direction.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.addresses import address
from chatstrata.functions.basics import or_zero
from chatstrata.functions.content import is_outgoing
from chatstrata.operators import links
from chatstrata.scaling.components import connected_components
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import ARCHIVE_KEY, CHAT_KEY, MESSAGE_KEY
from chatstrata.session import MIN_SPLIT_ROWS, parallelism
from chatstrata.sinks.scratch import materialize, materialize_and_count

_EDGE_KEY = ["owner_address", "contact_address"]

# PageRank iterations between checkpoints. Bounds both the plan size and the recomputation after an executor loss.
_CHECKPOINT_INTERVAL = 5


def _get_chat_address_pairs(archives: Archives, archive_list: DataFrame) -> DataFrame:
    """Return the distinct (owner, contact) address pairs in each chat."""
    owners = archive_list.select(
        "archive_id", address("owner_address").alias("owner_address")
    )
    members = links.get_valid_memberships(archives, "contact_identifier").select(
        *CHAT_KEY, address("contact_identifier").alias("contact_address")
    )
    return (
        skew_join(members, owners, ARCHIVE_KEY)
        .filter(F.col("owner_address") != F.col("contact_address"))
        .distinct()
    )


def _filter_nonempty_chats(chat_pairs: DataFrame, archives: Archives) -> DataFrame:
    placements = skew_join(
        archives.chat_message_join, archives.messages, MESSAGE_KEY, "left_semi"
    )
    return skew_join(
        chat_pairs, placements.select(CHAT_KEY).distinct(), CHAT_KEY, "left_semi"
    )


def build_contact_graph(archives: Archives, archive_list: DataFrame) -> DataFrame:
    """Count the messages between each owner and contact address, deduplicated by guid."""
    chat_pairs = _get_chat_address_pairs(archives, archive_list)
    messages_with_guid = archives.messages.select(
        *MESSAGE_KEY, "guid", is_outgoing().alias("outgoing")
    ).dropna(subset="guid")
    message_counts = (
        links.fan_out_to_members(
            archives, links.join_placements(archives, messages_with_guid), chat_pairs
        )
        .groupBy(*_EDGE_KEY, "guid")
        .agg(F.max("outgoing").alias("outgoing"))
        .groupBy(_EDGE_KEY)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("outgoing").alias("outgoing_count"),
        )
    )
    return (
        _filter_nonempty_chats(chat_pairs, archives)
        .groupBy(_EDGE_KEY)
        .agg(F.count_distinct("archive_id").alias("archive_count"))
        .join(message_counts, _EDGE_KEY, "left")
        .select(
            *_EDGE_KEY,
            or_zero("message_count"),
            or_zero("outgoing_count"),
            "archive_count"
        )
    )


def contact_arcs(archives: Archives, archive_list: DataFrame) -> DataFrame:
    """Return the arcs of the undirected graph, materialized because every algorithm reads them repeatedly."""
    arc_structs = [
        F.struct(F.col(src).alias("address"), F.col(dst).alias("neighbour"))
        for src, dst in itertools.permutations(_EDGE_KEY)
    ]
    pairs = _filter_nonempty_chats(
        _get_chat_address_pairs(archives, archive_list), archives
    )
    return materialize(pairs.select(F.inline(F.array(arc_structs))).distinct())


def compute_degrees(arcs: DataFrame) -> DataFrame:
    """Return the degree of each address as ``neighbour_count``."""
    return arcs.groupBy("address").agg(F.count("*").alias("neighbour_count"))


def _join_endpoint_values(
    arcs: DataFrame,
    node_values: DataFrame,
    src_col: str,
    dst_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a two-column (node, value) table to the source and destination of each arc."""
    with_src = skew_join(arcs, node_values.toDF("address", src_col), ["address"], how)
    return skew_join(
        with_src, node_values.toDF("neighbour", dst_col), ["neighbour"], how
    )


def count_mutual_contacts(arcs: DataFrame) -> DataFrame:
    """Count the common neighbours of each edge, omitting edges with none.

    Edges are oriented toward their higher-degree endpoint, so each triangle is found once, from its lowest-degree
    vertex. With m edges, out-degree is then at most sqrt(2m), and close to zero for hubs.
    """
    degrees = compute_degrees(arcs)
    with_degrees = _join_endpoint_values(arcs, degrees, "own", "other")
    oriented = with_degrees.filter(
        F.struct("own", "address") < F.struct(F.col("other"), F.col("neighbour"))
    )
    oriented = materialize(oriented.select("address", "neighbour"))
    adjacency_lists = oriented.groupBy("address").agg(F.collect_list("neighbour"))
    triangles = _join_endpoint_values(oriented, adjacency_lists, "own", "other").select(
        "address",
        "neighbour",
        F.explode(F.array_intersect("own", "other")).alias("third"),
    )
    triangle_edges = [
        F.struct(
            F.least(*endpoints).alias("address"),
            F.greatest(*endpoints).alias("neighbour"),
        )
        for endpoints in itertools.combinations(triangles.columns, 2)
    ]
    counts = (
        triangles.select(F.inline(F.array(triangle_edges)))
        .groupBy("address", "neighbour")
        .count()
    )
    return _join_endpoint_values(counts, degrees, "contacts_a", "contacts_b").select(
        F.col("address").alias("address_a"),
        F.col("neighbour").alias("address_b"),
        F.col("count").alias("mutual_count"),
        "contacts_a",
        "contacts_b",
    )


@contextmanager
def walking(
    arcs: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a traversal function that joins rows of ``address`` and ``neighbour_count`` to their outgoing arcs.

    ``nodes`` is the output of ``compute_degrees``. Each arc carries its destination's degree as ``end_degree``.
    The arcs are shuffled and sorted once for all iterations, with hubs salted into buckets of bounded size. Lost
    partitions are recomputed from a materialized table. Materialize results inside the ``with`` block.
    """
    spark = arcs.sparkSession
    join_key = ["address", "part"]
    num_salts = F.ceil(F.col("neighbour_count") / MIN_SPLIT_ROWS.read(spark))
    salted_arcs = _join_endpoint_values(
        arcs, nodes, "neighbour_count", "end_degree"
    ).select(
        "address",
        F.pmod(F.xxhash64("neighbour"), num_salts).alias("part"),
        "neighbour",
        "end_degree",
    )
    cached_arcs = (
        materialize(salted_arcs)
        .repartition(parallelism(spark), *join_key)
        .sortWithinPartitions(join_key)
        .persist()
    )
    try:
        # Populate the cache first; otherwise the planner will not use its partitioning.
        cached_arcs.count()
        yield lambda df: cached_arcs.join(
            df.withColumn("part", F.explode(F.sequence(F.lit(0), num_salts - 1))),
            join_key,
        )
    finally:
        cached_arcs.unpersist()


def compute_page_rank(
    arcs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each address over a fixed number of iterations. Scores sum to 1."""
    nodes, node_count = materialize_and_count(compute_degrees(arcs))
    uniform_score = 1 / max(node_count, 1)
    incoming_score = F.sum(F.col("score") / F.col("neighbour_count"))

    scores = nodes.withColumn("score", F.lit(uniform_score))
    with walking(arcs, nodes) as traverse:
        for iteration in range(1, iterations + 1):
            scores = (
                traverse(scores)
                .groupBy("neighbour", "end_degree")
                .agg((1 - damping) * uniform_score + damping * incoming_score)
                .toDF("address", "neighbour_count", "score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores


def compute_hop_distances(arcs: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Compute each reachable address's distance from the nearest source address (``term`` in ``watch_terms``).

    Uses multi-source breadth-first search. Ties are broken by the smallest source address.
    """
    nodes = materialize(compute_degrees(arcs))
    sources = nodes.join(
        watch_terms.select(address("term").alias("address")), "address", "left_semi"
    )
    frontier, frontier_size = materialize_and_count(
        sources.withColumns({"hops": F.lit(0), "nearest_watched": F.col("address")})
    )
    levels = [frontier]
    with walking(arcs, nodes) as traverse:
        while frontier_size:
            reached = (
                traverse(frontier)
                .groupBy("neighbour", "end_degree")
                .agg(F.lit(len(levels)), F.min("nearest_watched"))
                .toDF(*frontier.columns)
            )
            # In an undirected graph, already visited neighbours can only be in the last two levels.
            recently_visited = reduce(DataFrame.unionByName, levels[-2:])
            frontier, frontier_size = materialize_and_count(
                reached.join(recently_visited, "address", "left_anti")
            )
            levels.append(frontier)
    return reduce(DataFrame.unionByName, levels).drop("neighbour_count")


def detect_communities(arcs: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Detect communities by greedy modularity merging. The result is deterministic.

    At each level, every community selects the neighbour with the highest modularity gain. All merges are applied
    at once, which at least halves the number of communities that can still improve. A level that lowers modularity
    is discarded, and the algorithm stops after a level that raises it by less than ``min_gain``.
    """
    members = compute_degrees(arcs).withColumn("community", F.col("address"))
    graph = arcs.withColumn("weight", F.lit(1).cast("long"))
    modularity, total_weight = _compute_modularity(graph)
    gain = min_gain
    while total_weight and gain >= min_gain:
        merges = _find_best_merges(graph, total_weight)
        relabelled = _join_endpoint_values(graph, merges, "own", "other", "left")
        graph = materialize(
            relabelled.groupBy(
                F.coalesce("own", "address"), F.coalesce("other", "neighbour")
            )
            .sum("weight")
            .toDF("address", "neighbour", "weight")
        )
        gain = _compute_modularity(graph)[0] - modularity
        if gain <= 0:
            break
        modularity += gain
        reassigned = skew_join(
            members, merges.toDF("community", "merged"), ["community"], "left"
        )
        members = reassigned.select(
            "address",
            "neighbour_count",
            F.coalesce("merged", "community").alias("community"),
        )

    members = materialize(members)
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return skew_join(members, sizes, ["community"]).select(
        *members.columns, "community_size"
    )


def _compute_modularity(graph: DataFrame) -> tuple[float, int]:
    """Return the modularity and total arc weight of a weighted graph whose nodes are communities."""
    self_loop_weight = F.when(
        F.col("address") == F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    nodes = graph.groupBy("address").agg(
        F.sum(self_loop_weight).alias("inside"), F.sum("weight").alias("volume")
    )
    squared_volume = F.col("volume").cast("decimal(18,0)") * F.col("volume").cast(
        "decimal(18,0)"
    )
    internal_weight, total_weight, sum_of_squares = nodes.agg(
        F.sum("inside"), F.sum("volume"), F.sum(squared_volume)
    ).first()
    return (
        (
            internal_weight / total_weight - int(sum_of_squares) / total_weight**2,
            total_weight,
        )
        if total_weight
        else (0.0, 0)
    )


def _find_best_merges(graph: DataFrame, total_weight: int) -> DataFrame:
    """Map each merging community to the smallest label in its merged group."""
    volumes = graph.groupBy("address").agg(F.sum("weight").cast("double"))
    gain = F.col("weight") - F.col("own") * F.col("other") / total_weight
    best_neighbours = (
        _join_endpoint_values(
            graph.filter(F.col("address") != F.col("neighbour")),
            volumes,
            "own",
            "other",
        )
        .filter(gain > 0)
        .groupBy("address")
        .agg(
            F.max_by("neighbour", F.struct(gain, F.xxhash64("neighbour"), "neighbour"))
        )
    )
    components = connected_components(best_neighbours.toDF("a", "b"))
    labels = components.groupBy("component").agg(F.min("node").alias("name"))
    return materialize(
        skew_join(components, labels, ["component"]).select("node", "name")
    )
