"""Connected components by iterative graph contraction.

In each iteration, every task contracts the components within its own chunk of edges. Only contracted nodes that
overlap across chunks go on to the next iteration. Each contracted node is labelled by the member with the smallest
hash, reseeded per iteration, so even a long chain shrinks by a constant factor each time (randomised
contraction; Boegeholz, Brand and Todor, 2020). No task needs a whole component or all edges of a high-degree node.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.scaling.chunks import map_chunks
from chatstrata.scaling.joins import skew_join
from chatstrata.sinks.scratch import materialize, materialize_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with string edge columns ``a`` and ``b``.

    Returns ``node`` and ``component``, an arbitrary representative node. Nodes that sort close together
    are merged sooner, so prefix node ids with a key that components never cross, such as the archive id.
    """
    label_history = []
    for seed in itertools.count():
        local_roots_df = materialize(_merge_within_chunks(edges_df, seed))
        min_hash_root = F.min_by(
            "root", F.struct(F.xxhash64(F.lit(seed), "root"), "root")
        )
        labels_df = local_roots_df.groupBy("node").agg(min_hash_root.alias("component"))
        label_history.append(labels_df)
        overlaps_df = local_roots_df.join(labels_df, "node").filter(
            F.col("root") != F.col("component")
        )
        edges_df, edge_count = materialize_and_count(
            overlaps_df.select("root", "component").toDF("a", "b").distinct()
        )
        if not edge_count:
            break

    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        joined_df = skew_join(
            labels_df, components_df.toDF("component", "final"), ["component"], "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def _merge_within_chunks(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's local component root for every chunk the node appears in."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    arcs_df = edges_df.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))
    partitioned_df = arcs_df.repartitionByRange("a", "b").sortWithinPartitions("a")
    hashed_df = partitioned_df.withColumns(
        {f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return map_chunks(hashed_df, _find_chunk_roots, "node string, root string")


def _find_chunk_roots(arcs: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        pa.table({"hash": arcs[f"{endpoint}_hash"], "node": arcs[endpoint]})
        for endpoint in "ab"
    )
    distinct_nodes = endpoints.group_by(["hash", "node"], use_threads=False).aggregate(
        []
    )
    nodes = distinct_nodes.sort_by([("hash", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    src, dst = (pc.index_in(arcs[endpoint], nodes).to_numpy() for endpoint in "ab")

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.table({"node": nodes, "root": nodes.take(root)})
