"""Resolve parent links to their roots, for chains of any length.

Each task first resolves the links within its own chunk of nodes. The rest are resolved by pointer
doubling, which halves the remaining distance with every join.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.scaling.chunks import map_chunks
from chatstrata.scaling.joins import skew_join
from chatstrata.sinks.scratch import materialize, materialize_and_count


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node in ``links``; both are null if its chain reaches a cycle.

    ``links`` has one row per node that has a parent: a string ``scope`` and the bigints ``node`` and
    ``parent``, which are ids within that scope.
    """
    partitioned_df = links.repartitionByRange("scope", "node").sortWithinPartitions(
        "scope", "node"
    )
    ancestors_df = map_chunks(
        partitioned_df,
        _resolve_chunk_ancestors,
        "scope string, node long, root long, depth long",
    )
    current_df = materialize(ancestors_df.withColumn("settled", F.col("root").isNull()))

    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, current_df)
        resolved_dfs.append(current_df.where("settled"))
        current_df, unresolved_count = materialize_and_count(
            _jump_pointers(current_df.where("NOT settled"), all_nodes_df),
            ~F.col("settled"),
        )
        # Each jump resolves the unresolved node nearest a root, so no progress means only cyclic chains remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

    result_cols = [
        F.when(F.col("settled"), F.col(name)).alias(name) for name in ("root", "depth")
    ]
    return reduce(DataFrame.unionByName, resolved_dfs, current_df).select(
        "scope", "node", *result_cols
    )


def _jump_pointers(unresolved_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, replacing each node's ancestor pointer with that ancestor's own pointer."""
    ancestors_df = all_nodes_df.select(
        "scope",
        F.struct("root", "depth", "settled").alias("above"),
        F.col("node").alias("root"),
    )
    at_root = F.col("above").isNull()
    return skew_join(unresolved_df, ancestors_df, ["scope", "root"], "left").select(
        "scope",
        "node",
        F.when(at_root, F.col("root")).otherwise(F.col("above.root")).alias("root"),
        (F.col("depth") + F.when(at_root, 0).otherwise(F.col("above.depth"))).alias(
            "depth"
        ),
        (at_root | F.col("above.settled")).alias("settled"),
    )


def _resolve_chunk_ancestors(links: pa.Table) -> pa.Table:
    """Return each node's first ancestor outside the chunk and its distance, or nulls on reaching a local cycle."""
    scope = links["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    node = links["node"].to_numpy()
    root = links["parent"].to_numpy().copy()
    depth = np.ones(len(node), dtype=np.int64)
    ancestor_idx = pd.MultiIndex.from_arrays([scope, node]).get_indexer(
        pd.MultiIndex.from_arrays([scope, root])
    )
    for _ in range(len(node).bit_length()):
        active = np.flatnonzero(ancestor_idx >= 0)
        target = ancestor_idx[active]
        root[active], depth[active], ancestor_idx[active] = (
            root[target],
            depth[active] + depth[target],
            ancestor_idx[target],
        )
    is_cyclic = ancestor_idx >= 0
    result_cols = {
        "root": pa.array(root, mask=is_cyclic),
        "depth": pa.array(depth, mask=is_cyclic),
    }
    return pa.table({"scope": links["scope"], "node": links["node"], **result_cols})
