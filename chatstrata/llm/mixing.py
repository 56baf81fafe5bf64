"""Weighted interleaving of sources using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into equal-sized blocks, and the mix is a sequence of slots of one block each. Block
``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``.
Earliest-deadline-first meets all those deadlines, so after any number of slots every source is less than one block
away from its share.

Weights are treated as exact fractions, so the schedule is periodic. Tasks compute one period, or only the prefix that
the mix uses, and documents are assigned slots by joining to the result.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.llm.columns import stash_columns, restore_columns
from chatstrata.llm.pfair import build_schedule
from chatstrata.scaling.joins import broadcast_if_small
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize

# Limits the size of the source list sent to each task.
MAX_SOURCES = 100_000

Source = str | None


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    budget: float = 0.75,
    block_bytes: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document by its ``source``. Sorting the selected rows by ``slot`` and ``position`` gives the mix.

    The mix is as long as the weights allow without repeating a document; a source's remaining documents are not
    ``selected`` and have no slot. Sources without a weight are not selected, and weights of missing sources are
    ignored. The default weights are the most uniform ones that still use a ``budget`` fraction of the corpus.

    Adds ``weight``, ``size`` (text bytes plus one), ``position`` (the total size of preceding documents in the
    shuffled source), the ``block`` containing that position and, if selected, its ``release``, ``deadline`` and
    ``slot``. Documents are never split, so a long one extends into later blocks, which still count against its source.

    Null is treated as a regular source, and a null text as empty. Rows with null or duplicate ids are scheduled
    normally; identical rows are consecutive. Empty input returns no rows. Other columns are preserved unless an
    output column has the same name.
    """
    if (
        block_bytes < 1
        or not 0 < budget <= 1
        or min((weights or {}).values(), default=0) < 0
    ):
        raise ValueError(
            "block_bytes must be positive, budget above 0 and at most 1, and no weight negative"
        )
    spark = documents.sparkSession
    rows = stash_columns(
        documents,
        # Wrap the source in an array to make it a null-safe join key.
        source=F.array(F.col("source").cast("string")),
        size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        lot=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    positioned, source_sizes = _with_positions(rows)
    block_counts = {
        source: math.ceil(size / block_bytes) for source, size in source_sizes.items()
    }
    shares = _normalise_weights(
        allocate_unimax_quotas(block_counts, budget) if weights is None else weights,
        block_counts,
    )
    total_slots = math.floor(
        min(
            (block_counts[source] / share for source, share in shares.items()),
            default=0,
        )
    )
    period = math.lcm(*(share.denominator for share in shares.values()))
    quotas = {source: int(share * period) for source, share in shares.items()}
    schedule_length = min(period, total_slots)

    source_lookup = pa.table(
        {
            "source": pa.array([[source] for source in shares], pa.list_(pa.string())),
            "number": pa.array(range(len(shares)), pa.int64()),
            "weight": pa.array(map(float, shares.values()), pa.float64()),
            # Cap each quota at the source's block count: a larger one is never reached and could overflow int64.
            "quota": pa.array(
                [min(quota, block_counts[source]) for source, quota in quotas.items()],
                pa.int64(),
            ),
        }
    )
    scheduled = (
        positioned.join(
            F.broadcast(spark.createDataFrame(source_lookup)), "source", "left"
        )
        .withColumn("block", F.expr(f"position div {block_bytes}"))
        # Sources without a weight use the block index as their turn, to avoid skew in the join.
        .withColumn("turn", F.coalesce(F.col("block") % F.col("quota"), "block"))
        .join(
            broadcast_if_small(
                build_schedule(spark, list(quotas.values()), schedule_length),
                schedule_length,
            ),
            ["number", "turn"],
            "left",
        )
    )
    period_offset = F.expr(f"block div quota * {schedule_length}")
    is_selected = F.coalesce(period_offset + F.col("slot") < total_slots, F.lit(False))
    return restore_columns(
        scheduled,
        documents,
        weight=F.coalesce("weight", F.lit(0.0)),
        **{name: F.col(name) for name in ("size", "position", "block")},
        **{
            name: F.when(is_selected, period_offset + F.col(name))
            for name in ("release", "deadline", "slot")
        },
        selected=is_selected,
    )


def allocate_unimax_quotas(
    block_counts: Mapping[Source, int], budget: float
) -> dict[Source, int]:
    """Allocate a ``budget`` fraction of all blocks evenly across sources, capped at each source's block count.

    This is UniMax with one epoch (Chung et al., 2023).
    """
    remaining, cap = math.ceil(budget * sum(block_counts.values())), 0
    for n_exhausted, n_blocks in enumerate(sorted(block_counts.values())):
        cap = math.ceil(remaining / (len(block_counts) - n_exhausted))
        if cap <= n_blocks:
            break
        remaining -= n_blocks
    return {source: min(n_blocks, cap) for source, n_blocks in block_counts.items()}


def _with_positions(rows: DataFrame) -> tuple[DataFrame, dict[Source, int]]:
    """Add each row's offset within its source, ordered by the random key ``lot``, and return each source's total size.

    The prefix sum is partitioned by ranges of ``lot``, so even a heavily skewed source is spread across all tasks.
    """
    range_bits = (4 * parallelism(rows.sparkSession)).bit_length()
    bucketed = rows.withColumn("range", F.shiftright("lot", 64 - range_bits))
    range_totals = materialize(
        bucketed.groupBy("range", "source").agg(F.sum("size").alias("total"))
    )
    source_sizes = (
        range_totals.groupBy("source")
        .agg(F.sum("total"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")

    range_offset = F.sum("total").over(
        Window.partitionBy("source").orderBy("range")
    ) - F.col("total")
    range_window = (
        Window.partitionBy("range", "source")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(
        range_totals.withColumn("before", range_offset), ["range", "source"]
    )
    positioned = joined.withColumn(
        "position", F.col("before") + F.sum("size").over(range_window) - F.col("size")
    )
    return positioned, {source: size for (source,), size in source_sizes}


def _normalise_weights(
    weights: Mapping[Source, float], block_counts: Mapping[Source, int]
) -> dict[Source, Fraction]:
    exact_weights = {
        source: Fraction(str(weights[source]))
        for source in block_counts
        if weights.get(source)
    }
    total = sum(exact_weights.values())
    return {source: weight / total for source, weight in exact_weights.items()}
