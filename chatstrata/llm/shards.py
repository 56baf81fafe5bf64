"""Write files sharded by id range and commit them through a staging directory and a manifest.

Shard boundaries depend only on the data. Spark's range partitioning resamples on every run, so the same input
would produce different files. Here, a retried task or job writes the same bytes under the same names. A directory
is committed once it has a manifest, and readers see only the files that the manifest lists.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.sinks.folders import HadoopPath

DEFAULT_SHARD_BYTES = 2 << 30

# Small inputs use smaller shards for parallelism. Very large inputs use larger shards, which bounds the number
# of boundaries and the size of the sample used to compute them.
_MIN_SHARDS, _MAX_SHARDS = 32, 200_000
_MIN_SHARD_BYTES = 1 << 20
_SAMPLES_PER_SHARD = 16

_MANIFEST = "manifest.parquet"


def compute_shard_boundaries(sizes_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the ids at which new shards start, given each record's ``id`` and ``size`` in bytes."""
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    target_bytes = max(
        min(shard_bytes, max(total_bytes // _MIN_SHARDS, _MIN_SHARD_BYTES)),
        total_bytes // _MAX_SHARDS,
    )
    stride = max(target_bytes // _SAMPLES_PER_SHARD, 1)
    weight = F.floor((F.col("size") + F.pmod(F.xxhash64("id"), F.lit(stride))) / stride)
    sample_df = (
        sizes_df.filter(F.col("id").isNotNull() & (weight > 0))
        .groupBy("id")
        .agg(F.sum(weight).alias("marks"))
    )
    sample = sample_df.toArrow().sort_by("id")
    shard_ids = np.cumsum(sample["marks"].to_numpy()) // _SAMPLES_PER_SHARD
    return sample["id"].to_numpy()[np.diff(shard_ids, prepend=0) > 0].tolist()


def sort_into_shards(
    df: DataFrame, boundaries: Sequence[int], *tie_breakers: str | Column
) -> DataFrame:
    """Range-partition by ``id`` into one sorted partition per shard, with null ids first.

    Adds a ``shard`` column holding the number of boundaries less than or equal to the row's ``id``.
    """
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").try_cast(
        "array<bigint>"
    )
    steps = F.lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search_step(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, acc + step - 1) <= F.col("id"), acc + step
        ).otherwise(acc)

    sharded_df = df.withColumn(
        "shard", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    return sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("id", *tie_breakers)


def commit_files(
    spark: SparkSession, path: str, write_fn: Callable[[str, str], DataFrame]
) -> DataFrame:
    """Call ``write_fn(output_uri, staging_uri)`` and commit its result as the manifest.

    ``write_fn`` must return one row per file, with a ``file_name`` column. An interrupted job is safe to rerun.
    Raises ``FileExistsError`` if the directory is already committed.
    """
    output_dir = HadoopPath(spark, path)
    if (output_dir / _MANIFEST).exists():
        raise FileExistsError(f"{output_dir.uri} is committed already")
    with output_dir.temporary_folder() as staging_dir:
        write_fn(output_dir.uri, staging_dir.uri).write.parquet(
            (staging_dir / _MANIFEST).uri
        )
        (staging_dir / _MANIFEST).move_to(output_dir / _MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed file, including its ``file_path``.

    Raises ``FileNotFoundError`` if the directory has no manifest.
    """
    folder = HadoopPath(spark, path)
    if not (folder / _MANIFEST).exists():
        raise FileNotFoundError(f"{folder.uri} has no manifest")
    manifest_df = spark.read.parquet((folder / _MANIFEST).uri)
    return manifest_df.withColumn(
        "file_path", F.concat(F.lit(f"{folder.uri}/"), "file_name")
    )
