"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatstrata.sinks.folders import HadoopPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session, which has no other machine to share with, falls back on a temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatstrata-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory that is deleted on exit.

    Save or consume results inside the block. Like checkpoints, scratch data outside a scope is not cleaned up.
    """
    with HadoopPath(spark, get_scratch_root(spark)).temporary_folder() as folder:
        token = _scope_folder.set(folder.uri)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return (
        f"{_scope_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use for results that are reused or built iteratively.

    Unlike ``checkpoint()``, a Parquet table gives the planner accurate size statistics and allows column pruning.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, *partition_columns: str
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` (all by default) in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count_if(F.lit(True) if condition is None else condition).alias("rows"),
    )
    return materialize(observed_df, *partition_columns), observation.get["rows"]
