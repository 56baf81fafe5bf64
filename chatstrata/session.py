"""SparkSession setup and job configuration."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Id tables are about 30x larger in memory than on disk, so choose broadcast and hash joins
    # mainly from runtime statistics rather than file sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single job compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """A size threshold at which the library switches execution strategy. It never affects results."""

    name: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum rows per split of a skewed group.
MIN_SPLIT_ROWS = Setting("spark.chatstrata.minSplitRows", 50_000)

# Maximum number of search terms to match directly against each text. Above this, an n-gram index selects candidates.
MAX_DIRECT_NEEDLES = Setting("spark.chatstrata.maxDirectNeedles", 256)

# Maximum row count for broadcasting a narrow table (a few id or numeric columns). Larger tables are shuffled.
MAX_BROADCAST_ROWS = Setting("spark.chatstrata.maxBroadcastRows", 500_000)

# Maximum number of edges or parent links that a graph algorithm holds in a task's memory at once.
GRAPH_CHUNK_ROWS = Setting("spark.chatstrata.graphChunkRows", 1_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("chatstrata").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to keep the cluster busy."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use the task slots a large one leaves idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
