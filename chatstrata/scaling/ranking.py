"""Top-N rows per group.

Spark applies a small rank limit both before and after the shuffle, so a task receives at most ``limit``
rows per group from each input partition, regardless of group size. For larger limits, a first pass over
hash buckets of each group has the same effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName
from chatstrata.scaling.joins import KEY_HASH, with_key_hash
from chatstrata.session import parallelism

# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold: larger limits are not pushed down.
MAX_PUSHDOWN_LIMIT = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``rank_col``."""
    if limit > MAX_PUSHDOWN_LIMIT:
        salted_df = df.withColumn(
            "_part",
            F.pmod(F.xxhash64(*df.columns), F.lit(parallelism(df.sparkSession))),
        )
        df = _rank_and_limit(
            salted_df, [*keys, "_part"], order_by, limit, rank_col
        ).drop("_part", rank_col)
    return _rank_and_limit(df, keys, order_by, limit, rank_col)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by)
    )
    return (
        with_key_hash(df, keys)
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= limit)
        .drop(KEY_HASH)
    )
