"""Joins on potentially skewed keys, such as an archive, a chat or a popular address."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.session import MAX_BROADCAST_ROWS, MIN_SPLIT_ROWS, parallelism

KEY_HASH = "_route"
SALT = "_salt"

# Salt only this many of the hottest keys, to bound the broadcast size. Adaptive query execution splits the rest.
_MAX_SALTED_KEYS = 20_000
_SAMPLES_PER_SPLIT = 32

# Maximum Bloom filter size in 64-bit words. The filter stays selective up to roughly ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Otherwise joins shuffle as usual."""
    return (
        F.broadcast(narrow_df)
        if row_count <= MAX_BROADCAST_ROWS.read(narrow_df.sparkSession)
        else narrow_df
    )


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH``, a hash of ``keys`` to use as the leading join or window partition key.

    Spark sorts fast only when the prefix of the first key distinguishes most rows, which an archive id does not.
    """
    return df.withColumn(KEY_HASH, F.hash(*keys))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of ``left`` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. An aggregation on the same keys before or after the join silently disables this.
    Adding a hash of the keys as a join key gives the join its own partitioning, so both conditions hold.
    Spark still broadcasts a side that is small enough.
    """
    return (
        with_key_hash(left, keys)
        .join(with_key_hash(right, keys), [KEY_HASH, *keys], how)
        .drop(KEY_HASH)
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to rows whose key is in ``lookup_df``, plus a few false positives, without shuffling ``df``.

    The lookup keys are broadcast as a Bloom filter of bounded size, in which each key sets three bits of one word.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_idx = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], partners: DataFrame | None = None
) -> DataFrame:
    """Estimate the hottest keys from a sample and return each with its salt bucket count in ``ways``.

    If ``partners``, the other side of a join, is given, each key's row count is multiplied by its join fan-out.
    """
    spark = df.sparkSession
    split_rows = MIN_SPLIT_ROWS.read(spark)
    stride = math.ceil(split_rows / _SAMPLES_PER_SPLIT)
    sample_df = df.filter(F.xxhash64(*df.columns) % stride == 0).select(
        *keys, F.lit(True).alias("is_row")
    )
    if partners is not None:
        sample_df = sample_df.union(partners.select(*keys, F.lit(False)))
    estimated_rows = (
        F.count_if("is_row")
        * stride
        * F.greatest(F.count_if(~F.col("is_row")), F.lit(1))
    )
    key_sizes_df = sample_df.groupBy(*keys).agg(estimated_rows.alias("made"))
    bucket_count = F.least(
        F.floor(F.col("made") / split_rows), F.lit(2 * parallelism(spark))
    )
    hot_keys_df = (
        key_sizes_df.filter(bucket_count > 1)
        .orderBy(F.desc("made"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    return hot_keys_df.select(*keys, bucket_count.alias("ways"))


def with_salt(df: DataFrame, hot_keys_df: DataFrame, salt: str) -> DataFrame:
    """Add ``SALT`` by hashing the ``salt`` column into ``ways`` buckets for each hot key. Other keys get 0."""
    return (
        _with_salt_bucket_count(df, hot_keys_df)
        .withColumn(SALT, F.pmod(F.xxhash64(salt), "ways"))
        .drop("ways")
    )


def replicate_for_salts(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Replicate each row once per ``SALT`` value that ``with_salt`` can assign to its key."""
    return (
        _with_salt_bucket_count(df, hot_keys_df)
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.col("ways") - 1)))
        .drop("ways")
    )


def _with_salt_bucket_count(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    keys = hot_keys_df.drop("ways").columns
    return df.join(F.broadcast(hot_keys_df), keys, "left").withColumn(
        "ways", F.coalesce("ways", F.lit(1))
    )


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys_df: DataFrame, salt: str
) -> DataFrame:
    """Inner join on the key columns of ``hot_keys_df``, salting hot keys in ``left`` by the ``salt`` column.

    Use this for joins with high fan-out. AQE measures skew only by a join's input size, so it would
    leave a moderately sized key in one task regardless of how much output it produces.
    """
    keys = [*hot_keys_df.drop("ways").columns, SALT]
    # Force a sort-merge join: Spark would broadcast the skewed side if its files are small, defeating the salting.
    return skew_join(
        with_salt(left, hot_keys_df, salt).hint("merge"),
        replicate_for_salts(right, hot_keys_df),
        keys,
    ).drop(SALT)


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each group's row count using a join, since a window would move the whole group into one task."""
    return skew_join(df, df.groupBy(*keys).agg(F.count("*").alias(output_col)), keys)
