"""Approximate cross-archive statistics using mergeable sketches, which keep shuffles small at any input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import dates
from chatstrata.functions.addresses import address
from chatstrata.functions.content import service_name
from chatstrata.operators import links
from chatstrata.scaling.joins import skew_join, with_group_size
from chatstrata.schemas import CHAT_KEY, MESSAGE_KEY
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize

# Sketch sizes. They give standard errors of 0.8% on distinct counts, under 0.1% on ranks and 0.02 on overlaps.
_HLL_LOG_SIZE = 14
_KLL_SIZE = 4096
_THETA_LOG_SIZE = 10

# Quantile sketches are merged in two stages: a partial merge across this many tasks, then a final merge in one.
_MERGE_TASKS = 256

# With 24 bands of 3 MinHashes, a pair with Jaccard similarity 0.7 shares a band with probability 0.99996.
_BANDS, _BAND_SIZE = 24, 3

# Target block size for comparing archives in the same LSH bucket.
_BLOCK_SIZE = 512

# Target block size for pairing archives within a family (archives with identical guid sets).
_FAMILY_BLOCK_SIZE = 128


def active_addresses(archives: Archives) -> DataFrame:
    """Return the exact join path count and approximate distinct address count per month, year and ``all``."""
    message_months = archives.messages.filter(dates.has_valid_date()).select(
        *MESSAGE_KEY, F.trunc(dates.utc_day(), "month").alias("month")
    )
    chat_counts = (
        links.join_placements(archives, message_months)
        .groupBy(*CHAT_KEY, "month")
        .count()
    )
    members = links.get_valid_memberships(archives, "contact_identifier").withColumn(
        "address", address("contact_identifier")
    )
    monthly = (
        skew_join(members.dropna(subset="address"), chat_counts, CHAT_KEY)
        .groupBy("month")
        .agg(
            F.sum("count").alias("paths"),
            F.hll_sketch_agg("address", _HLL_LOG_SIZE).alias("addresses"),
        )
    )
    periods = F.array(
        dates.month_label("month"), F.year("month").cast("string"), F.lit("all")
    )
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("paths").alias("path_count"),
            F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias(
                "address_estimate"
            ),
        )
    )


def receipt_delays(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the ``delivered`` and ``read`` receipt delays per service."""
    receipts = [
        F.struct(
            F.lit(receipt).alias("receipt"), F.col(f"date_{receipt}").alias("received")
        )
        for receipt in ("delivered", "read")
    ]
    delay = F.col("received") - F.col("date")
    partial_sketches = (
        messages.filter(dates.has_valid_date())
        .select(service_name().alias("service"), "date", F.inline(F.array(receipts)))
        .filter(F.col("received") >= F.col("date"))
        .withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("service", "receipt", "merger")
        .agg(
            F.count("*").alias("delays"),
            F.kll_sketch_agg_bigint(delay, _KLL_SIZE).alias("sketch"),
            F.max(delay).alias("longest"),
        )
    )
    merged_sketches = partial_sketches.groupBy("service", "receipt").agg(
        F.sum("delays").alias("delay_count"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        F.max("longest").alias("max_ns"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_ns"
        )
        for percentile in (50, 90, 99)
    ]
    return merged_sketches.select(
        "service", "receipt", "delay_count", *quantiles, "max_ns"
    )


def find_overlapping_archives(
    messages: DataFrame, min_overlap: float = 0.55
) -> DataFrame:
    """Find pairs of archives that share most of their message guids, with their estimated Jaccard similarity.

    Archives with identical guid sets are deduplicated into one family before comparison. MinHash LSH then
    generates candidate family pairs, which are scored with theta sketches (exact for small archives).
    """
    hashes = messages.filter(F.col("guid").isNotNull()).select(
        "archive_id", F.xxhash64("guid").alias("hash")
    )
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "hash")) for seed in range(_BANDS * _BAND_SIZE)
    ]
    bands = [
        F.xxhash64(*minhashes[start : start + _BAND_SIZE])
        for start in range(0, len(minhashes), _BAND_SIZE)
    ]
    signatures = hashes.groupBy("archive_id").agg(F.array(bands).alias("bands"))
    sketches = hashes.groupBy("archive_id").agg(
        F.theta_sketch_agg("hash", _THETA_LOG_SIZE).alias("sketch")
    )
    family_id = F.xxhash64(
        "bands",
        F.theta_sketch_estimate(F.theta_union("sketch", "sketch", _THETA_LOG_SIZE)),
    )
    summaries = materialize(
        signatures.join(sketches, "archive_id").withColumn("kin", family_id)
    )
    families = materialize(summaries.drop("archive_id").dropDuplicates(["kin"]))

    def alias_sketches(suffix: str) -> DataFrame:
        return families.select("kin", "sketch").toDF(
            f"kin_{suffix}", f"sketch_{suffix}"
        )

    candidates = skew_join(
        skew_join(_find_lsh_candidate_pairs(families), alias_sketches("a"), ["kin_a"]),
        alias_sketches("b"),
        ["kin_b"],
    )
    overlaps = candidates.select(
        "kin_a",
        "kin_b",
        _estimate_jaccard("sketch_a", "sketch_b").alias("overlap_estimate"),
    )
    family_pairs = overlaps.union(families.select("kin", "kin", F.lit(1.0))).filter(
        F.col("overlap_estimate") >= min_overlap
    )
    return _expand_to_archive_pairs(family_pairs, summaries.select("kin", "archive_id"))


def _expand_to_archive_pairs(family_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand family pairs into archive pairs. Members are split into blocks so block pairs can run in parallel."""
    block = F.pmod(
        F.xxhash64("archive_id"), F.ceil(F.col("family_size") / _FAMILY_BLOCK_SIZE)
    )
    members_with_size = with_group_size(members, ["kin"], "family_size")
    blocks = members_with_size.groupBy("kin", block.alias("block")).agg(
        F.collect_list("archive_id")
    )
    for suffix in "ab":
        family_pairs = skew_join(
            family_pairs,
            blocks.toDF(f"kin_{suffix}", f"block_{suffix}", f"ids_{suffix}"),
            [f"kin_{suffix}"],
        )
    return (
        family_pairs.repartition(
            parallelism(members.sparkSession), "kin_a", "kin_b", "block_a", "block_b"
        )
        .withColumn("a", F.explode("ids_a"))
        .withColumn("b", F.explode("ids_b"))
        .filter((F.col("kin_a") != F.col("kin_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("archive_a"),
            F.greatest("a", "b").alias("archive_b"),
            "overlap_estimate",
        )
    )


def _find_lsh_candidate_pairs(families: DataFrame) -> DataFrame:
    """Find pairs of distinct families that share an LSH band. Large buckets are split into blocks to limit skew."""
    banded = with_group_size(
        families.select("kin", F.explode("bands").alias("band")), ["band"], "crowd"
    )
    banded = banded.filter(F.col("crowd") > 1).withColumn(
        "blocks", F.ceil(F.col("crowd") / _BLOCK_SIZE)
    )
    salted = banded.select(
        "band", F.col("kin").alias("kin_a"), F.pmod("kin", "blocks").alias("block")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = banded.select(
        "band", F.col("kin").alias("kin_b"), block_ids.alias("block")
    )
    pairs = salted.join(replicated, ["band", "block"]).filter(
        F.col("kin_a") < F.col("kin_b")
    )
    return pairs.select("kin_a", "kin_b").distinct()


def _estimate_jaccard(sketch_a: str, sketch_b: str) -> Column:
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(sketch_a, sketch_b)
    )
    return F.least(
        intersection_size
        / F.theta_sketch_estimate(
            F.theta_union(sketch_a, sketch_b, _THETA_LOG_SIZE + 2)
        ),
        F.lit(1.0),
    )
