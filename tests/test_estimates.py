"""Tests that estimates and samples stay within their error bounds."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatstrata.operators.diagnostics import sample_unreadable_messages
from chatstrata.operators.estimates import find_overlapping_archives
from chatstrata.plans import diagnostics, estimates
from chatstrata.schemas import TABLES
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_addresses(spark, folder):
    exact = sorted(collect_tuples(run_sql(folder, "active_addresses")))

    assert sorted(collect_tuples(estimates.approx_monthly_contacts(spark, folder))) == [
        (period, paths, pytest.approx(addresses, rel=0.05, abs=2))
        for period, paths, addresses in exact
    ]


def test_receipt_delays(spark, folder):
    exact = {
        (service, receipt): delays
        for service, receipt, delays in collect_tuples(
            run_sql(folder, "receipt_delays")
        )
    }

    actual = collect_tuples(estimates.approx_receipt_delays(spark, folder))

    assert sorted(row[:2] for row in actual) == sorted(exact)
    for service, receipt, count, *quantiles, max_delay in actual:
        delays = exact[service, receipt]
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                delays[max(min_rank, 1) - 1]
                <= estimate
                <= delays[min(max_rank, count) - 1]
            )


def test_archive_overlap(spark, folder):
    exact = {
        (archive_a, archive_b): overlap
        for archive_a, archive_b, overlap in collect_tuples(
            run_sql(folder, "archive_overlap")
        )
    }

    actual = collect_tuples(estimates.approx_archive_overlap(spark, folder))

    similar_pairs = {pair for pair, overlap in exact.items() if overlap >= 0.7}
    assert similar_pairs and similar_pairs <= {
        (archive_a, archive_b) for archive_a, archive_b, _ in actual
    }
    for archive_a, archive_b, estimate in actual:
        assert exact[archive_a, archive_b] >= 0.4
        assert estimate == pytest.approx(exact[archive_a, archive_b], abs=0.1)


def test_overlap_detects_large_duplicates_and_ignores_single_shared_guid(spark):
    guid_ranges = {
        "x1": (0, 20_000),
        "x2": (0, 20_000),
        "x3": (0, 20_000),
        "grown": (0, 25_000),
        "apart": (16_000, 40_000),
    }
    messages_df = spark.createDataFrame(
        [(f"tiny-{i}", guid) for i in range(200) for guid in ("common", f"own-{i}")],
        ["archive_id", "guid"],
    )
    for name, bounds in guid_ranges.items():
        messages_df = messages_df.union(
            spark.range(*bounds).select(F.lit(name), F.col("id").cast("string"))
        )

    actual = {
        (archive_a, archive_b): estimate
        for archive_a, archive_b, estimate in collect_tuples(
            find_overlapping_archives(messages_df)
        )
    }

    duplicates = ["x1", "x2", "x3"]
    assert actual == {
        **dict.fromkeys(itertools.combinations(duplicates, 2), 1.0),
        **{("grown", name): pytest.approx(0.8, abs=0.05) for name in duplicates},
    }


def test_identical_archive_pairs_are_distributed_across_partitions(spark):
    messages_df = spark.range(6000).selectExpr(
        "string(id div 3) AS archive_id", "string(id % 3) AS guid"
    )

    pairs_df = find_overlapping_archives(messages_df).filter(
        "archive_a < archive_b AND overlap_estimate = 1"
    )

    partition_sizes = [
        count
        for _, count in collect_tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_sample_meets_stratum_quotas_and_is_deterministic(spark, scaled_out, folder):
    population = set(collect_tuples(run_sql(folder, "unreadable_messages")))

    sample = collect_tuples(diagnostics.unreadable_review_sample(spark, folder))

    assert len({row[:-1] for row in sample} & population) == len(sample)
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: min(row[4], 50) for row in population
    }
    assert sum(row[-1] for row in sample) == pytest.approx(len(population))
    assert_same_rows(diagnostics.unreadable_review_sample(scaled_out, folder), sample)


def test_sample_is_not_biased_by_archive_or_position(spark):
    archive_id = (
        F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("archive_id")
    )
    messages_df = (
        spark.range(40_000)
        .select(archive_id, F.col("id").alias("message_id"))
        .to(TABLES["messages"])
    )

    sample = sample_unreadable_messages(messages_df, per_stratum=1000).collect()

    assert sum(row["archive_id"] == "small" for row in sample) == pytest.approx(
        250, abs=45
    )
    assert sum(row["message_id"] < 20_000 for row in sample) == pytest.approx(
        500, abs=50
    )
