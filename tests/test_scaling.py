"""Skew-handling utilities match the baseline results and distribute the work for hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatstrata.scaling import ordering
from chatstrata.scaling.components import connected_components
from chatstrata.scaling.forests import find_roots
from chatstrata.scaling.joins import (
    find_hot_keys,
    apply_bloom_filter,
    salted_join,
    skew_join,
)
from chatstrata.scaling.ranking import MAX_PUSHDOWN_LIMIT, top_per_group
from chatstrata.scaling.substrings import join_on_substrings
from chatstrata.session import MIN_SPLIT_ROWS
from tests.brute_force import find_connected_components
from tests.support import assert_same_rows, collect_tuples

ORDER = ["time", "id"]


@pytest.fixture(params=["spark", "scaled_out"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(spark, time_expr):
    """Build a 6,000-row DataFrame in which half the rows share one key."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(6000).select(
        "id", key.alias("key"), F.expr(time_expr).cast("long").alias("time")
    )


def test_sliced_windows_match_native_windows(session):
    df = make_skewed_df(session, "nullif(hash(id) % 50, 0)")
    window = Window.partitionBy("key").orderBy(ORDER)
    is_multiple_of_three = F.col("id") % 3 == 0
    score = F.nullif(F.hash("id") % 1000, F.lit(0))

    sliced_df = ordering.with_window_columns(
        ordering.slice_large_groups(df, ["key"], ORDER),
        ["key"],
        ORDER,
        place=ordering.position(),
        size=ordering.group_size(),
        thirds=ordering.running_count(is_multiple_of_three),
        record=ordering.preceding_max(score),
        before=ordering.previous_row(*ORDER),
        after=ordering.next_row(*ORDER),
    )

    native_columns = {
        "place": F.row_number().over(window),
        "size": F.count("*").over(Window.partitionBy("key")),
        "thirds": F.count_if(is_multiple_of_three).over(window),
        "record": F.max(score).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "before": F.lag(F.struct(ORDER)).over(window),
        "after": F.lead(F.struct(ORDER)).over(window),
    }
    row_json = F.to_json(F.struct(*df.columns, *native_columns))
    assert_same_rows(
        sliced_df.select(row_json), df.withColumns(native_columns).select(row_json)
    )


@pytest.mark.parametrize(
    "time", ["id * id", "NULL", "7"], ids=["spread", "missing", "tied"]
)
def test_hot_group_is_split_into_small_slices(scaled_out, time):
    sliced_df = ordering.slice_large_groups(
        make_skewed_df(scaled_out, time), ["key"], ORDER
    )

    slice_sizes = collect_tuples(sliced_df.groupBy("key", ordering.SLICE).count())
    assert max(size for _, _, size in slice_sizes) < 700
    assert {key for key, slice_id, _ in slice_sizes if slice_id} == {0}


def test_row_numbers_are_correct_across_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS.name, "1")
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(200_000).select(
        "id", (F.col("id") % 2).alias("key"), F.lit(0).alias("time")
    )

    sliced_df = ordering.slice_large_groups(df, ["key"], ORDER)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    numbered_df = ordering.with_window_columns(
        sliced_df, ["key"], ORDER, place=ordering.position()
    )

    slice_count, mismatch_count = numbered_df.agg(
        F.count_distinct(ordering.SLICE), F.expr("count_if(place <> id div 2 + 1)")
    ).first()
    assert slice_count > 30_000 and mismatch_count == 0


def test_groups_below_threshold_are_not_sliced(spark):
    assert not ordering.has_slices(
        ordering.slice_large_groups(make_skewed_df(spark, "id"), ["key"], ORDER)
    )


def test_small_limits_are_pushed_down_before_shuffle(spark, capsys):
    df = make_skewed_df(spark, "id")

    top_per_group(df, ["key"], ORDER, MAX_PUSHDOWN_LIMIT).explain()

    assert "Partial" in capsys.readouterr().out


def test_limit_above_pushdown_threshold_matches_row_number(spark):
    df = make_skewed_df(spark, "id")
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(ORDER))
    )

    result_df = top_per_group(df, ["key"], ORDER, MAX_PUSHDOWN_LIMIT + 1)

    assert_same_rows(
        result_df, ranked_df.filter(F.col("rank") <= MAX_PUSHDOWN_LIMIT + 1)
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(400_000)

    filtered_df = apply_bloom_filter(df, df.filter("id % 4 = 0"), ["id"])

    assert (
        filtered_df.filter("id % 4 = 0").count()
        == 100_000
        > 0.999 * filtered_df.count()
    )


def test_hot_key_detection_accounts_for_join_fanout(spark):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS.name, "32")
    df = session.range(3000).select((F.col("id") % 300).alias("key"), "id")

    hot_keys_df = find_hot_keys(df, ["key"], partners=df.filter("key < 150"))

    assert_same_rows(hot_keys_df, [(key, 3) for key in range(150)])


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = make_skewed_df(session, "id")
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 6000
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(skew_join(df, counts_df, ["key"]))
    assert not uses_skew_join(df.join(counts_df, "key"))


def test_salted_join_matches_plain_join_and_salts_only_hot_key(spark):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS.name, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = make_skewed_df(session, "id")
    right_df = session.range(900).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("partner")
    )

    joined_df = salted_join(
        left_df, right_df, find_hot_keys(left_df, ["key"]), salt="id"
    )

    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert [
        (key, count > 4)
        for key, count in collect_tuples(partition_counts_df.filter("count > 1"))
    ] == [(0, True)]


@pytest.mark.parametrize("scope", [[], ["scope"]], ids=["global", "scoped"])
def test_substring_join_matches_brute_force(session, scope):
    rng = random.Random(1)

    def make_random_text(max_length):
        return "".join(rng.choices("ab🎉\n", k=rng.randint(1, max_length)))

    texts = [(i % 2, i, make_random_text(60)) for i in range(80)] + [
        (0, 80, ""),
        (1, 81, "a" * 9),
    ]
    substring_lists = [
        [make_random_text(9) for _ in range(i % 3)] for i in range(40)
    ] + [["a" * 9], ["b"]]
    needles = [
        (int(i >= 40), i, substrings) for i, substrings in enumerate(substring_lists)
    ]

    joined_df = join_on_substrings(
        session.createDataFrame(texts, "scope int, text_id int, haystack string"),
        session.createDataFrame(
            needles, "scope int, needle_id int, pieces array<string>"
        ).select(*scope, "needle_id", "pieces"),
        ["scope", "text_id"],
        scope,
    )

    assert_same_rows(
        joined_df.select("text_id", "needle_id"),
        [
            (text_id, needle_id)
            for text_scope, text_id, text in texts
            for needle_scope, needle_id, substrings in needles
            if (not scope or text_scope == needle_scope)
            and all(substring in text for substring in substrings)
        ],
    )


def test_connected_components_handles_chains_stars_and_random_edges(session):
    rng = random.Random(2)
    chain = [f"chain-{rng.random()}" for _ in range(400)]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [("hub", f"leaf-{i}") for i in range(300)] + [("alone", "alone")]
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(150)]

    result_df = connected_components(session.createDataFrame(edges, ["a", "b"]))

    components = result_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_find_roots_handles_deep_chains_stars_and_cycles(session):
    chain = random.Random(3).sample(range(1500), 1500)
    edges = [
        ("chain", node, parent) for parent, node in zip(chain, chain[1:], strict=False)
    ]
    edges += [("star", node, 2**40) for node in range(100)]
    edges += [("ring", node, (node + 1) % 90) for node in range(120)] + [
        ("self", 1, 1),
        ("self", 2, 1),
    ]

    assert_same_rows(
        find_roots(
            session.createDataFrame(edges, "scope string, node long, parent long")
        ),
        [("chain", node, chain[0], depth) for depth, node in enumerate(chain) if depth]
        + [("star", node, 2**40, 1) for node in range(100)]
        + [
            (scope, node, None, None)
            for scope, node, _ in edges
            if scope in ("ring", "self")
        ],
    )
