"""Tests that Pfair mixing keeps every source within one block of its target share."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatstrata.llm import pfair, queries
from chatstrata.llm.mixing import allocate_unimax_quotas, mix_sources
from chatstrata.llm.pfair import (
    earliest_deadline_first,
    find_free_slots,
    find_sources_ahead,
)
from tests.llm.support import EDGE_CASE_TEXTS, frame, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def reference_schedule(weights, block_counts):
    """Assign each slot to the released block with the earliest deadline, until any source is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in sorted(weights.items())
    }
    scheduled, slots = Counter(), {}
    for slot in range(
        math.floor(
            min(block_counts[source] / share for source, share in shares.items())
        )
    ):
        released = [
            source
            for source, share in shares.items()
            if math.floor(scheduled[source] / share) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / shares[source]),
        )
        slots[source, scheduled[source]] = slot
        scheduled[source] += 1
    return slots


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(quotas):
    scheduled = Counter()
    for elapsed, (source_index, block) in enumerate(earliest_deadline_first(quotas), 1):
        assert block == scheduled[source_index]
        scheduled[source_index] += 1
        assert all(
            abs(scheduled[i] - Fraction(quota * elapsed, sum(quotas))) < 1
            for i, quota in enumerate(quotas)
        )
    assert [scheduled[source_index] for source_index in range(len(quotas))] == quotas


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 60),
)
def test_independently_scheduled_segments_match_single_pass(quotas, segment_size):
    starts = range(0, sum(quotas), segment_size)
    free_slots = [
        slot
        for start, end in itertools.pairwise(starts)
        for slot in find_free_slots(quotas, start, end)
    ]

    segments = [
        itertools.islice(
            earliest_deadline_first(quotas, start, sources_ahead), segment_size
        )
        for start, sources_ahead in zip(
            starts, find_sources_ahead(quotas, starts, free_slots), strict=True
        )
    ]

    assert list(itertools.chain(*segments)) == list(earliest_deadline_first(quotas))


def test_slots_match_reference_schedule(spark, scaled_out):
    rng = random.Random(1)
    rows = [
        (doc_id, "x" * rng.choice([0, 9, 30, 80, 700]), None, rng.choice("aaabbcd"))
        for doc_id in range(900)
    ]
    weights = {"a": 5, "b": 4, "c": 2}

    mixed_df = mix_sources(frame(spark, rows), weights | {"absent": 9}, block_bytes=200)

    actual = mixed_df.orderBy("source", "position").collect()
    block_counts = {}
    for source, source_rows in itertools.groupby(actual, key=lambda row: row.source):
        positions, sizes = zip(
            *((row.position, len(row.text) + 1) for row in source_rows), strict=True
        )
        assert positions == (0, *itertools.accumulate(sizes[:-1]))
        block_counts[source] = math.ceil(sum(sizes) / 200)
    slots = reference_schedule(weights, block_counts)
    assert [row.slot for row in actual] == [
        slots.get((row.source, row.position // 200)) for row in actual
    ]
    assert all(
        row.release <= row.slot < row.deadline if row.selected else row.slot is None
        for row in actual
    )
    assert len(actual) == len(rows) and len(slots) > 100
    assert_same_rows(
        mix_sources(
            frame(scaled_out, rows[::-1]).repartition(3), weights, block_bytes=200
        ),
        mixed_df,
    )


def test_unimax_quotas_are_uniform_and_capped_by_source_size():
    assert allocate_unimax_quotas({"a": 900, "b": 60, "c": 40}, 0.5) == {
        "a": 400,
        "b": 60,
        "c": 40,
    }
    assert allocate_unimax_quotas({"a": 900, "b": 60, "c": 40}, 0.14) == {
        "a": 50,
        "b": 50,
        "c": 40,
    }
    assert allocate_unimax_quotas({"a": 9, "b": 1}, 1) == {"a": 9, "b": 1}


@pytest.mark.parametrize(
    "weights",
    [None, {"rare": 1, "common": 999}, {"some": 10**21 + 1, "common": 3 * 10**21}],
    ids=["everything", "fine", "period beyond 64 bits"],
)
def test_multi_segment_schedule_is_complete_and_matches_reference(
    scaled_out, monkeypatch, weights
):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 50)
    block_counts = {"rare": 1, "some": 331, "common": 999}
    rows = [
        (doc_id, "x" * 9, None, source)
        for doc_id, source in enumerate(Counter(block_counts).elements())
    ]

    mixed_df = mix_sources(
        frame(scaled_out, rows), weights, budget=1, block_bytes=10
    ).where("selected")

    slots = reference_schedule(weights or block_counts, block_counts)
    assert_same_rows(
        mixed_df.select("source", "block", "slot"),
        [(*block, slot) for block, slot in slots.items()],
    )
    assert len(slots) >= (1000 if weights else len(rows))


def test_sample_corpus_mix_matches_source_weights(spark, data_dir, sample_documents):
    mixed_pdf = queries.source_mix(spark, data_dir).toPandas()

    selected = (
        mixed_pdf[mixed_pdf["selected"]]
        .groupby(["source", "weight"])["size"]
        .sum()
        .reset_index()
    )
    assert sorted(mixed_pdf["doc_id"]) == sorted(sample_documents)
    assert 0.75 <= selected["size"].sum() / mixed_pdf["size"].sum() < 1
    assert (selected["size"] / selected["size"].sum()).tolist() == pytest.approx(
        selected["weight"].tolist(), abs=0.012
    )


def test_schedules_all_edge_case_rows(spark):
    rows = [
        (i % 3 or None, text, None, [None, "", "a"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2

    mixed_df = mix_sources(with_clashing_columns(frame(spark, rows)), budget=1)

    assert_same_rows(
        mixed_df.where("selected").select("doc_id", "text", "lang", "source"), rows
    )
    assert mixed_df.select("source", "position").distinct().count() == len(rows)
    assert mixed_df.first()["range"] == {"mine": "range"}
    assert not any(
        selected
        for (selected,) in collect_tuples(
            mix_sources(frame(spark, rows), {}).select("selected")
        )
    )
    assert mix_sources(frame(spark, [])).count() == 0
