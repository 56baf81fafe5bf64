"""Distributed earliest-deadline-first scheduling of the blocks in a source mix.

Source ``n`` has ``quotas[n]`` blocks in a period of ``sum(quotas)`` slots. The slots are partitioned into intervals.
At an interval boundary, a source has either received its share rounded down or is one block *ahead*. Given that
state, a task can schedule its interval independently. A first pass therefore finds the slots left free by each
interval's own blocks. Blocks that cross a boundary, at most one per source and boundary, are then assigned to those
slots, which determines the sources that are ahead.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from chatstrata.schemas import INTEGER, schema_of
from chatstrata.sinks.task_files import Row, to_record_batches, iter_rows

STRETCH_SLOTS = 250_000
# Intervals are lengthened if sources times boundaries would exceed this. It also bounds the number of free slots.
_MAX_CROSSINGS = 1_000_000

_INTERVALS_SCHEMA = schema_of(start=INTEGER, end=INTEGER, ahead=ArrayType(INTEGER))
_SCHEDULE_SCHEMA = schema_of(
    number=INTEGER, turn=INTEGER, release=INTEGER, deadline=INTEGER, slot=INTEGER
)


def build_schedule(
    spark: SparkSession, quotas: Sequence[int], length: int
) -> DataFrame:
    """Return one row for each of the first ``length`` slots of a period. The result is independent of partitioning.

    ``number`` is the index of the source assigned to the ``slot``, and ``turn`` is the index of its block, which has
    a ``release`` and a ``deadline``.
    """
    step = max(STRETCH_SLOTS, math.ceil(length * len(quotas) / _MAX_CROSSINGS))
    starts = range(0, length, step)
    intervals = [{"start": start, "end": min(start + step, length)} for start in starts]

    def iter_free_slots(interval: Row) -> Iterator[Row]:
        return (
            {"slot": slot}
            for slot in find_free_slots(quotas, interval["start"], interval["end"])
        )

    def schedule_interval(interval: Row) -> Iterator[Row]:
        assignments = earliest_deadline_first(
            quotas, interval["start"], set(interval["ahead"])
        )
        period = sum(quotas)
        for slot, (source_index, block) in zip(
            range(interval["start"], interval["end"]), assignments, strict=False
        ):
            release, deadline = _get_release_and_deadline(
                block, quotas[source_index], period
            )
            yield {
                "number": source_index,
                "turn": block,
                "release": release,
                "deadline": deadline,
                "slot": slot,
            }

    free_slots = []
    if len(intervals) > 1:
        free_slots = (
            _map_intervals(
                spark, intervals[:-1], iter_free_slots, schema_of(slot=INTEGER)
            )
            .toArrow()["slot"]
            .to_pylist()
        )
    for interval, ahead in zip(
        intervals, find_sources_ahead(quotas, starts, free_slots), strict=True
    ):
        interval["ahead"] = ahead
    return _map_intervals(spark, intervals, schedule_interval, _SCHEDULE_SCHEMA)


def earliest_deadline_first(
    quotas: Sequence[int], start: int = 0, ahead: Container[int] = ()
) -> Iterator[tuple[int, int] | None]:
    """Yield the source index and block assigned to each slot from ``start`` to the end of the period.

    Deadline ties go to the lower source index. Yields None for a slot only if more sources are ``ahead`` than is
    feasible.
    """
    period = sum(quotas)

    def make_heap_entry(source_index: int, block: int) -> tuple[int, int, int, int]:
        return (
            *_get_release_and_deadline(block, quotas[source_index], period),
            source_index,
            block,
        )

    pending = sorted(
        make_heap_entry(source_index, quota * start // period + (source_index in ahead))
        for source_index, quota in enumerate(quotas)
    )
    released: list[tuple[int, int, int]] = []
    for slot in range(start, period):
        while pending and pending[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(pending)[1:])
        if released:
            _, source_index, block = heapq.heappop(released)
            heapq.heappush(pending, make_heap_entry(source_index, block + 1))
            yield source_index, block
        else:
            yield None


def find_free_slots(quotas: Sequence[int], start: int, end: int) -> Iterator[int]:
    """Yield the slots of an interval that are not used by blocks both released and due within it."""
    period = sum(quotas)
    assignments = earliest_deadline_first(
        quotas,
        start,
        {source_index for _, _, source_index in _find_crossing_blocks(quotas, start)},
    )
    for slot, assignment in enumerate(islice(assignments, end - start), start):
        if (
            assignment is None
            or _get_release_and_deadline(assignment[1], quotas[assignment[0]], period)[
                1
            ]
            > end
        ):
            yield slot


def find_sources_ahead(
    quotas: Sequence[int], starts: Sequence[int], free_slots: Iterable[int]
) -> list[list[int]]:
    """Return the sources that are ahead at each interval start, given the free slots of all but the last interval."""
    pending = sorted(
        {block for start in starts for block in _find_crossing_blocks(quotas, start)},
        reverse=True,
    )
    released: list[tuple[int, int]] = []
    ahead: list[list[int]] = [[] for _ in starts]
    for slot in sorted(free_slots):
        while pending and pending[-1][0] <= slot:
            heapq.heappush(released, pending.pop()[1:])
        deadline, source_index = heapq.heappop(released)
        for sources in ahead[
            bisect_right(starts, slot) : bisect_left(starts, deadline)
        ]:
            sources.append(source_index)
    return ahead


def _get_release_and_deadline(block: int, quota: int, period: int) -> tuple[int, int]:
    """Return a block's release slot and its exclusive deadline."""
    return block * period // quota, -(-(block + 1) * period // quota)


def _find_crossing_blocks(
    quotas: Sequence[int], cut: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the release, deadline and source index of each block schedulable on either side of the boundary ``cut``."""
    period = sum(quotas)
    for source_index, quota in enumerate(quotas):
        release, deadline = _get_release_and_deadline(
            quota * cut // period, quota, period
        )
        if release < cut:
            yield release, deadline, source_index


def _map_intervals(
    spark: SparkSession,
    stretches: list[Row],
    step: Callable[[Row], Iterator[Row]],
    schema: StructType,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (row for interval in iter_rows(batches) for row in step(interval)), schema
        )

    intervals_df = spark.createDataFrame(
        pa.Table.from_pylist(stretches, to_arrow_schema(_INTERVALS_SCHEMA))
    )
    return intervals_df.repartition(max(len(stretches), 1), "start").mapInArrow(
        process_partition, schema
    )
