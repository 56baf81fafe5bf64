"""Ordered window functions over groups of any size.

A standard window sorts each group in one task, which fails when one contact has a third of all messages.
``slice_large_groups`` splits such groups into consecutive slices of roughly equal size. ``with_window_columns``
then evaluates the window within each slice and adjusts it using a one-row summary of every other slice. The
result matches the standard window exactly; only the slice boundaries are estimated. Normal-sized groups
are not sliced and are read only once.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chatstrata.functions.basics import ColumnOrName
from chatstrata.scaling.joins import KEY_HASH, with_key_hash
from chatstrata.scaling.ranking import MAX_PUSHDOWN_LIMIT, top_per_group
from chatstrata.session import MIN_SPLIT_ROWS, parallelism
from chatstrata.sinks.scratch import materialize

# Slice index column: 0 for unsliced groups, otherwise positive and increasing in sort order.
SLICE = "_slice"

# Approximate upper bound on slice boundaries across all groups, regardless of input size.
MAX_SLICES = 32_768

# A slice holds half the average rows per task, and a group is split if it exceeds three slices.
_SLICES_PER_TASK = 2
_MIN_BOUNDARIES = 3
_SAMPLES_PER_SLICE = 32
_UNSLICED_METADATA = {"whole": True}


def slice_large_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``SLICE`` column. ``order_by`` is ascending, nulls first, and must end in an id unique within a group.

    Boundaries are sampled from the data, so bursts, ties and null dates need no special handling. Slices stay
    valid for any finer grouping in the same order: slicing messages by archive also slices every contact and
    chat. Re-slicing by finer keys samples only the groups that were already sliced.
    """
    if SLICE not in rows.columns:
        candidates_df, total_rows = rows, rows.count()
    elif metadata := _get_slice_metadata(rows):
        candidates_df = metadata.sliced_part(rows)
        total_rows = (
            metadata.stride
            * _sample_by_hash(candidates_df, keys, order_by, metadata.stride).count()
        )
    else:
        return rows

    spark = rows.sparkSession
    target_slice_rows = total_rows // min(
        MAX_SLICES, _SLICES_PER_TASK * parallelism(spark)
    )
    slice_rows = max(target_slice_rows, MIN_SPLIT_ROWS.read(spark))
    if total_rows <= _MIN_BOUNDARIES * slice_rows:
        return _mark_unsliced(rows)

    # The stride grows with the input, which bounds the sample size and the number of boundaries.
    stride = math.ceil(slice_rows / _SAMPLES_PER_SLICE)
    boundaries_df = _compute_slice_boundaries(
        _sample_by_hash(candidates_df, keys, order_by, stride),
        keys,
        order_by,
        math.ceil(slice_rows / stride),
    )
    summary_df = boundaries_df.agg(
        F.count("*"), F.to_json(F.collect_list(F.struct("*"))), F.collect_set(keys[0])
    )
    boundary_count, boundaries_json, leading_values = summary_df.first()
    if not boundary_count:
        return _mark_unsliced(rows)

    # Embed the boundaries as a literal shared by all rows of a task. A join would copy them into every row.
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(boundaries_df.schema))
    )
    slice_index = F.when(
        F.col(keys[0]).isin(leading_values),
        _find_slice_index(boundaries, boundary_count, keys, order_by),
    ).otherwise(0)
    return rows.withColumn(SLICE, slice_index).withMetadata(
        SLICE, asdict(_SliceMetadata(stride, keys[0], leading_values))
    )


def has_slices(rows: DataFrame) -> bool:
    """Return whether ``slice_large_groups`` split any group."""
    return _get_slice_metadata(rows) is not None


def materialize_if_sliced(rows: DataFrame) -> DataFrame:
    """Materialize sliced rows, which are read more than once, to avoid recomputation. Unsliced input stays lazy."""
    return materialize(rows) if has_slices(rows) else rows


@dataclass(frozen=True)
class _SliceMetadata:
    """Metadata of the ``SLICE`` column: the sampling stride and the leading key values of the sliced groups."""

    stride: int
    leading_key: str
    leading_values: list

    def sliced_part(self, rows: DataFrame) -> DataFrame:
        """Return the rows of sliced groups. The leading key filter lets scans skip all other archives."""
        return rows.filter(
            F.col(self.leading_key).isin(self.leading_values) & (F.col(SLICE) > 0)
        )


def _get_slice_metadata(rows: DataFrame) -> _SliceMetadata | None:
    metadata = rows.schema[SLICE].metadata
    return None if metadata == _UNSLICED_METADATA else _SliceMetadata(**metadata)


def _mark_unsliced(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SLICE, F.lit(0)).withMetadata(SLICE, _UNSLICED_METADATA)


def _sample_by_hash(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], stride: int
) -> DataFrame:
    """Sample about one in ``stride`` rows. Hashing the ids is deterministic, and Spark can push it below joins."""
    return rows.filter(F.xxhash64(keys[0], order_by[-1]) % stride == 0)


def _compute_slice_boundaries(
    sample_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    samples_per_slice: int,
) -> DataFrame:
    """Return the group keys and sort values at which to split the large groups."""
    sorted_samples = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index > 0) & (index % samples_per_slice == 0)
    )
    large_groups_df = (
        sample_df.groupBy(*keys)
        .agg(boundaries.alias("cuts"))
        .filter(F.size("cuts") >= _MIN_BOUNDARIES)
    )
    return large_groups_df.select(*keys, F.inline("cuts"))


def _find_slice_index(
    boundaries: Column,
    boundary_count: int,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    """Return 1 plus the number of boundaries at or before the row, by binary search; 0 if its group has none."""

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + step - 1) <= F.struct(*keys, *order_by),
            offset + step,
        ).otherwise(offset)

    def is_same_group(index: Column) -> Column:
        return F.struct(*(F.get(boundaries, index)[key] for key in keys)) == F.struct(
            *keys
        )

    def to_slice_index(offset: Column) -> Column:
        return F.when(
            is_same_group(offset - 1) | is_same_group(offset), offset + 1
        ).otherwise(0)

    steps = [1 << power for power in reversed(range(boundary_count.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance, to_slice_index)


def _preceding_slices_window(group: WindowSpec) -> WindowSpec:
    return group.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)


def _following_slices_window(group: WindowSpec) -> WindowSpec:
    return group.orderBy(F.desc(SLICE)).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for evaluation across slice boundaries.

    ``within`` computes its value within one slice. ``summarize`` reduces a slice to one value, ``accumulate``
    aggregates those values over the slices that ``reach`` selects, and ``combine`` merges the two results.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Column
    accumulate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    reach: Callable[[WindowSpec], WindowSpec] = _preceding_slices_window


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        F.count("*"),
        F.sum,
        _add_offset,
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the current row's group."""
    count = F.count("*")
    return SlicedWindowFunction(
        lambda window: count.over(_unbounded_window(window)),
        count,
        F.sum,
        F.greatest,
        _unbounded_window,
    )


def running_count(condition: Column) -> SlicedWindowFunction:
    """Count the rows matching ``condition``, up to and including the current row."""
    count = F.count_if(condition)
    return SlicedWindowFunction(
        lambda window: count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        count,
        F.sum,
        _add_offset,
    )


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum of ``value`` over the rows before the current row."""
    max_value = F.max(value)
    return SlicedWindowFunction(
        lambda window: max_value.over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        max_value,
        F.max,
        F.greatest,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row (lag) as a struct, or null. ``columns`` must start with the window's sort columns."""
    row = F.struct(*columns)
    return SlicedWindowFunction(F.lag(row).over, F.max(row), F.max, F.coalesce)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row (lead) as a struct, or null. ``columns`` must start with the window's sort columns."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        F.lead(row).over, F.min(row), F.min, F.coalesce, _following_slices_window
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns to rows sliced by ``slice_large_groups`` with the same sort order.

    If the input has a ``KEY_HASH`` column, it is kept so a downstream step on the same slices can reuse the shuffle.
    """
    slice_key = [*keys, SLICE]
    temp_cols = [] if KEY_HASH in rows.columns else [KEY_HASH]
    window = Window.partitionBy(KEY_HASH, *slice_key).orderBy(*order_by)
    windowed_df = with_key_hash(rows, slice_key).withColumns(
        {name: func.within(window) for name, func in columns.items()}
    )
    if not has_slices(rows):
        return windowed_df.drop(*temp_cols)

    summaries_df = (
        rows.filter(F.col(SLICE) > 0)
        .groupBy(*slice_key)
        .agg(*(func.summarize.alias(name) for name, func in columns.items()))
    )
    group = Window.partitionBy(*keys)
    carried = [
        func.accumulate(name).over(func.reach(group)).alias(name)
        for name, func in columns.items()
    ]
    carryover_df = with_key_hash(
        summaries_df.select(*slice_key, F.struct(*carried).alias("_carried")), slice_key
    )
    combined_cols = {
        name: func.combine(F.col(name), F.col("_carried")[name])
        for name, func in columns.items()
    }
    # The join keys match the window's partition keys, so the rows are not shuffled or sorted again.
    return (
        windowed_df.join(carryover_df, [KEY_HASH, *slice_key], "left")
        .withColumns(combined_cols)
        .drop(*temp_cols, "_carried")
    )


def take_first_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int | None,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group (all if None), with a 1-based bigint row number in ``rank_col``."""
    if limit is not None and limit <= MAX_PUSHDOWN_LIMIT:
        return (
            top_per_group(rows, keys, order_by, limit, rank_col)
            .withColumn(rank_col, F.col(rank_col).cast("long"))
            .drop(SLICE)
        )
    sliced_df = (
        rows if SLICE in rows.columns else slice_large_groups(rows, keys, order_by)
    )
    ranked_df = with_window_columns(
        sliced_df, keys, order_by, **{rank_col: position()}
    ).drop(SLICE)
    return ranked_df if limit is None else ranked_df.filter(F.col(rank_col) <= limit)
