"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Append the working columns and give the input columns temporary names to avoid collisions."""
    return input_df.select("*", *working_columns.values()).toDF(
        *_get_stashed_names(input_df), *working_columns
    )


def get_stashed_name(input_df: DataFrame, name: str) -> str:
    """Return the temporary name that ``stash_columns`` assigns to an input column."""
    return _get_stashed_names(input_df)[
        [column.lower() for column in input_df.columns].index(name)
    ]


def restore_columns(
    rows: DataFrame, input_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore the input columns' original names and add the results, overwriting columns of the same name."""
    name_pairs = zip(input_df.columns, _get_stashed_names(input_df), strict=True)
    restored_columns = [
        results.get(name.lower(), F.col(stashed_name))
        for name, stashed_name in name_pairs
    ]
    new_columns = {
        name: column
        for name, column in results.items()
        if name not in map(str.lower, input_df.columns)
    }
    # Rename last: within the select, a result could resolve a working column's name to a restored column.
    return rows.select(*restored_columns, *new_columns.values()).toDF(
        *input_df.columns, *new_columns
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _get_stashed_names(input_df: DataFrame) -> list[str]:
    return [f"_given_{index}" for index in range(len(input_df.columns))]
