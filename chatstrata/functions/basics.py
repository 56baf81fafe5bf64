"""Shared column expression helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_flag_set(flag: ColumnOrName) -> Column:
    """Check whether an integer flag is non-null and nonzero, including negative values. Never returns null."""
    return F.coalesce(flag, F.lit(0)) != 0


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return F.coalesce(text, F.lit("")) != ""


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.when(is_non_empty(text), as_column(text)).otherwise(default)


def or_zero(name: str) -> Column:
    """Fill nulls in the named count column with 0, typically after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact floor division, which gives equal-width buckets on both sides of zero."""
    return div(dividend, divisor) - (as_column(dividend) % divisor < 0).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert accented letters."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
