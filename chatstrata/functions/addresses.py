"""Contact address normalization and search term matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName, ascii_lower


def address(raw_address: ColumnOrName) -> Column:
    """Normalize an address to its canonical form, returning null if the result is empty.

    Lowercases ASCII letters. Phone numbers and sender names, but not emails, keep only a-z and 0-9.
    """
    lowercased = ascii_lower(raw_address)
    canonical = F.when(lowercased.contains("@"), lowercased).otherwise(
        F.regexp_replace(lowercased, "[^a-z0-9]", "")
    )
    return F.nullif(canonical, F.lit(""))


def normalize_search_term(term: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in a search term and replace null with an empty string."""
    return F.coalesce(ascii_lower(term), F.lit(""))


def split_on_wildcards(term: Column) -> Column:
    """Split a search term on wildcards into the literal segments that every match must contain."""
    return F.array_remove(F.split(term, "[%_]"), "")


def contains_term(text: Column, term: Column) -> Column:
    """Check whether ``text`` contains ``term``, where ``%`` matches any sequence and ``_`` any single character.

    Unlike in ``like``, a backslash is literal. Each ``%``-delimited segment is matched atomically at its first
    occurrence, which prevents catastrophic backtracking.
    """
    escaped_term = F.regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = F.replace(
        F.replace(escaped_term, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    pattern = F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))
    has_wildcard = term.contains("%") | term.contains("_")
    return F.when(has_wildcard, F.rlike(text, pattern)).otherwise(text.contains(term))
