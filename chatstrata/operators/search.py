"""Search contacts by address substring.

A contact matches a term if either of its two identifiers contains it. ``%`` matches any sequence of characters
and ``_`` any single character; matching is case-insensitive for A-Z only. A null or empty term matches every contact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.addresses import (
    contains_term,
    split_on_wildcards,
    normalize_search_term,
)
from chatstrata.functions.basics import ascii_lower
from chatstrata.operators.contacts import (
    CONTACT_COLUMNS,
    DEFAULT_HIT_LIMIT,
    STAT_COLUMNS,
    get_active_contacts,
    rank_by_message_count,
)
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.substrings import join_on_substrings
from chatstrata.schemas import ARCHIVE_KEY, CONTACT_KEY

_SEARCH_KEY = ["archive_id", "term"]


def build_search_requests(
    archive_ids: DataFrame, term: str = "", selection: int = 1, limit: int | None = None
) -> DataFrame:
    """Build the same search request for each archive in ``archive_ids``, with a null ``request_id``."""
    return archive_ids.select(
        F.lit(None).cast("long").alias("request_id"),
        "archive_id",
        F.lit(term).alias("term"),
        F.lit(selection).cast("long").alias("selection"),
        F.lit(limit).cast("long").alias("message_limit"),
    )


def filter_contacts(handles: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the handles matching each (``term_id``, ``term``) row across all archives, with or without messages."""
    contacts = handles.withColumnRenamed("id", "contact_identifier").select(
        *CONTACT_KEY, *CONTACT_COLUMNS
    )
    matches = _match_contacts(
        contacts, terms.select("term_id", normalize_search_term("term").alias("term"))
    )
    return matches.select("term_id", *contacts.columns)


def search_contacts(
    archives: Archives, requests: DataFrame, limit: int | None = DEFAULT_HIT_LIMIT
) -> DataFrame:
    """Return the top matching contacts with messages in each request's archive, ranked from 1 by message count."""
    results = skew_join(
        _with_search_term(requests),
        _rank_matches(archives, requests, limit),
        _SEARCH_KEY,
    )
    return results.select(
        "request_id", "rank", *CONTACT_KEY, *CONTACT_COLUMNS, *STAT_COLUMNS
    )


def select_contacts(archives: Archives, requests: DataFrame) -> DataFrame:
    """Resolve each request to the hit at its 1-based ``selection`` index; null selects the first.

    ``status`` is ``selected``, ``no_match`` or ``bad_selection``. The contact's columns are null unless selected.
    """
    hit = F.struct("rank", "handle_id", "contact_identifier", "message_count")
    hit_lists = (
        _rank_matches(archives, requests, DEFAULT_HIT_LIMIT)
        .groupBy(_SEARCH_KEY)
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    )
    hit_count = F.coalesce(F.array_size("hits"), F.lit(0))
    selection = F.coalesce("selection", F.lit(1))
    is_valid = selection.between(1, hit_count)
    status = (
        F.when(hit_count == 0, "no_match")
        .when(is_valid, "selected")
        .otherwise("bad_selection")
    )
    return (
        skew_join(_with_search_term(requests), hit_lists, _SEARCH_KEY, "left")
        .withColumn(
            "hit", F.when(is_valid, F.element_at("hits", selection.cast("int")))
        )
        .select(
            "request_id",
            "archive_id",
            status.alias("status"),
            hit_count.alias("hit_count"),
            "hit.handle_id",
            "hit.contact_identifier",
            "hit.message_count",
            "message_limit",
        )
    )


def _with_search_term(requests: DataFrame) -> DataFrame:
    return requests.withColumn("term", normalize_search_term("term"))


def _rank_matches(
    archives: Archives, requests: DataFrame, limit: int | None
) -> DataFrame:
    """Deduplicate requests by archive and term, then rank the matches for each distinct search."""
    searches = _with_search_term(requests).select(_SEARCH_KEY).dropna().distinct()
    contacts = get_active_contacts(archives.narrowed_to(requests))
    return rank_by_message_count(
        _match_contacts(contacts, searches, ARCHIVE_KEY), _SEARCH_KEY, limit
    )


def _match_contacts(
    contacts: DataFrame, terms: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    term = F.col("term")
    canonical_id = ascii_lower("contact_identifier")
    raw_id = ascii_lower("uncanonicalized_id")
    candidates = join_on_substrings(
        contacts.withColumn("haystack", F.concat_ws(" ", canonical_id, raw_id)),
        terms.withColumn("pieces", split_on_wildcards(term)),
        CONTACT_KEY,
        scope,
    )
    is_match = (
        (term == "") | contains_term(canonical_id, term) | contains_term(raw_id, term)
    )
    return candidates.filter(is_match).drop("haystack", "pieces")
