"""Reporting jobs that write tables or CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.operators import diagnostics, keywords
from chatstrata.operators.search import search_contacts
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import CHAT_KEY, CONTACT_KEY
from chatstrata.session import run_concurrently
from chatstrata.sinks.scratch import materialize, scratch_scope
from chatstrata.sinks.store import Store

# Spark's defaults would trim values and escape quotes with a backslash.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def analyze_contacts(
    archives: Archives, requests: DataFrame, store: Store
) -> DataFrame:
    """Report message counts, readable counts and the earliest empty messages for each request's most active match.

    Writes the report to ``analysis`` and returns it. Full diagnostics for the same contacts are written to
    ``empty_messages`` and ``recovery_summary``.
    """
    with scratch_scope(store.spark), store.commit("analysis") as commit:
        top_matches = materialize(search_contacts(archives, requests, limit=1))
        filtered_archives = archives.narrowed_to(requests).only_contacts(top_matches)
        empty_messages, summary = run_concurrently(
            store.spark,
            partial(
                commit.replace,
                "empty_messages",
                diagnostics.empty_message_report(filtered_archives),
            ),
            partial(
                commit.replace,
                "recovery_summary",
                diagnostics.recovery_summary(filtered_archives),
            ),
        )
        return commit.replace(
            "analysis", _build_analysis(top_matches, summary, empty_messages)
        )


def _build_analysis(
    top_matches: DataFrame, summary: DataFrame, empty_messages: DataFrame
) -> DataFrame:
    ordered_ids = F.sort_array(F.collect_list(F.struct("seq", "message_id")))[
        "message_id"
    ]
    empty_ids = empty_messages.groupBy(CONTACT_KEY).agg(
        ordered_ids.cast("array<string>").alias("empty_ids")
    )
    return skew_join(
        top_matches, summary.join(empty_ids, CONTACT_KEY, "left"), CONTACT_KEY
    ).select(
        "request_id",
        *CONTACT_KEY,
        "contact_identifier",
        "message_count",
        "text_message_count",
        "timeline_messages",
        "readable_messages",
        F.concat_ws(",", "empty_ids").alias("empty_message_ids"),
    )


def export_passages(
    archives: Archives, phrases: DataFrame, store: Store, context: int = 2
) -> DataFrame:
    """Write the passages surrounding phrase matches to the ``passages`` table and to ``passages.csv``.

    Reading the CSV files in filename order yields each chat's passages in sequence.
    """
    sort_columns = [*CHAT_KEY, "seq"]
    with scratch_scope(store.spark), store.commit("passages") as commit:
        passages = commit.replace(
            "passages", keywords.passages(archives, phrases, context)
        )
        passages.orderBy(sort_columns).write.options(**_LOSSLESS_CSV_OPTIONS).csv(
            (commit.folder / "passages.csv").uri
        )
    return passages
