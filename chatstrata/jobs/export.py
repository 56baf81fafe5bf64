"""Export conversations as CSV files and chats as JSON transcripts.

An export is a store with a ``files`` folder and a ``manifest`` table. Files are named by archive and ID to
avoid collisions. The manifest lists the files in the export and their human-readable names.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import content
from chatstrata.functions.basics import or_zero
from chatstrata.functions.csv_format import format_csv_record, export_file_name
from chatstrata.functions.text import TEXT_SOURCES
from chatstrata.operators import diagnostics, links, timeline, transcripts, updates
from chatstrata.operators.export import export_values
from chatstrata.operators.recovery import with_display_text
from chatstrata.operators.search import build_search_requests, select_contacts
from chatstrata.scaling.ordering import SLICE, slice_large_groups
from chatstrata.scaling.ranking import top_per_group
from chatstrata.schemas import (
    ARCHIVE_KEY,
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_KEY,
    MESSAGE_ORDER,
)
from chatstrata.session import run_concurrently
from chatstrata.sinks import csv_files, json_files
from chatstrata.sinks.ordered_files import Renderer
from chatstrata.sinks.scratch import materialize, scratch_scope
from chatstrata.sinks.store import Commit, Store
from chatstrata.sources.archive_files import scan_files

MANIFEST = "manifest"
TRANSCRIPT_MANIFEST = "transcript_manifest"
ARCHIVE_REPORT = "archive_report"

_FILES, _STAGING = "files", "_staging"

# Lightweight message columns used in the exported files and reports.
_DISPLAY_COLUMNS = (
    "date",
    "is_from_me",
    "service",
    "cache_has_attachments",
    "balloon_bundle_id",
    "associated_message_type",
)


@dataclass(frozen=True)
class ExportOptions:
    """Export settings: the timestamp for human-readable file names and the time zone for formatting dates."""

    run_time: datetime = field(default_factory=datetime.now)
    zone: str = "UTC"


def export_all(archives: Archives, store: Store, options: ExportOptions) -> DataFrame:
    """Export every contact that has messages and return the manifest."""
    # Slice by archive first so only large archives need to be sampled for long conversations.
    sliced = replace(
        archives,
        messages=slice_large_groups(archives.messages, ARCHIVE_KEY, MESSAGE_ORDER),
    )
    with store.commit("export") as commit:
        return _export_entries(_build_entries(sliced), commit, options)


def export_requested(
    archives: Archives,
    requests: DataFrame,
    store: Store,
    options: ExportOptions,
    reports: bool = True,
) -> DataFrame:
    """Export each requested contact's full conversation once and return the manifest.

    The ``requests`` table records the outcome of every request, including unmatched ones. If ``reports`` is
    true, also writes the ``preview``, ``recovery_summary`` and ``empty_messages`` tables for those contacts.
    """
    with scratch_scope(store.spark), store.commit("export") as commit:
        resolved = commit.replace("requests", select_contacts(archives, requests))
        entries = _build_entries(archives.narrowed_to(requests).only_contacts(resolved))
        entries = materialize(entries if reports else entries.drop("undecoded"))
        tables = _build_reports(entries, options.zone) if reports else {}
        writes = [partial(commit.replace, name, df) for name, df in tables.items()]
        return run_concurrently(
            store.spark, partial(_export_entries, entries, commit, options), *writes
        )[0]


def export_from_files(
    files: DataFrame, term: str, selection: int, store: Store, options: ExportOptions
) -> DataFrame:
    """Export the ``selection``-th contact matching ``term`` directly from each raw archive file.

    Returns the manifest. The ``archive_report`` table records each file's status, rejection reason,
    message count and search result.
    """
    with scratch_scope(store.spark), store.commit("export") as commit:
        scan_result = scan_files(files)
        requests = build_search_requests(
            scan_result.verdicts.filter(F.col("status") == "ok"), term, selection
        )
        selected_contacts = select_contacts(
            scan_result.archives, requests
        ).withColumnRenamed("status", "search_status")
        message_counts = scan_result.archives.messages.groupBy(ARCHIVE_KEY).agg(
            F.count("*").alias("message_total")
        )
        report = (
            scan_result.verdicts.join(message_counts, ARCHIVE_KEY, "left")
            .join(selected_contacts, ARCHIVE_KEY, "left")
            .select(
                "archive_id",
                "source_path",
                "status",
                "detail",
                or_zero("message_total"),
                "search_status",
                "handle_id",
            )
        )
        entries = _build_entries(
            scan_result.archives.only_contacts(commit.replace(ARCHIVE_REPORT, report))
        )
        return _export_entries(materialize(entries.drop("undecoded")), commit, options)


def export_transcripts(
    archives: Archives, store: Store, zone: str = "UTC"
) -> DataFrame:
    """Export each non-empty chat as a JSON Lines file and return the manifest, with chat names and members."""
    with scratch_scope(store.spark), store.commit("transcripts") as commit:
        entries = transcripts.transcripts(archives, zone)
        with (store.folder / _STAGING).temporary_folder() as staging:
            files = json_files.write_files(
                entries,
                transcripts.ENTRY_SCHEMA,
                (store.folder / _FILES).uri,
                staging.uri,
            )
            written_files = materialize(files)
        return commit.replace(
            TRANSCRIPT_MANIFEST,
            transcripts.get_chat_metadata(archives).join(written_files, CHAT_KEY),
        )


def refresh_export(
    archives: Archives, feed: DataFrame, store: Store, zone: str = "UTC"
) -> DataFrame:
    """Incrementally refresh an export of ``archives`` from the update feed. ``zone`` must match the original export.

    Only affected contacts are re-rendered, and only files whose contents change are replaced.
    Contacts with no remaining messages are removed from the manifest. Their files are truncated to the header
    so deleted messages are no longer readable, and listed in the ``changes`` table for downstream cleanup.
    Returns that table, with an ``outcome`` of ``unchanged``, ``rewritten`` or ``removed`` for every contact.
    """
    manifest = store.read(MANIFEST)
    with scratch_scope(store.spark), store.commit("refresh") as commit:
        archives = archives.narrowed_to(manifest)
        latest_updates = materialize(updates.get_latest_updates(feed))
        affected = materialize(
            manifest.join(
                updates.find_affected_contacts(archives, latest_updates),
                CONTACT_KEY,
                "left_semi",
            )
        )
        records = _render_csv_records(
            _build_entries(
                updates.apply_to_archives(archives, latest_updates).only_contacts(
                    affected
                )
            ),
            zone,
        )
        # Add an empty record per contact so files are also rewritten for contacts with no remaining messages.
        empty_records = affected.select(
            *CONTACT_KEY, "contact_identifier", F.lit("").alias("record")
        )
        with _stage_export_files(
            materialize(records.unionByName(empty_records, allowMissingColumns=True)),
            store,
        ) as files:
            updated_manifest, changes = _diff_manifest(manifest, materialize(files))
        writes = partial(commit.replace, "changes", changes), partial(
            commit.replace, MANIFEST, updated_manifest
        )
        return run_concurrently(store.spark, *writes)[0]


def _build_entries(archives: Archives) -> DataFrame:
    """Return each contact's messages with display text, omitting sequence numbers as ordered writes don't need them.

    Only messages without stored text keep their blobs, in the ``undecoded`` struct, for diagnostics.
    """
    undecoded = F.when(~content.has_stored_text(), F.struct(*TEXT_SOURCES)).alias(
        "undecoded"
    )
    messages = with_display_text(archives.messages).select(
        *MESSAGE_KEY,
        *_get_slice_columns(archives.messages),
        *_DISPLAY_COLUMNS,
        "content_kind",
        "display_text",
        undecoded,
    )
    return links.get_contact_messages(archives, messages, "contact_identifier")


def _render_csv_records(entries: DataFrame, zone: str) -> DataFrame:
    # CSV quoting references each value several times, so compute it once as a column first.
    values = {
        f"value_{index}": value for index, value in enumerate(export_values(zone))
    }
    return entries.withColumns(values).select(
        *CONTACT_KEY,
        "contact_identifier",
        *_get_slice_columns(entries),
        *MESSAGE_ORDER,
        format_csv_record(values).alias("record"),
    )


def _get_slice_columns(df: DataFrame) -> list[str]:
    return [SLICE] if SLICE in df.columns else []


@contextmanager
def _stage_export_files(
    records: DataFrame, store: Store, render: Renderer | None = None
) -> Iterator[DataFrame]:
    """Yield a lazy DataFrame of output files. Materialize it inside the ``with`` block to write the files."""
    with (store.folder / _STAGING).temporary_folder() as staging:
        sliced = slice_large_groups(records, CONTACT_KEY, MESSAGE_ORDER)
        yield csv_files.write_files(
            sliced, (store.folder / _FILES).uri, staging.uri, render
        )


def _export_entries(
    entries: DataFrame, commit: Commit, options: ExportOptions
) -> DataFrame:
    with _stage_export_files(
        entries, commit.store, partial(_render_csv_records, zone=options.zone)
    ) as files:
        manifest = files.withColumn(
            "file_name", export_file_name("contact_identifier", options.run_time)
        )
        return commit.replace(MANIFEST, manifest)


def _build_reports(entries: DataFrame, zone: str) -> dict[str, DataFrame]:
    preview_entries = top_per_group(
        entries, CONTACT_KEY, MESSAGE_ORDER, timeline.PREVIEW_LENGTH, "seq"
    )
    counts = [
        agg_func(value).alias(name)
        for name, (agg_func, value) in diagnostics.kind_count_measures().items()
    ]

    limit = diagnostics.DEFAULT_EMPTY_LIMIT
    path_index = F.explode(F.sequence(F.lit(1), F.least("path_count", F.lit(limit))))
    empty_messages = entries.filter(F.col("undecoded").isNotNull()).select(
        "*", "undecoded.*", path_index
    )
    empty_messages = top_per_group(
        empty_messages, CONTACT_KEY, MESSAGE_ORDER, limit, "seq"
    )
    return {
        "preview": timeline.format_preview_lines(preview_entries, zone),
        "recovery_summary": entries.groupBy(CONTACT_KEY).agg(*counts),
        "empty_messages": empty_messages.select(
            *CONTACT_KEY, "seq", *diagnostics.diagnostic_columns()
        ),
    }


def _diff_manifest(
    manifest: DataFrame, rendered_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compare re-rendered files with the manifest and return the updated manifest and each file's outcome."""
    metadata_columns = ["record_count", "byte_count", "sha256", "segments"]
    joined = manifest.join(
        rendered_files.select(*CONTACT_KEY, F.struct(metadata_columns).alias("new")),
        CONTACT_KEY,
        "left",
    )
    joined = joined.withColumn("new", F.coalesce("new", F.struct(metadata_columns)))
    has_records = F.col("new.record_count") > 0
    outcome = F.when(~has_records, "removed").when(
        F.col("new.sha256") == F.col("sha256"), "unchanged"
    )
    changes = joined.select(
        *CONTACT_KEY,
        outcome.otherwise("rewritten").alias("outcome"),
        F.col("record_count").alias("old_record_count"),
        F.col("new.record_count").alias("new_record_count"),
        F.when(has_records, F.col("new.sha256")).alias("sha256"),
        "file_path",
    )
    return (
        joined.filter(has_records)
        .withColumns({name: F.col("new")[name] for name in metadata_columns})
        .drop("new"),
        changes,
    )
