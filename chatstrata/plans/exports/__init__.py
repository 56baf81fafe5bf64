"""Queries that export conversations as CSV or JSON."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.jobs import export as jobs
from chatstrata.jobs.export import ExportOptions
from chatstrata.operators import export, timeline, transcripts
from chatstrata.plans import get_output_store
from chatstrata.schemas import CONTACT_KEY
from chatstrata.sinks import json_files
from chatstrata.sinks.csv_files import read_files
from chatstrata.sources.archive_files import find_archive_files
from chatstrata.sources.tables import read_archives, read_table

# The run time is only used in human-readable file names. A fixed default keeps these queries deterministic.
DEFAULT_OPTIONS = ExportOptions(run_time=datetime(2025, 2, 1))


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six export fields for each timeline entry without writing files."""
    return export.export_rows(timeline.build_timelines(read_archives(spark, data_dir)))


def export_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the human-readable file name and record count of each exportable contact, flagging name collisions."""
    manifest = export.plan_export_files(
        read_archives(spark, data_dir), options.run_time
    )
    with get_output_store(spark, output_dir).commit("plan") as commit:
        return commit.replace("export_manifest", manifest)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Export every contact's conversation and list each file with its size and hash."""
    manifest = jobs.export_all(
        read_archives(spark, data_dir), get_output_store(spark, output_dir), options
    )
    return manifest.select(
        *CONTACT_KEY, "record_count", "byte_count", "sha256", "file_path"
    )


def conversation_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Search, select and export a contact for every request, and return the records read back from the files."""
    archives = read_archives(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    return read_files(
        jobs.export_requested(
            archives, requests, get_output_store(spark, output_dir), options
        )
    )


def archive_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    term: str = "",
    selection: int = 1,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Export one contact directly from each raw archive file, and return the records read back from the files."""
    files = find_archive_files(spark, data_dir)
    return read_files(
        jobs.export_from_files(
            files, term, selection, get_output_store(spark, output_dir), options
        )
    )


def incremental_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refresh the requested contacts' export from the update feed, running an initial export if none exists."""
    archives = read_archives(spark, data_dir)
    store = get_output_store(spark, output_dir)
    if not store.has_table(jobs.MANIFEST):
        jobs.export_requested(
            archives,
            read_table(spark, data_dir, "search_requests"),
            store,
            options,
            reports=False,
        )
    feed = read_table(spark, data_dir, "message_updates")
    return jobs.refresh_export(archives, feed, store, options.zone).drop("file_path")


def chat_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Export each chat as a JSON transcript with resolved authors, and return the records read back from the files."""
    manifest = jobs.export_transcripts(
        read_archives(spark, data_dir), get_output_store(spark, output_dir), zone
    )
    reaction_pairs = F.transform(
        "reactions",
        lambda reaction: F.concat_ws(":", reaction["type"], reaction["count"]),
    )
    return json_files.read_files(manifest, transcripts.ENTRY_SCHEMA).withColumn(
        "reactions", F.array_join(reaction_pairs, ",")
    )
