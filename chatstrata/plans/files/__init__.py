"""Queries over raw SQLite archive files."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.jobs.ingest import ROW_COUNTS, ingest, ingest_live
from chatstrata.operators.layouts import summarize_schema_drift
from chatstrata.plans import get_output_store
from chatstrata.sources.archive_files import find_archive_files, message_columns


def archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all files, ingest the five tables from the valid ones and report each file's status and row counts."""
    report = ingest(
        find_archive_files(spark, data_dir), get_output_store(spark, output_dir)
    )
    return report.select("archive_id", "status", *ROW_COUNTS.values(), "detail")


def live_archive_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest databases with their write-ahead logs, and report the messages each log inserts, updates or deletes."""
    return ingest_live(
        find_archive_files(spark, data_dir, table="live_archives"),
        get_output_store(spark, output_dir),
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and declared type of each message column in every uncorrupted file."""
    return message_columns(find_archive_files(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and type mismatches in the files' message schemas."""
    return summarize_schema_drift(schema_report(spark, data_dir))
