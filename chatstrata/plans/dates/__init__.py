"""Queries that convert, repair and audit message dates."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.functions.dates import readable_date, unix_micros
from chatstrata.jobs.maintenance import repair_dates
from chatstrata.operators import audits, recovery
from chatstrata.plans import get_output_store
from chatstrata.schemas import MESSAGE_KEY
from chatstrata.sources.tables import read_table


def timestamp_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's date in Unix microseconds and as a UTC string with second precision."""
    return read_table(spark, data_dir, "messages").select(
        *MESSAGE_KEY,
        unix_micros("date").alias("sent_us"),
        readable_date().alias("readable_date")
    )


def readable_dates(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each message's raw date and its formatted value in the given time zone."""
    messages = read_table(spark, data_dir, "messages")
    return messages.select(
        *MESSAGE_KEY, "date", readable_date(zone=zone).alias("readable_date")
    )


def local_readable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sent, delivered and read times in the archive owner's time zone."""
    return recovery.localize_dates(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "archive_list"),
    )


def legacy_date_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair legacy dates stored in seconds, write a corrected copy of the messages and return the changed rows."""
    changed = repair_dates(
        read_table(spark, data_dir, "messages"), get_output_store(spark, output_dir)
    )
    formatted_date = readable_date().alias("readable_date")
    return changed.select(
        *MESSAGE_KEY, *recovery.DATE_COLUMNS, "repaired_values", formatted_date
    )


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive for missing, implausible and late-arriving dates."""
    return audits.audit_dates(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "archive_list"),
    )
