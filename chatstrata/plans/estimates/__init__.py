"""Queries that use sketches to compute approximate metrics across all archives."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators import estimates
from chatstrata.sources.tables import read_archives, read_table


def approx_monthly_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active addresses per month, per year and overall."""
    return estimates.active_addresses(read_archives(spark, data_dir))


def approx_receipt_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery and read latency per service."""
    return estimates.receipt_delays(read_table(spark, data_dir, "messages"))


def approx_archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of archives that appear to be snapshots of the same device, based only on message overlap."""
    return estimates.find_overlapping_archives(read_table(spark, data_dir, "messages"))
