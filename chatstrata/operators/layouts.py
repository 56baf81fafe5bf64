"""Report schema drift in the message table across raw archive files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.basics import ascii_lower, ascii_upper, or_zero
from chatstrata.sinks.scratch import materialize_and_count

# The message columns that timelines and exports read.
EXPECTED_COLUMNS = (
    "text",
    "attributedbody",
    "payload_data",
    "date",
    "date_read",
    "date_delivered",
    "is_from_me",
    "service",
    "account",
    "subject",
    "cache_has_attachments",
    "balloon_bundle_id",
    "associated_message_type",
    "message_summary_info",
)


def summarize_schema_drift(message_columns: DataFrame) -> DataFrame:
    """Count the files with and without each expected or declared message column, and summarize its declared types."""
    column_metadata, file_count = materialize_and_count(
        message_columns, F.col("position") == 0
    )
    declared = (
        column_metadata.groupBy(
            ascii_lower("column_name").alias("column_name"),
            ascii_upper("declared_type").alias("type"),
        )
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("files_with"),
            F.count("*").alias("type_count"),
            F.min(F.struct(-F.col("count"), "type"))["type"].alias("usual_type"),
        )
    )
    expected = column_metadata.sparkSession.tvf.explode(
        F.lit(list(EXPECTED_COLUMNS))
    ).toDF("column_name")
    return declared.join(expected, "column_name", "full").select(
        "column_name",
        F.col("column_name").isin(*EXPECTED_COLUMNS).alias("needed"),
        or_zero("files_with"),
        (file_count - or_zero("files_with")).alias("files_without"),
        or_zero("type_count"),
        "usual_type",
    )
