"""Build the records and file plan for conversation exports. ``jobs.export`` writes the files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import content
from chatstrata.functions.csv_format import EXPORT_COLUMNS, export_file_name
from chatstrata.functions.dates import readable_date
from chatstrata.operators import links
from chatstrata.scaling.joins import with_group_size
from chatstrata.schemas import CONTACT_KEY, MESSAGE_KEY
from chatstrata.sinks.scratch import materialize


def export_values(zone: str = "UTC") -> list[Column]:
    """Return the six non-null string columns exported for a timeline entry, aliased to their export names."""
    values = (
        readable_date(zone=zone),
        F.coalesce(content.sender(), F.lit("")),
        F.col("display_text"),
        content.service_name(),
        F.when(content.has_attachments(), "Yes").otherwise("No"),
        content.message_type(),
    )
    return [
        value.alias(name) for name, value in zip(EXPORT_COLUMNS, values, strict=True)
    ]


def export_rows(timelines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert timeline entries to export records."""
    return timelines.select(*CONTACT_KEY, "seq", *export_values(zone))


def plan_export_files(archives: Archives, run_time: datetime) -> DataFrame:
    """Return the human-readable file name and record count for every contact that has messages.

    ``name_collides`` flags contacts in the same archive whose files would overwrite each other under that name.
    """
    counts = links.aggregate_by_contact(
        archives,
        archives.messages.select(MESSAGE_KEY),
        record_count=links.count_measure(),
    )
    files = (
        links.get_contacts(archives)
        .join(counts, CONTACT_KEY)
        .select(
            *CONTACT_KEY,
            "contact_identifier",
            export_file_name("contact_identifier", run_time).alias("file_name"),
            "record_count",
        )
    )
    with_name_counts = with_group_size(
        materialize(files), ["archive_id", "file_name"], "namesakes"
    )
    return with_name_counts.select(
        *files.columns, (F.col("namesakes") > 1).alias("name_collides")
    )
