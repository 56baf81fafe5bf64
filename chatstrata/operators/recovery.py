"""Recover readable text and dates from message tables. Only the time zone lookup shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.functions import content, dates
from chatstrata.functions.text import (
    BLOB_COLUMNS,
    blob_text,
    is_rich_text,
    recover_text,
    text_from,
)
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import ARCHIVE_KEY, MESSAGE_KEY

# Text source columns in priority order. Only legacy archive schemas have a "body" column.
_TEXT_SOURCES = ("text", "body", *BLOB_COLUMNS)

DATE_COLUMNS = ("date", "date_delivered", "date_read")


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``extracted_text`` from the first source column that yields text, and that column's name as ``text_source``."""
    available_columns = {name.lower() for name in messages.columns}
    text = source = F.lit(None).cast("string")
    temp_columns = []
    for name in filter(available_columns.__contains__, _TEXT_SOURCES):
        # Store each extraction in a temporary column so it is evaluated once, although both outputs depend on it.
        temp_columns.append(f"_from_{name}")
        messages = messages.withColumn(
            temp_columns[-1], F.when(text.isNull(), text_from(name))
        )
        text = F.coalesce(text, temp_columns[-1])
        source = F.coalesce(source, F.when(F.col(temp_columns[-1]).isNotNull(), name))
    return messages.withColumns({"extracted_text": text, "text_source": source}).drop(
        *temp_columns
    )


def with_display_text(messages: DataFrame) -> DataFrame:
    """Add ``extracted_text``, the ``content_kind``, and the text or its placeholder as ``display_text``."""
    return messages.withColumn("extracted_text", recover_text()).withColumns(
        {
            "content_kind": content.content_kind("extracted_text"),
            "display_text": content.display_text("extracted_text"),
        }
    )


def extract_blob_texts(messages: DataFrame) -> DataFrame:
    """Return one row per blob with its kind (``empty``, ``rich``, ``utf8`` or ``opaque``) and extracted text."""
    blob_structs = [
        F.struct(F.lit(name).alias("blob_column"), F.col(name).alias("blob"))
        for name in BLOB_COLUMNS
    ]
    blob_kind = (
        F.when(F.length("blob") == 0, "empty")
        .when(is_rich_text("blob"), "rich")
        .when(F.is_valid_utf8(F.col("blob").cast("string")), "utf8")
        .otherwise("opaque")
    )
    return (
        messages.select(*MESSAGE_KEY, F.inline(F.array(blob_structs)))
        .filter(F.col("blob").isNotNull())
        .select(
            *MESSAGE_KEY,
            "blob_column",
            F.length("blob").cast("long").alias("byte_length"),
            blob_kind.alias("blob_kind"),
            blob_text("blob").alias("blob_text"),
        )
    )


def with_display_zone(messages: DataFrame, archive_list: DataFrame) -> DataFrame:
    """Add ``display_zone``: the time zone of the archive's owner, or UTC if it is not known."""
    zones = archive_list.select(
        "archive_id", dates.zone_or_utc("time_zone").alias("display_zone")
    )
    return skew_join(messages, zones, ARCHIVE_KEY, "left").fillna(
        {"display_zone": "UTC"}
    )


def localize_dates(messages: DataFrame, archive_list: DataFrame) -> DataFrame:
    """Return each message's sent, delivered and read times in the archive owner's time zone."""
    local_dates = [
        dates.readable_date(source, F.col("display_zone")).alias(alias)
        for source, alias in zip(
            DATE_COLUMNS, ("sent_local", "delivered_local", "read_local"), strict=True
        )
    ]
    return with_display_zone(messages, archive_list).select(
        *MESSAGE_KEY, "display_zone", *local_dates
    )


def with_repaired_dates(messages: DataFrame) -> DataFrame:
    """Convert dates stored in seconds to nanoseconds; ``repaired_values`` counts the conversions in each row."""
    repaired_dates = {name: dates.to_nanoseconds(name) for name in DATE_COLUMNS}
    repaired_count = sum(dates.is_in_seconds(name).cast("int") for name in DATE_COLUMNS)
    return messages.withColumns({**repaired_dates, "repaired_values": repaired_count})
