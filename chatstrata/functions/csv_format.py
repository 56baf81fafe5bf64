"""CSV formatting and file naming for exported conversations."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName
from chatstrata.functions.content import MISSING_NAME

# Export columns, record terminator, and formats for the human-readable file name.
EXPORT_COLUMNS = (
    "date",
    "sender",
    "message",
    "service",
    "has_attachments",
    "message_type",
)
RECORD_END = "\r\n"
FILE_NAME = "messages_%s_%s.csv"
RUN_TIME_FORMAT = "%Y%m%d_%H%M%S"

_QUOTED_CHARACTERS = ',"\r\n'


def csv_field(value: ColumnOrName) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote or line break. Null becomes empty."""
    text = F.coalesce(value, F.lit(""))
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(
        reduce(or_, map(text.contains, _QUOTED_CHARACTERS)), quoted
    ).otherwise(text)


def format_csv_record(values: Iterable[ColumnOrName]) -> Column:
    """Format values as a CRLF-terminated CSV record.

    Spark's CSV writer cannot produce this format: setting its line separator to CRLF also rewrites the line
    feeds inside messages.
    """
    return F.concat(F.concat_ws(",", *map(csv_field, values)), F.lit(RECORD_END))


def export_file_name(contact: ColumnOrName, run_time: datetime) -> Column:
    """Build the human-readable file name for a contact's export. Names may collide across contacts."""
    sanitized = F.rtrim(
        F.regexp_replace(
            F.coalesce(contact, F.lit(MISSING_NAME)), r"[^\p{L}\p{N} _-]", ""
        )
    )
    return F.format_string(
        FILE_NAME, sanitized, F.lit(run_time.strftime(RUN_TIME_FORMAT))
    )
