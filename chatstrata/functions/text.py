"""Recover readable text from a message's stored text and blobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName, as_column, ascii_lower

# The 29 code points stripped from both ends of stored text. Spark's trim would only strip U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Serialized rich text: class names that identify the format, prefixes of embedded class and attribute
# names, and the minimum number of consecutive printable bytes treated as message text.
RICH_TEXT_MARKERS = ("NSAttributedString", "NSMutableAttributedString")
FRAMING_PREFIXES = ("NS", "__kIM")
MIN_RUN_BYTES = 21

TEXT_SOURCES = ("text", "attributedbody", "payload_data")
BLOB_COLUMNS = ("attributedbody", "payload_data")


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def is_rich_text(blob: ColumnOrName) -> Column:
    """Check whether a blob contains serialized rich text."""
    has_immutable_marker, has_mutable_marker = (
        F.contains(blob, F.lit(marker.encode())) for marker in RICH_TEXT_MARKERS
    )
    return has_immutable_marker | has_mutable_marker


def longest_printable_run(blob: ColumnOrName) -> Column:
    """Return the longest printable ASCII run that is not serialization metadata, or null. Ties keep the first run.

    This is lossy: short messages are missed, and line breaks or accented characters split the text.
    ``operators.rich_text`` decodes the complete string instead.
    """

    def select_longer_run(longest: Column, run: Column) -> Column:
        is_class, is_attribute = (run.startswith(prefix) for prefix in FRAMING_PREFIXES)
        return F.when(
            is_class | is_attribute | (F.octet_length(run) <= F.octet_length(longest)),
            longest,
        ).otherwise(run)

    runs = F.regexp_extract_all(
        as_column(blob).cast("string"), F.lit(f"[ -~]{{{MIN_RUN_BYTES},}}"), 0
    )
    return F.aggregate(runs, F.lit(None).cast("string"), select_longer_run)


def decode_utf8_strict(blob: ColumnOrName) -> Column:
    """Decode a blob as UTF-8 without trimming. Returns null if it is empty or invalid."""
    return F.when(
        F.length(blob) > 0, F.try_validate_utf8(as_column(blob).cast("string"))
    )


def blob_text(blob: ColumnOrName) -> Column:
    """Extract text from a blob. Rich text never falls back to UTF-8 decoding, even if it has no printable run."""
    return F.when(is_rich_text(blob), longest_printable_run(blob)).otherwise(
        decode_utf8_strict(blob)
    )


def text_from(source: str) -> Column:
    """Extract text from the given message column, or return null if there is none."""
    return blob_text(source) if source in BLOB_COLUMNS else strip_to_null(source)


def recover_text() -> Column:
    """Return the first non-null text extracted from ``TEXT_SOURCES``. Later sources are not evaluated."""
    return F.coalesce(*map(text_from, TEXT_SOURCES))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into sequences of Unicode letters and numbers, lowercasing ASCII letters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def extract_link_hosts(text: ColumnOrName) -> Column:
    """Extract the lowercase hostname of each HTTP(S) URL, stripping trailing dots and a leading ``www.``."""
    raw_hosts = F.regexp_extract_all(
        as_column(text), F.lit(r"(?i)https?://([a-z0-9.-]+)"), 1
    )
    hosts = F.transform(
        raw_hosts,
        lambda host: F.regexp_replace(
            F.rtrim(ascii_lower(host), F.lit(".")), r"^www\.", ""
        ),
    )
    return F.array_remove(hosts, "")
