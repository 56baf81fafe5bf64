"""Parse serialized rich text structurally instead of scanning for printable runs.

A blob contains class names, the text as a length-prefixed UTF-8 string, and then a list of *runs*: ranges
of that text, each with a dictionary of attributes.
"""

import itertools
import re
from contextlib import suppress
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from chatstrata.functions.content import display_text
from chatstrata.functions.text import (
    BLOB_COLUMNS,
    is_rich_text,
    longest_printable_run,
    strip_to_null,
)
from chatstrata.schemas import INTEGER, MESSAGE_KEY, TEXT, schema_of

# The class name and type tag that precede the text, and the byte width of the little-endian length that
# follows each escape byte. A first byte below 0x80 is the length itself.
STRING_CLASS = b"NSString"
STRING_TAG = b"\x84\x01+"
WIDE_LENGTHS = {0x81: 2, 0x82: 4}

# The attributes to extract, keyed by their name in the blob.
ATTRIBUTE_KINDS = {
    "__kIMLinkAttributeName": "link",
    "__kIMMentionAttributeName": "mention",
    "__kIMFileTransferGUIDAttributeName": "attachment",
}

# Marks the position of an attachment in the text.
_ATTACHMENT_PLACEHOLDER = "\N{OBJECT REPLACEMENT CHARACTER}"

# The first run has a full tag and later runs have a one-byte tag. A string is tagged with its class and type.
_RUN_OR_STRING_PATTERN = re.compile(
    rb"(?P<run>\x84\x02iI|\x86\x86[\x93-\xff])|\x92\x84[\x92-\xff]{2}"
)
_NEW_OBJECT, _END = b"\x92", b"\x86\x86\x86"

_ATTRIBUTE_SCHEMA = schema_of(
    kind=TEXT, value=TEXT, span_start=INTEGER, span_text=TEXT, run_text=TEXT
)


def with_decoded_text(messages: DataFrame) -> DataFrame:
    """Filter to messages with a rich-text body and add the full ``decoded_text`` and a ``status``.

    The status is ``ok`` on success, or ``no_string``, ``truncated`` or ``invalid`` (not UTF-8) with null text.
    """
    return _with_decoded_columns(messages.where(is_rich_text("attributedbody")))


def with_complete_text(messages: DataFrame) -> DataFrame:
    """Add ``complete_text``: the display text, with rich-text bodies fully decoded where possible."""
    decoded = F.when(
        is_rich_text("attributedbody"), F.nullif("decoded_text", F.lit(""))
    )
    complete_text = F.coalesce(strip_to_null("text"), decoded, display_text())
    return _with_decoded_columns(messages).select(
        *messages.columns, complete_text.alias("complete_text")
    )


def _with_decoded_columns(messages: DataFrame) -> DataFrame:
    blob = F.col("attributedbody")
    pos = F.col("_length_at")

    def read_byte(position: Column) -> Column:
        return F.ascii(F.decode(F.substring(blob, position, 1), "ISO-8859-1")).cast(
            "long"
        )

    # Latin-1 maps each byte to one character, so positions in the string match byte positions in the blob.
    class_pos = F.instr("_latin", STRING_CLASS.decode("latin-1"))
    tag_pos = F.position(
        F.lit(STRING_TAG.decode("latin-1")), "_latin", F.nullifzero(class_pos)
    )
    span = F.when(
        read_byte(pos) < 0x80,
        F.struct((pos + 1).alias("start"), read_byte(pos).alias("length")),
    )
    for escape, width in WIDE_LENGTHS.items():
        length = sum(read_byte(pos + 1 + i) * 256**i for i in range(width))
        span = span.when(
            read_byte(pos) == escape,
            F.struct((pos + 1 + width).alias("start"), length.alias("length")),
        )

    start = F.col("_span.start")
    length = F.col("_span.length")
    is_complete = start + length - 1 <= F.length(blob)
    decoded = F.when(
        is_complete,
        F.try_validate_utf8(
            F.substring(blob, start, length.cast("int")).cast("string")
        ),
    )
    status = (
        F.when(start.isNull(), "no_string")
        .when(~is_complete, "truncated")
        .when(F.col("decoded_text").isNull(), "invalid")
        .otherwise("ok")
    )
    return (
        messages.withColumn("_latin", F.decode(blob, "ISO-8859-1"))
        .withColumn("_length_at", F.nullifzero(tag_pos) + len(STRING_TAG))
        .withColumn("_span", span)
        .withColumn("decoded_text", decoded)
        .withColumn("status", status)
        .drop("_latin", "_length_at", "_span")
    )


def audit_text_loss(messages: DataFrame) -> DataFrame:
    """Compare printable-run recovery with the decoded text, per archive.

    ``outcome`` is ``undecodable``, ``lost``, ``exact``, ``padded`` (with framing bytes) or ``partial``.
    ``exposed_count`` counts the messages that have no stored plain text and therefore depend on the blob.
    """
    run, decoded = F.col("run"), F.col("decoded_text")
    outcome = (
        F.when(decoded.isNull(), "undecodable")
        .when(run.isNull(), "lost")
        .when(run == decoded, "exact")
        .when(run.contains(decoded), "padded")
        .otherwise("partial")
    )
    return (
        with_decoded_text(messages)
        .withColumn("run", longest_printable_run("attributedbody"))
        .groupBy("archive_id", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(strip_to_null("text").isNull()).alias("exposed_count"),
            F.sum(F.coalesce(F.octet_length(decoded), F.lit(0))).alias("decoded_bytes"),
        )
    )


def extract_attributes(messages: DataFrame) -> DataFrame:
    """Extract rich-text links, mentions and attachments from both blob columns, with their ``value`` and position.

    ``run_text`` is the text of the attribute's run. ``span_text`` narrows it to the link, name or attachment
    placeholder if the run contains it; ``span_start`` is its 1-based position in code points. All three are null
    if corruption makes the position ambiguous, and ``value`` is null if it is not valid UTF-8. Only blobs that
    contain one of these attribute keys go through the Python UDF.
    """

    @F.arrow_udf(ArrayType(_ATTRIBUTE_SCHEMA))
    def parse_attributes(blobs: pa.Array) -> pa.Array:
        return pa.array(
            map(_read_attributes, blobs.to_pylist()),
            to_arrow_type(ArrayType(_ATTRIBUTE_SCHEMA)),
        )

    blob_structs = [
        F.struct(F.lit(name).alias("blob_column"), F.col(name).alias("blob"))
        for name in BLOB_COLUMNS
    ]
    has_attribute_key = reduce(
        or_, (F.contains("blob", F.lit(key.encode())) for key in ATTRIBUTE_KINDS)
    )
    return (
        messages.select(*MESSAGE_KEY, F.inline(F.array(blob_structs)))
        .where(is_rich_text("blob") & has_attribute_key)
        .select(
            *MESSAGE_KEY,
            "blob_column",
            F.posexplode(parse_attributes("blob")).alias("place", "attribute"),
        )
        .select(
            *MESSAGE_KEY,
            "blob_column",
            (F.col("place") + 1).alias("attribute_no"),
            "attribute.*",
        )
    )


def _read_attributes(
    blob: bytes,
) -> list[tuple[str, str | None, int | None, str | None, str | None]]:
    """Parse the attributes of one blob, returning partial results if it is truncated."""
    try:
        text_bytes, offset = _read_string(
            blob, blob.index(STRING_TAG, blob.index(STRING_CLASS)) + len(STRING_TAG)
        )
    except ValueError:
        return []
    text = _try_decode_utf8(text_bytes)
    runs = _read_runs(blob, offset)
    attributes = []
    bounds = _compute_run_bounds(
        text, [length for length, _ in runs], is_cut=not blob.endswith(_END)
    )
    for (_, run_attributes), (start, end) in zip(
        runs, itertools.pairwise(bounds), strict=True
    ):
        for kind, value in run_attributes:
            if start is None or end is None:
                attributes.append((kind, value, None, None, None))
                continue
            run = text[start:end]
            search_text = _ATTACHMENT_PLACEHOLDER if kind == "attachment" else value
            span = search_text if search_text and search_text in run else run
            attributes.append((kind, value, start + 1 + run.index(span), span, run))
    return attributes


def _compute_run_bounds(
    text: str | None, lengths: list[int], is_cut: bool
) -> list[int | None]:
    """Return run boundaries as code point offsets, with None for unknown boundaries.

    Some writers count UTF-16 code units and others code points, so use the unit in which the run lengths sum to
    the text length. If truncation removed the last runs, a boundary is known only where both units agree.
    """
    bounds = [0, *itertools.accumulate(lengths)]
    if text is None:
        return [None] * len(bounds)
    if bounds[-1] == len(text):
        return bounds
    utf16_offsets = itertools.accumulate(
        (1 + (ord(character) > 0xFFFF) for character in text), initial=0
    )
    utf16_to_index = {offset: index for index, offset in enumerate(utf16_offsets)}
    if utf16_to_index.get(bounds[-1]) == len(text):
        return [utf16_to_index.get(bound) for bound in bounds]
    return [
        bound if is_cut and utf16_to_index.get(bound) == bound else None
        for bound in bounds
    ]


def _read_runs(
    blob: bytes, offset: int
) -> list[tuple[int, list[tuple[str, str | None]]]]:
    """Read the length and (kind, value) pairs of each run. A run can reference an earlier dictionary by id."""
    dictionaries: dict[int, list[tuple[str, str | None]]] = {}
    runs: list[tuple[int, list[tuple[str, str | None]]]] = []
    kind, value_offset = None, None
    with suppress(ValueError):
        while token := _RUN_OR_STRING_PATTERN.search(blob, offset):
            offset = token.end()
            is_run = bool(token["run"])
            if not is_run:
                raw, offset = _read_string(blob, offset)
                if kind and runs:
                    runs[-1][1].append((kind, _try_decode_utf8(raw)))
                is_value = kind or token.start() == value_offset
                kind, value_offset = (
                    (None, None)
                    if is_value
                    else (ATTRIBUTE_KINDS.get(_try_decode_utf8(raw)), offset + 1)
                )
            while is_run:
                dictionary_id, offset = _read_length(blob, offset)
                length, offset = _read_length(blob, offset)
                if dictionary_id not in dictionaries or blob.startswith(
                    _NEW_OBJECT, offset
                ):
                    dictionaries[dictionary_id] = []
                runs.append((length, dictionaries[dictionary_id]))
                # A reused dictionary is immediately followed by the next run's tag.
                kind, is_run = None, blob[offset : offset + 1] > _NEW_OBJECT
                offset += is_run
    return runs


def _read_length(blob: bytes, offset: int) -> tuple[int, int]:
    """Read the variable-width length at ``offset`` and return it with the next offset."""
    (prefix,) = blob[offset : offset + 1]
    width = WIDE_LENGTHS.get(prefix, 0)
    return (
        int.from_bytes(blob[offset + 1 : offset + 1 + width], "little")
        if width
        else prefix
    ), offset + 1 + width


def _read_string(blob: bytes, offset: int) -> tuple[bytes, int]:
    """Read the length-prefixed string at ``offset`` and return it with the next offset."""
    length, start = _read_length(blob, offset)
    if start + length > len(blob):
        raise ValueError("the blob ends inside a string")
    return blob[start : start + length], start + length


def _try_decode_utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None
