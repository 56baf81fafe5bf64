"""Property lists, which no built-in function reads, as JSON, which many do."""

import json
import plistlib
from collections import Counter
from typing import Any
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# How binary and XML property lists begin, and the root element of the latter.
_BINARY_MAGIC = b"bplist00"
_XML_MAGIC = b"<?xml"
_XML_ROOT = b"<plist"

# A property list can name one object any number of times, also from inside itself. Further mentions of a long or
# nested value are written as this mark, which keeps the JSON in proportion to the payload.
REPEAT_PLACEHOLDER = "<repeated>"
_MAX_REFERENCE_EXPANSIONS = 4
_SHORT_STRING_LENGTH = 64


def is_plist(payload: Column) -> Column:
    """Whether a blob begins like a property list. Never null."""
    is_xml = F.startswith(payload, F.lit(_XML_MAGIC)) & F.contains(
        payload, F.lit(_XML_ROOT)
    )
    begins = (
        F.startswith(payload, F.lit(_BINARY_MAGIC))
        | F.startswith(payload, F.lit(_XML_ROOT))
        | is_xml
    )
    return F.coalesce(begins, F.lit(False))


def plist_to_json(payload: Column) -> Column:
    """A property list as JSON, or null if it is damaged. A keyed archive gives the object that it stands for."""

    @F.arrow_udf("string")
    def convert(payloads: pa.Array) -> pa.Array:
        return pa.array(map(_payload_to_json, payloads.to_pylist()), pa.string())

    return convert(payload)


def _payload_to_json(payload: bytes | None) -> str | None:
    try:
        root, objects = plistlib.loads(payload or b""), None
        if isinstance(root, dict) and {"$top", "$objects"} <= root.keys():
            root, objects = root["$top"].get("root", root["$top"]), root["$objects"]
        return json.dumps(
            _to_plain_value(root, objects, Counter()), ensure_ascii=False, default=str
        )
    except (
        ValueError,
        TypeError,
        LookupError,
        AttributeError,
        ExpatError,
        RecursionError,
        MemoryError,
    ):
        return None


def _to_plain_value(value: Any, objects: list | None, mentions: Counter) -> Any:
    """Plain nested values. ``objects`` is the table that the references of a keyed archive point into."""
    value = _resolve_reference(value, objects)
    if isinstance(value, bytes):
        return f"<{len(value)} bytes>"
    if isinstance(value, dict | list) or (
        isinstance(value, str) and len(value) > _SHORT_STRING_LENGTH
    ):
        mentions[id(value)] += 1
        if mentions[id(value)] > _MAX_REFERENCE_EXPANSIONS:
            return REPEAT_PLACEHOLDER

    value = _contents(value)
    if isinstance(value, list):
        return [_to_plain_value(item, objects, mentions) for item in value]
    if not isinstance(value, dict):
        return (
            _to_plain_value(value, objects, mentions)
            if objects and isinstance(value, plistlib.UID)
            else value
        )
    # Plain fields go first and lists last, so that it is never a field that gets the mark.
    nesting = {
        key: {dict: 1, list: 2}.get(
            type(_contents(_resolve_reference(item, objects))), 0
        )
        for key, item in value.items()
    }
    unfolded = {
        key: _to_plain_value(value[key], objects, mentions)
        for key in sorted(value, key=nesting.get)
    }
    return {
        str(_to_plain_value(key, objects, mentions)): unfolded[key]
        for key in value
        if key != "$class"
    }


def _resolve_reference(value: Any, objects: list | None) -> Any:
    """What a reference points to. The first object of a keyed archive stands for null."""
    if objects is None or not isinstance(value, plistlib.UID):
        return value
    return objects[value.data] if value.data else None


def _contents(value: Any) -> Any:
    """What an archived dictionary, array, string or URL holds; any other value as it is."""
    if not isinstance(value, dict):
        return value
    if "NS.keys" in value:
        return dict(zip(value["NS.keys"], value["NS.objects"], strict=True))
    return next(
        (
            value[key]
            for key in ("NS.objects", "NS.string", "NS.relative")
            if key in value
        ),
        value,
    )
