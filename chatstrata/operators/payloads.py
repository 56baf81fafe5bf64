"""Decode app message payloads into readable content."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.basics import is_non_empty
from chatstrata.functions.content import placeholder
from chatstrata.functions.plists import is_plist, plist_to_json
from chatstrata.functions.text import blob_text, is_rich_text
from chatstrata.schemas import MESSAGE_KEY

_SIGNATURE_BYTES = 8


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Return one row per app message with its decoded payload.

    ``payload_format`` is ``plist`` (binary, XML or a keyed archive), ``json``, ``rich_text``, ``text``, ``opaque``
    or ``empty``, and ``fields_json`` holds the full structured payload. ``content_type`` is inferred from the fields:
    ``link_preview``, ``poll``, ``payment``, ``card`` (other structured data), ``text`` or ``unknown``.
    ``readable_text`` is a one-line summary that falls back to the message's placeholder. Opaque payloads still
    report their size, and their leading bytes in hex as ``signature``. Only property lists go through a Python UDF.
    """
    payload = F.col("payload_data")
    app_messages = messages.filter(is_non_empty("balloon_bundle_id")).select(
        *MESSAGE_KEY,
        F.col("balloon_bundle_id").alias("app"),
        payload,
        placeholder().alias("placeholder"),
    )
    is_json = F.col("text").rlike(r"^\s*[\[{]") & F.try_parse_json("text").isNotNull()
    plists = app_messages.filter(is_plist(payload)).withColumn(
        "fields_json", plist_to_json(payload)
    )
    non_plists = app_messages.filter(~is_plist(payload)).withColumn(
        "text", blob_text(payload)
    )
    non_plists = non_plists.withColumn("fields_json", F.when(is_json, F.col("text")))
    decoded = (
        non_plists.unionByName(plists, allowMissingColumns=True)
        .withColumn(
            "payload_bytes", F.coalesce(F.length(payload), F.lit(0)).cast("long")
        )
        .withColumn("top", _parse_json_entries(F.col("fields_json")))
        .withColumn(
            "all",
            F.concat(_parse_json_entries(_get_first_field("top", "detail")), "top"),
        )
    )

    payload_format = (
        F.when(F.col("payload_bytes") == 0, "empty")
        .when(
            F.col("fields_json").isNotNull(),
            F.when(is_plist(payload), "plist").otherwise("json"),
        )
        .when(is_rich_text(payload), "rich_text")
        .when(F.col("text").isNotNull(), "text")
        .otherwise("opaque")
    )
    fields = {
        "title": _unwrap_scalar(
            _get_first_field("top", "title", "question", "caption")
        ),
        "url": _unwrap_scalar(_get_first_field("top", "url")),
        "amount": _unwrap_scalar(_get_first_field("all", "amount")).try_cast("double"),
        "note": _unwrap_scalar(_get_first_field("all", "note")),
        "votes": _unwrap_scalar(_get_first_field("top", "votes")).try_cast("long"),
    }
    content_type = (
        F.when(F.col("url").isNotNull(), "link_preview")
        .when(_get_first_field("top", "votes", "question").isNotNull(), "poll")
        .when(F.col("amount").isNotNull() & F.col("app").rlike("(?i)pay"), "payment")
        .when(F.col("fields_json").isNotNull(), "card")
        .when(F.col("text").isNotNull(), "text")
        .otherwise("unknown")
    )
    summary = F.concat_ws(
        " - ",
        "title",
        "url",
        F.concat(F.lit("amount "), _unwrap_scalar(_get_first_field("all", "amount"))),
        "note",
        F.concat(F.col("votes").cast("string"), F.lit(" votes")),
    )
    return decoded.withColumns(fields).select(
        *MESSAGE_KEY,
        "app",
        payload_format.alias("payload_format"),
        "payload_bytes",
        F.hex(F.substring(payload, 1, _SIGNATURE_BYTES)).alias("signature"),
        content_type.alias("content_type"),
        *fields,
        "fields_json",
        F.coalesce(
            F.nullif(summary, F.lit("")), "fields_json", "text", "placeholder"
        ).alias("readable_text"),
    )


def _parse_json_entries(json: Column) -> Column:
    """Parse a JSON object or array of objects into key-value entries. Nested values remain JSON strings."""
    json_array = F.when(json.rlike(r"^\s*\["), json).otherwise(
        F.concat(F.lit("["), json, F.lit("]"))
    )
    objects = F.array_compact(F.from_json(json_array, "array<map<string, string>>"))
    return F.coalesce(F.flatten(F.transform(objects, F.map_entries)), F.array())


def _get_first_field(entries_column: str, *keys: str) -> Column:
    """Return the value of the first of ``keys`` found in the entries, ignoring the case of entry keys."""

    def filter_by_key(key: str) -> Column:
        return F.filter(entries_column, lambda entry: F.lower(entry["key"]) == key)

    return F.get(reduce(F.concat, map(filter_by_key, keys)), 0)["value"]


def _unwrap_scalar(value: Column) -> Column:
    """Return the first value of an app-specific wrapper object, or the value itself if it is not wrapped."""
    return F.coalesce(
        F.when(value.startswith("{"), F.get(_parse_json_entries(value), 0)["value"]),
        value,
    )
