"""Tests for text recovery, rich-text decoding and app payloads. The corrupt blobs are synthetic."""

import json
import plistlib
import re
from collections import Counter
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatstrata.functions.text import WHITESPACE
from chatstrata.operators import payloads, recovery
from chatstrata.operators import rich_text as rich
from chatstrata.plans import text as plans
from tests.support import (
    RICH_TEXT_HEADER,
    assert_same_rows,
    collect_in_message_order,
    make_rich_text_blob,
    assign_message_ids,
    rich_text,
    run_sql,
    table,
    collect_tuples,
    write_tables,
)

OBJECT_REPLACEMENT_CHAR = "\N{OBJECT REPLACEMENT CHARACTER}"

# Each case is (stored text, rich-text blob, payload, expected recovered text).
RECOVERY_CASES = [
    ("\t hi\n", None, None, "hi"),
    ("\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", None, None, None),
    (OBJECT_REPLACEMENT_CHAR, None, None, OBJECT_REPLACEMENT_CHAR),
    ("hi", make_rich_text_blob("a" * 30), b"p", "hi"),
    (None, make_rich_text_blob("a" * 20), None, None),
    (None, make_rich_text_blob("a" * 21), None, "a" * 21),
    (None, make_rich_text_blob("m" * 25, "z" * 25, "a" * 25), None, "m" * 25),
    (
        None,
        make_rich_text_blob("NS" + "x" * 40, "__kIM" + "x" * 40, "b" * 22),
        None,
        "b" * 22,
    ),
    (None, make_rich_text_blob("a" * 22 + "é" + "b" * 23), None, "b" * 23),
    (None, make_rich_text_blob("a" * 24 + "\n" + "b" * 23), None, "a" * 24),
    (None, make_rich_text_blob("short"), b"fallback", "fallback"),
    (
        None,
        make_rich_text_blob("a" * 21, marker="NSMutableAttributedString"),
        None,
        "a" * 21,
    ),
    (None, make_rich_text_blob("a" * 300_000), None, "a" * 300_000),
    (None, b"NSAttributedString", None, None),
    ("", b"\xff\xfe", " é ".encode(), " é "),
    (None, b"   ", b"p", "   "),
    (None, b"", b"p", "p"),
    (None, None, make_rich_text_blob(" " + "a" * 21), " " + "a" * 21),
    (None, None, b"\xed\xa0\x80", None),
    (None, None, None, None),
]


def make_messages_df(spark, column, values, **common_fields):
    return table(
        spark,
        "messages",
        assign_message_ids([{column: value, **common_fields} for value in values]),
    )


def test_whitespace_matches_python_isspace():
    assert list(WHITESPACE) == [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    ]


def test_recovery_uses_first_source_with_text(spark):
    rows = [
        dict(zip(("text", "attributedbody", "payload_data"), case, strict=False))
        for case in RECOVERY_CASES
    ]

    recovered_df = recovery.with_text(
        table(spark, "messages", assign_message_ids(rows))
    )

    assert collect_in_message_order(recovered_df, "extracted_text") == [
        case[-1] for case in RECOVERY_CASES
    ]


def test_recovery_falls_back_from_text_to_body_to_blobs(spark):
    rows = [
        (1, "text", "body", b"blob"),
        (2, " ", " body ", b"blob"),
        (3, None, "", b"blob"),
    ]
    recovered_df = recovery.with_text(
        spark.createDataFrame(rows, ["message_id", "text", "body", "attributedBody"])
    )

    assert collect_in_message_order(recovered_df, "extracted_text") == [
        "text",
        "body",
        "blob",
    ]
    assert collect_in_message_order(recovered_df, "text_source") == [
        "text",
        "body",
        "attributedbody",
    ]


BLOB_PIECES = st.one_of(
    st.binary(max_size=4),
    st.sampled_from(
        [
            RICH_TEXT_HEADER,
            b"NSAttributedString",
            b"NS",
            b"__kIM",
            b"x" * 20,
            b"\x81",
            b"\x82",
            b"\xe2\x82",
        ]
    ),
    st.text(max_size=25).map(str.encode),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    blobs=st.lists(
        st.lists(BLOB_PIECES, max_size=6).map(b"".join), min_size=60, max_size=60
    )
)
def test_decoding_arbitrary_bytes_matches_reference_sql(spark, tmp_path_factory, blobs):
    rows = [
        {"attributedbody": prefix + blob}
        for blob in blobs
        for prefix in (b"", RICH_TEXT_HEADER)
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("blobs"), {"messages": assign_message_ids(rows)}
    )

    assert_same_rows(
        plans.blob_text_recovery(spark, input_dir),
        run_sql(input_dir, "blob_text_recovery"),
    )
    assert_same_rows(
        plans.rich_text_decode(spark, input_dir), run_sql(input_dir, "rich_text_decode")
    )


def test_decoding_handles_all_length_prefix_sizes(spark):
    texts = ["", "hi", " two\nlines ", "привет 🎉", "x" * 127, "x" * 128, "é" * 40_000]

    decoded_df = rich.with_decoded_text(
        make_messages_df(
            spark, "attributedbody", [rich_text((text, {})) for text in texts]
        )
    )

    assert collect_in_message_order(decoded_df, "decoded_text") == texts


def test_decoding_reports_error_status_for_malformed_blobs(spark):
    cases = {
        make_rich_text_blob("no string class"): "no_string",
        b"NSAttributedString\x84\x01+\x02hiNSString": "no_string",
        RICH_TEXT_HEADER + b"\x80": "no_string",
        RICH_TEXT_HEADER: "truncated",
        RICH_TEXT_HEADER + b"\x81\x00": "truncated",
        RICH_TEXT_HEADER + b"\x03hi": "truncated",
        RICH_TEXT_HEADER + b"\x82\xff\xff\xff\xff": "truncated",
        RICH_TEXT_HEADER + b"\x01\xc3\xa9": "invalid",
        RICH_TEXT_HEADER + b"\x02hi": "ok",
    }

    decoded_df = rich.with_decoded_text(
        make_messages_df(spark, "attributedbody", cases)
    )

    assert collect_in_message_order(decoded_df, "status") == list(cases.values())


def test_attributes_map_to_their_text_spans(spark):
    mention = {"__kIMMentionAttributeName": "Ann"}
    link = {"__kIMLinkAttributeName": "https://example.org/a"}
    blobs = [
        rich_text(
            ("🎉 ", {}),
            ("Ann", mention),
            (" see ", {}),
            ("this", link),
            (", ", {}),
            ("Annie", mention),
        ),
        rich_text(
            (
                f"look {OBJECT_REPLACEMENT_CHAR}",
                {"__kIMFileTransferGUIDAttributeName": "F-1"},
            )
        ),
        rich_text(("no __kIMLinkAttributeName here", {})),
    ]

    assert_same_rows(
        rich.extract_attributes(make_messages_df(spark, "attributedbody", blobs)).drop(
            "archive_id", "blob_column"
        ),
        [
            (1, 1, "mention", "Ann", 3, "Ann", "Ann"),
            (1, 2, "link", "https://example.org/a", 11, "this", "this"),
            (1, 3, "mention", "Ann", 17, "Ann", "Annie"),
            (
                2,
                1,
                "attachment",
                "F-1",
                6,
                OBJECT_REPLACEMENT_CHAR,
                f"look {OBJECT_REPLACEMENT_CHAR}",
            ),
        ],
    )


def test_truncated_blobs_never_yield_partial_attributes(spark):
    blob = rich_text(
        ("go https://example.org", {"__kIMLinkAttributeName": "https://example.org"})
    )

    attributes_df = rich.extract_attributes(
        make_messages_df(
            spark, "attributedbody", [blob[:size] for size in range(len(blob) + 1)]
        )
    )

    assert set(collect_tuples(attributes_df.select("value", "span_start"))) == {
        ("https://example.org", 4)
    }


@pytest.mark.parametrize("unit", ["utf-16-le", "utf-32-le"])
@pytest.mark.parametrize("column", ["attributedbody", "payload_data"])
def test_run_lengths_support_utf16_and_utf32_code_units(spark, unit, column):
    mention = {"__kIMMentionAttributeName": "Ann"}
    blobs = [
        rich_text(("🙏🙏 ", {}), ("Ann", mention), (" hi", {}), unit=unit),
        rich_text(("hi ", {}), ("A🙏n", mention), ("Ann", mention), unit=unit),
        rich_text(("did Ann send it? 🙏", mention), unit=unit),
    ]

    attributes_df = rich.extract_attributes(
        make_messages_df(spark, column, blobs)
    ).filter(f"blob_column = '{column}'")

    assert_same_rows(
        attributes_df.select("message_id", "span_start", "span_text"),
        [(1, 4, "Ann"), (2, 4, "A🙏n"), (2, 7, "Ann"), (3, 5, "Ann")],
    )


def test_attributes_are_extracted_from_partially_corrupt_blobs(spark):
    link_key = "__kIMLinkAttributeName"
    mention_key = "__kIMMentionAttributeName"
    blob = rich_text(("here", {link_key: "url"}), ("Ann", {mention_key: "+155"}))
    blobs = [
        blob.replace(b"iI\x01\x04", b"iI\x01\x05"),
        blob.replace(b"url", b"\xffrl"),
        blob.replace(b"here", b"h\xffre"),
        rich_text(("x", {"other": link_key, link_key: mention_key, "last": "y"})),
    ]

    attributes_df = rich.extract_attributes(
        make_messages_df(spark, "attributedbody", blobs)
    )

    assert_same_rows(
        attributes_df.select("message_id", "value", "span_text"),
        [
            (message_id, value, None)
            for message_id in (1, 3)
            for value in ("url", "+155")
        ]
        + [(2, None, "here"), (2, "+155", "Ann"), (4, mention_key, "x")],
    )


@pytest.mark.parametrize("name", ["messages", "rich_messages"])
def test_extracts_all_attributes_from_valid_blobs_in_shared_dataset(
    spark, data_dir, name
):
    key_pattern = re.compile(
        rb"\x86\x92\x84\x96\x96.(%s)\x86\x92\x84\x96\x96"
        % "|".join(rich.ATTRIBUTE_KINDS).encode()
    )
    expected = Counter(
        (
            row["archive_id"],
            row["message_id"],
            column,
            rich.ATTRIBUTE_KINDS[key.decode()],
        )
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for column in ("attributedbody", "payload_data")
        if b"AttributedString" in (blob := row[column] or b"")
        and blob.endswith(b"\x86\x86\x86")
        for key in key_pattern.findall(blob)
    )

    actual = plans.rich_text_attributes(spark, data_dir, name).collect()

    assert expected and expected <= Counter((*row[:3], row.kind) for row in actual)
    assert (
        sum(row.span_start is None for row in actual)
        < 0.06 * len(actual)
        < 0.065 * expected.total()
    )


def plist(value):
    return plistlib.dumps(value, fmt=plistlib.FMT_BINARY)


def test_app_payloads_decode_to_readable_text(spark):
    preview = {"title": "Menu", "url": "https://example.org", "icon": b"\x00\x01"}
    payment = {"caption": "Rent", "detail": {"amount": 12, "note": "May"}}
    ref = plistlib.UID
    root = {"NS.keys": [ref(2), ref(3), ref(7)], "NS.objects": [ref(4), ref(5), ref(0)]}
    objects = [
        "$null",
        root,
        "title",
        "URL",
        "Menu",
        {"NS.relative": ref(6)},
        "https://example.org",
        "icon",
    ]
    keyed_archive = {
        "$archiver": "NSKeyedArchiver",
        "$top": {"root": ref(1)},
        "$objects": objects,
    }
    fallback = "[App Message: com.example.pay]"
    cases = {
        plist(preview): ("plist", "link_preview", "Menu - https://example.org"),
        plistlib.dumps(preview): (
            "plist",
            "link_preview",
            "Menu - https://example.org",
        ),
        plist(keyed_archive): ("plist", "link_preview", "Menu - https://example.org"),
        plist([{"Title": {"title": "Menu"}, "votes": 2**63}]): (
            "plist",
            "poll",
            "Menu",
        ),
        plistlib.dumps(preview)[:-9]: ("opaque", "unknown", fallback),
        plist(payment): ("plist", "payment", "Rent - amount 12 - May"),
        plist({"move": [1, b"abc"]}): ("plist", "card", '{"move": [1, "<3 bytes>"]}'),
        b'{"question": "Tea?", "votes": 3}': ("json", "poll", "Tea? - 3 votes"),
        b'{"question": "cut': ("text", "text", '{"question": "cut'),
        make_rich_text_blob("a rich text inside a payload"): (
            "rich_text",
            "text",
            "a rich text inside a payload",
        ),
        plist({"title": "cut short"})[:-9]: ("opaque", "unknown", fallback),
        b"\xff\x00": ("opaque", "unknown", fallback),
        b"": ("empty", "unknown", fallback),
        None: ("empty", "unknown", fallback),
    }

    decoded_df = payloads.decode_payloads(
        make_messages_df(
            spark, "payload_data", cases, balloon_bundle_id="com.example.pay"
        )
    )

    result_df = decoded_df.orderBy("message_id").select(
        "payload_format", "content_type", "readable_text"
    )
    assert collect_tuples(result_df) == list(cases.values())


@pytest.mark.parametrize("levels", [60, 0])
def test_cyclic_or_exponentially_expanding_payloads_keep_fields_with_bounded_output(
    spark, levels
):
    nested = ["leaf"]
    for _ in range(levels):
        nested = [nested, nested]
    if not levels:
        nested.append(nested)

    note = "long " * 2000
    payload = plist(
        {"a": [note] * 5000, "b": nested, "detail": {"note": note}, "title": "Menu"}
    )

    row = payloads.decode_payloads(
        make_messages_df(spark, "payload_data", [payload], balloon_bundle_id="app")
    ).first()

    assert (row.payload_format, row.title, row.note) == ("plist", "Menu", note)
    assert len(row.fields_json) < 10 * len(payload)


@pytest.mark.parametrize("name", ["messages", "rich_messages"])
def test_decodes_all_valid_payloads_in_shared_dataset(spark, data_dir, name):
    decoded_by_key = {
        row[:2]: row
        for row in plans.app_payload_decode(spark, data_dir, name).collect()
    }

    app_messages = [
        row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        if row["balloon_bundle_id"]
    ]
    assert len(decoded_by_key) == len(app_messages) > 0
    for message in app_messages:
        payload, row = (
            message["payload_data"] or b"",
            decoded_by_key[message["archive_id"], message["message_id"]],
        )
        assert (row.payload_bytes, row.signature or "") == (
            len(payload),
            payload[:8].hex().upper(),
        )
        try:
            value = (
                json.loads(payload)
                if payload.startswith(b'{"')
                else plistlib.loads(payload)
            )
        except (ValueError, ExpatError):
            continue
        assert (
            row.payload_format in ("plist", "json")
            and "$objects" not in row.fields_json
        )
        if "$objects" in value:
            assert (row.url is not None) >= (
                "url" in value["$objects"] and "source" not in value["$objects"]
            )
        elif isinstance(value, dict):
            assert all(
                row[key] == value[key]
                for key in ("title", "url")
                if isinstance(value.get(key), str)
            )
