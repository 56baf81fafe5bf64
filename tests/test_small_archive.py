"""Operator tests on one archive of eleven synthetic messages, with hand-computed expected results."""

from datetime import datetime

import pytest

from chatstrata.operators import contacts, diagnostics, export, links, search, timeline
from chatstrata.sources.tables import read_archives
from tests.support import (
    NEW_YEAR_NS,
    SECOND,
    make_rich_text_blob,
    assign_message_ids,
    table,
    collect_tuples,
    write_tables,
)

MESSAGES = [
    {"text": "hello", "date": NEW_YEAR_NS + SECOND, "is_from_me": 1},
    {
        "attributedbody": make_rich_text_blob("See you at the station at noon"),
        "date": NEW_YEAR_NS + 2 * SECOND,
    },
    {"date": NEW_YEAR_NS + 3 * SECOND, "cache_has_attachments": 1},
    {
        "text": "",
        "date": 0,
        "balloon_bundle_id": "com.example.game",
        "payload_data": b"\xff\xfe\x00",
    },
    {"text": "   "},
    {"text": 'say "hi", ok', "date": NEW_YEAR_NS + 6 * SECOND},
    {
        "date": NEW_YEAR_NS + 6 * SECOND,
        "associated_message_type": 2000,
        "is_from_me": 1,
    },
    {"text": "sms", "date": NEW_YEAR_NS + 8 * SECOND},
    {"text": "salut", "date": NEW_YEAR_NS + 9 * SECOND},
    {"text": "lost chat", "date": NEW_YEAR_NS + 10 * SECOND},
    {"text": "orphan", "date": NEW_YEAR_NS + 11 * SECOND},
]
HANDLES = [
    {"handle_id": 1, "id": "+15550100001", "uncanonicalized_id": "(555) 010-0001"},
    {"handle_id": 2, "id": "Ann@Example.com"},
    {"handle_id": 3, "id": "+15550100001"},
    {"handle_id": 4, "id": "École@example.com"},
    {"handle_id": 5, "id": "nochat@example.com"},
    {"handle_id": 6, "id": "quiet@example.com"},
]
# Chat 99 and message 404 do not exist.
MEMBERS = {10: [1], 20: [1, 2], 30: [3], 40: [4], 50: [6], 99: [2]}
PLACEMENTS = {10: [1, 2, 3, 4, 5, 404], 20: [3, 6, 7], 30: [8], 40: [9], 99: [10]}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    tables = {
        "messages": assign_message_ids(MESSAGES),
        "handles": HANDLES,
        "chats": [{"chat_id": chat_id} for chat_id in (10, 20, 30, 40, 50)],
        "chat_handle_join": [
            {"chat_id": chat_id, "handle_id": handle_id}
            for chat_id, ids in MEMBERS.items()
            for handle_id in ids
        ],
        "chat_message_join": [
            {"chat_id": chat_id, "message_id": message_id}
            for chat_id, ids in PLACEMENTS.items()
            for message_id in ids
        ],
    }
    return read_archives(spark, write_tables(tmp_path_factory.mktemp("small"), tables))


def collect_handle_rows(df, handle_id, *columns):
    return collect_tuples(
        df.filter(df["handle_id"] == handle_id).orderBy("seq").select(*columns)
    )


def collect_message_ids(df, handle_id):
    return [
        message_id for (message_id,) in collect_handle_rows(df, handle_id, "message_id")
    ]


def test_profile_counts_stored_content(archives):
    profile_df = diagnostics.profile_content(archives.messages, archives.chats.limit(1))

    assert collect_tuples(profile_df) == [("a", 11, 7, 3, 1, 1, 1, 7)]


def test_path_coverage_and_distinct_message_counts_differ(archives):
    assert links.paths(archives).count() == 13
    assert links.compute_contact_coverage(archives).count() == 17
    assert links.get_contact_messages(archives, archives.messages).count() == 12


def test_contacts_are_ranked_by_path_count_then_handle_id(archives):
    ranked_df = (
        contacts.get_top_contacts(archives)
        .orderBy("rank")
        .select("handle_id", *contacts.STAT_COLUMNS)
    )

    assert collect_tuples(ranked_df) == [
        (1, 8, 3, NEW_YEAR_NS + 6 * SECOND),
        (2, 3, 1, NEW_YEAR_NS + 6 * SECOND),
        (3, 1, 1, NEW_YEAR_NS + 8 * SECOND),
        (4, 1, 1, NEW_YEAR_NS + 9 * SECOND),
    ]


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, 0), (2, 2), (5000, 4), (-1, 4), (None, 4)]
)
def test_contact_limit(archives, limit, expected):
    assert contacts.get_top_contacts(archives, limit).count() == expected


def test_search_ignores_only_ascii_case_and_supports_wildcards(spark, archives):
    expected = {
        "aNN": [2],
        "a_n": [2],
        "(555)": [1],
        "5550100001": [1, 3],
        "example": [2, 4],
        "École": [4],
        "école": [],
        "%": [1, 2, 3, 4],
    }
    terms = list(expected)
    rows = [
        {"request_id": request_id, "term": term}
        for request_id, term in enumerate(terms)
    ]
    requests_df = table(spark, "search_requests", rows)

    actual = {term: [] for term in terms}
    for hit in search.search_contacts(archives, requests_df).orderBy("rank").collect():
        actual[terms[hit["request_id"]]].append(hit["handle_id"])
    assert actual == expected


def test_timeline_is_sorted_formatted_and_deduplicated(archives):
    timeline_df = timeline.build_timelines(archives)

    assert collect_handle_rows(
        timeline_df, 1, "message_id", "readable_date", "sender", "display_text"
    ) == [
        (5, "Unknown", "+15550100001", "[No text content]"),
        (4, "Unknown", "+15550100001", "[App Message: com.example.game]"),
        (1, "2024-01-01 00:00:01", "Me", "hello"),
        (2, "2024-01-01 00:00:02", "+15550100001", "See you at the station at noon"),
        (3, "2024-01-01 00:00:03", "+15550100001", "[Attachment]"),
        (6, "2024-01-01 00:00:06", "+15550100001", 'say "hi", ok'),
        (7, "2024-01-01 00:00:06", "Me", "[Reaction/Effect]"),
    ]
    assert collect_handle_rows(timeline_df, 2, "message_id", "sender") == [
        (3, "Ann@Example.com"),
        (6, "Ann@Example.com"),
        (7, "Me"),
    ]


@pytest.mark.parametrize(("limit", "expected"), [(2, 2), (5000, 7), (0, 7), (-1, 7)])
def test_timeline_limit_applies_only_when_positive(archives, limit, expected):
    assert (
        collect_message_ids(timeline.build_timelines(archives, limit), 1)
        == [5, 4, 1, 2, 3, 6, 7][:expected]
    )


def test_timeline_uses_requested_time_zone(archives):
    timeline_df = timeline.build_timelines(archives, zone="America/New_York")

    assert collect_handle_rows(timeline_df, 3, "readable_date") == [
        ("2023-12-31 19:00:08",)
    ]


def test_operators_can_be_restricted_to_contacts_or_archives(archives):
    filtered_archives = archives.only_contacts(archives.handles.filter("handle_id = 2"))

    assert collect_tuples(diagnostics.recovery_summary(filtered_archives)) == [
        ("a", 2, 3, 1, 1, 0, 1, 0)
    ]
    assert links.paths(archives.only_archives(["other"])).count() == 0


@pytest.mark.parametrize(
    ("limit", "expected"), [(10, 5), (3, 3), (0, 0), (-1, 5), (None, 5)]
)
def test_empty_message_report_has_one_row_per_path(archives, limit, expected):
    assert (
        collect_message_ids(diagnostics.empty_message_report(archives, limit), 1)
        == [4, 2, 3, 3, 7][:expected]
    )


def test_export_fills_in_missing_values(archives):
    export_df = export.export_rows(timeline.build_timelines(archives))

    assert collect_handle_rows(export_df, 1, *export_df.columns[3:])[:2] == [
        ("Unknown", "+15550100001", "[No text content]", "Unknown", "No", "Text"),
        (
            "Unknown",
            "+15550100001",
            "[App Message: com.example.game]",
            "Unknown",
            "No",
            "com.example.game",
        ),
    ]


def test_export_plan_flags_file_name_collisions(archives):
    planned_df = export.plan_export_files(
        archives, datetime(2025, 3, 4, 5, 6, 7)
    ).orderBy("handle_id")

    assert collect_tuples(
        planned_df.select("file_name", "record_count", "name_collides")
    ) == [
        ("messages_15550100001_20250304_050607.csv", 7, True),
        ("messages_AnnExamplecom_20250304_050607.csv", 3, False),
        ("messages_15550100001_20250304_050607.csv", 1, True),
        ("messages_Écoleexamplecom_20250304_050607.csv", 1, False),
    ]
