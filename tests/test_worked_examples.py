"""Edge-case tests for each query, using small synthetic datasets with hand-computed expected results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from chatstrata.jobs.export import TRANSCRIPT_MANIFEST
from chatstrata.plans import get_query_registry
from chatstrata.schemas import ARCHIVE_TABLES
from tests.support import (
    NEW_YEAR_NS,
    SECOND,
    assert_same_rows,
    assign_message_ids,
    rich_text,
    collect_tuples,
    write_tables,
)

HOUR = 3600 * SECOND
DAY = 24 * HOUR
ARCHIVE_COPIES = [
    {"archive_id": archive_id, "owner_id": 1, "copied_at": datetime(2025, 1, day)}
    for archive_id, day in [("z", 1), ("b", 2), ("a", 2)]
]
COPIED_MESSAGES = [
    {"archive_id": archive_id, "message_id": message_id, "guid": guid, "text": text}
    for archive_id, message_id, guid, text in [
        ("z", 1, "kept", "hi"),
        ("z", 2, "lost", "bye"),
        ("z", 3, None, "nameless"),
        ("a", 2, "kept", " hi "),
        ("b", 8, "kept", "hey"),
        ("b", 9, "kept", "twice"),
        ("b", 1, "new", None),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner whose tables default to one contact and one direct chat containing all messages."""

    def run_query(query_name, messages, *query_args, **table_overrides):
        messages = [
            {"chat_id": 1, **message} for message in assign_message_ids(messages)
        ]
        default_tables = dict.fromkeys(
            ["handles", "chats", "chat_handle_join"], [{"chat_id": 1, "handle_id": 1}]
        )
        default_tables |= {"messages": messages, "chat_message_join": messages}
        data_dir = write_tables(tmp_path / "data", default_tables | table_overrides)
        return get_query_registry()[query_name](spark, data_dir, *query_args)

    return run_query


def make_chat_link_rows(column, *pairs):
    return [{"chat_id": chat_id, column: linked_id} for chat_id, linked_id in pairs]


def test_gap_of_exactly_one_hour_continues_session(run):
    dates = [NEW_YEAR_NS, NEW_YEAR_NS + HOUR, NEW_YEAR_NS + 2 * HOUR + 1, 0]

    result_df = run(
        "conversation_sessions",
        [{"date": date, "is_from_me": i} for i, date in enumerate(dates)],
    )

    assert_same_rows(
        result_df,
        [
            ("a", 1, 1, *dates[:2], 2, 1, False),
            ("a", 1, 2, dates[2], dates[2], 1, 1, True),
        ],
    )


def test_reply_latency_uses_nearest_rank_percentiles(run):
    exchanges = [
        ({"date": 100 * delay}, {"date": 101 * delay, "is_from_me": 1})
        for delay in range(1, 12)
    ]

    result_df = run(
        "reply_latency", [message for exchange in exchanges for message in exchange]
    )

    assert_same_rows(
        result_df, [("a", 1, "me", 11, 6, 10, 11), ("a", 1, "them", 10, 94, 98, 99)]
    )


def test_longest_streak_breaks_ties_by_earliest_start(run):
    result_df = run(
        "contact_streaks",
        [{"date": NEW_YEAR_NS + day * DAY} for day in (0, 2, 3, 3, 7, 8)],
    )

    assert collect_tuples(result_df) == [("a", 1, 5, 2, "2024-01-03", 3, "2024-01-09")]


def test_monthly_change_treats_inactive_previous_month_as_zero(run):
    dates = [
        NEW_YEAR_NS - 1,
        NEW_YEAR_NS - 1,
        NEW_YEAR_NS - SECOND,
        NEW_YEAR_NS + 60 * DAY,
    ]

    result_df = run("contact_monthly_activity", [{"date": date} for date in dates])

    # A timestamp one nanosecond before midnight rounds up to the new year.
    assert_same_rows(
        result_df.select("month", "running_count", "monthly_change"),
        [("2023-12", 1, 1), ("2024-01", 3, 1), ("2024-03", 4, 1)],
    )


def test_local_hours_follow_daylight_saving(run):
    messages = [
        {"date": NEW_YEAR_NS},
        {"date": NEW_YEAR_NS + 182 * DAY, "is_from_me": -1},
    ]

    result_df = run(
        "local_hour_activity",
        messages,
        archive_list=[{"time_zone": "America/New_York"}],
    )

    assert_same_rows(result_df, [("a", 7, 19, 0, 1, 0.5), ("a", 7, 20, 1, 0, 0.5)])


def test_snapshot_merge_breaks_ties_by_archive_id(run):
    assert_same_rows(
        run("snapshot_merge", COPIED_MESSAGES, archive_list=ARCHIVE_COPIES).drop(
            "owner_id", "date"
        ),
        [
            ("b", 8, "kept", "hey", 3, True),
            ("b", 1, "new", None, 1, True),
            ("z", 2, "lost", "bye", 1, False),
            ("z", 3, None, "nameless", 1, False),
        ],
    )


def test_snapshot_diff_ignores_surrounding_whitespace_and_null_guids(run):
    assert_same_rows(
        run("snapshot_diff", COPIED_MESSAGES, archive_list=ARCHIVE_COPIES),
        [
            (1, "z", "a", "lost", "removed", "bye", None),
            (1, "a", "b", "kept", "edited", "hi", "hey"),
            (1, "a", "b", "new", "added", None, None),
        ],
    )


def test_one_broken_link_can_fail_multiple_integrity_checks(run):
    result_df = run(
        "link_integrity_audit",
        [{}],
        chat_handle_join=make_chat_link_rows(
            "handle_id", (None, None), (None, None), (9, 1)
        ),
        chat_message_join=make_chat_link_rows("message_id", (1, 1), (1, 1), (1, 5)),
    )

    assert dict(collect_tuples(result_df.drop("archive_id"))) == {
        "member_without_chat": 3,
        "member_without_handle": 2,
        "repeated_member": 1,
        "placement_without_message": 1,
        "repeated_placement": 1,
        "chat_without_member": 1,
        "handle_without_chat": 1,
    }


def test_date_quality_audit_classifies_boundary_values(run):
    dates = [
        None,
        0,
        -1,
        4_000_000_000,
        NEW_YEAR_NS + 1,
        NEW_YEAR_NS,
        NEW_YEAR_NS - HOUR,
        NEW_YEAR_NS - HOUR - 1,
    ]
    archives = [{"copied_at": datetime(2024, 1, 1)}]

    result_df = run(
        "date_quality_audit", [{"date": date} for date in dates], archive_list=archives
    )

    assert_same_rows(
        result_df.select("date_class", "message_count", "late_count"),
        [
            ("missing", 2, 0),
            ("negative", 1, 0),
            ("seconds", 1, 0),
            ("future", 1, 0),
            ("plausible", 3, 1),
        ],
    )


def test_counts_only_latest_reaction_per_sender(run):
    events = [
        (1, 2000),
        (1, 3000),
        (2, 2000),
        (2, 2001),
        (3, 3001),
        (3, 2001),
        (None, 2002),
        (None, 2003),
    ]
    reactions = [
        {
            "handle_id": handle_id,
            "associated_message_type": reaction_type,
            "associated_message_guid": "p:0/g",
        }
        for handle_id, reaction_type in events
    ]

    result_df = run(
        "reaction_tally",
        [{"guid": "g", "text": "news"}, {"guid": "g", "text": "again"}, *reactions],
    )

    assert_same_rows(
        result_df, [("a", "g", 2001, 2, 1, "news"), ("a", "g", 2003, 1, 1, "news")]
    )


def test_chat_summary_ignores_duplicate_and_orphaned_links(run):
    result_df = run(
        "chat_summary",
        [
            {"text": "hi", "date": 5, "is_from_me": 2},
            {"date": -1, "cache_has_attachments": 1},
        ],
        chats=[{"chat_id": 1, "display_name": ""}, {"chat_id": 2}],
        chat_handle_join=make_chat_link_rows("handle_id", (1, 1), (1, 1), (1, 9)),
        chat_message_join=make_chat_link_rows(
            "message_id", (1, 1), (1, 1), (1, 2), (2, 9)
        ),
    )

    assert_same_rows(
        result_df,
        [("a", 1, "", 1, 2, 1, 1, 1, 5, 5), ("a", 2, None, 0, 0, 0, 0, 0, None, None)],
    )


def test_top_words_include_words_used_by_exactly_half_of_contacts(run):
    direct_chats = [{"chat_id": i, "handle_id": i} for i in (1, 2)]
    messages = [{"text": "Hi TEA tea, Éa éa"}, {"text": "hi 42", "chat_id": 2}]

    result_df = run(
        "contact_top_words",
        messages,
        handles=direct_chats,
        chats=direct_chats,
        chat_handle_join=direct_chats,
    )

    assert_same_rows(
        result_df.select("handle_id", "rank", "word", "occurrences"),
        [(1, 1, "tea", 2), (1, 2, "Éa", 1), (1, 3, "éa", 1), (2, 1, "42", 1)],
    )


def test_shared_links_are_grouped_by_normalized_host(run):
    messages = [
        {
            "text": "HTTP://WWW.Example.org./a https://example.org:80 http://...",
            "date": 0,
        }
    ]

    result_df = run(
        "shared_link_hosts",
        [*messages, {"text": "https://www.www.example.org", "date": 7}],
    )

    assert_same_rows(
        result_df, [("example.org", 2, 1, 1, None), ("www.example.org", 1, 1, 1, 7)]
    )


def test_mentions_use_most_frequent_name_per_address(run):
    def make_mention_message(*pairs):
        return {
            "attributedbody": rich_text(
                *((name, {"__kIMMentionAttributeName": addr}) for name, addr in pairs)
            )
        }

    result_df = run(
        "mentioned_contacts",
        [make_mention_message(("Annie", "+1 555"), ("Ann", "1555"), ("?", ""))],
        rich_messages=assign_message_ids(
            [make_mention_message(("@Annie ", "+1555"), ("", "Bo@example.com"))]
        ),
        handles=[{"handle_id": handle_id, "id": "+1555"} for handle_id in (4, 3)],
    )

    assert_same_rows(
        result_df,
        [("a", "1555", 3, "Annie", 3), ("a", "bo@example.com", 1, None, None)],
    )


def test_links_are_classified_as_plain_labelled_or_disguised(run):
    texts = ["HTTP://example.org", "click here", "", "https://bank.example"]
    blob = rich_text(
        *(
            (text, {"__kIMLinkAttributeName": "https://www.example.org/a"})
            for text in texts
        )
    )

    assert_same_rows(
        run("link_targets", [{"payload_data": blob}]), [("example.org", 1, 2, 1, 1)]
    )


def test_history_skips_unchanged_text_and_keeps_zero_duration_versions(run):
    changes = [
        (1, "put", "old "),
        (2, "put", "new"),
        (2, "delete", None),
        (3, "put", None),
        (4, "PUT", "ignored"),
    ]
    change_feed = [
        {
            "update_id": update_id,
            "message_id": 1,
            "change_kind": change_kind,
            "text": text,
        }
        | {"captured_at": datetime(1970, 1, 1, microsecond=captured_at_us)}
        for update_id, (captured_at_us, change_kind, text) in enumerate(changes)
    ]

    result_df = run(
        "message_text_history", [{"text": "old"}], message_updates=change_feed * 2
    )

    assert_same_rows(
        result_df.drop("archive_id", "message_id"),
        [
            (1, False, "old", None, 2),
            (2, False, "new", 2, 2),
            (3, True, None, 2, 3),
            (4, False, None, 3, None),
        ],
    )


def test_transcript_export_resolves_senders_and_preserves_special_characters(
    run, store
):
    special_chars = 'a "b\\\r\n\x00\x85\u2028 🎉'
    messages = [
        {
            "guid": "g",
            "attributedbody": rich_text((special_chars, {})),
            "date": NEW_YEAR_NS,
            "handle_id": 2,
        },
        {"text": "yes", "reply_to_guid": "g", "date": NEW_YEAR_NS, "is_from_me": 1},
        {
            "associated_message_type": 2000,
            "associated_message_guid": "bp:g",
            "handle_id": 404,
        },
    ]
    handles = [
        {"handle_id": 1, "id": "ann@example.com"},
        {"handle_id": 2, "id": "left@example.com"},
    ]

    result_df = run("chat_json_export", messages, store.folder.uri, handles=handles)

    (manifest_row,) = store.read(TRANSCRIPT_MANIFEST).collect()
    records = [
        json.loads(line)
        for line in Path(manifest_row.file_path).read_bytes().splitlines()
    ]
    assert [list(record.values())[2:] for record in records] == [
        [1, 3, "Unknown", None, "[Reaction/Effect]", None, []],
        [
            2,
            1,
            "2024-01-01 00:00:00",
            "left@example.com",
            special_chars,
            None,
            [{"type": 2000, "count": 1}],
        ],
        [3, 2, "2024-01-01 00:00:00", "Me", "yes", 1, []],
    ]
    assert all(list(record) == result_df.columns for record in records)
    assert (manifest_row.record_count, manifest_row.members) == (
        3,
        [(1, "ann@example.com")],
    )
    assert collect_tuples(
        result_df.filter("seq = 2").select("message", "reactions")
    ) == [(special_chars, "2000:1")]


def test_erasure_deletes_contact_direct_chats_and_messages_and_retains_other_rows(
    run, store
):
    # Chat 1 is direct, chat 2 is a group and chat 3 has no members; chat 9, handle 9 and message 9 do not exist.
    tables = {
        "watch_terms": [
            {"term_kind": "address", "term": term}
            for term in ("+1 555", "1555", "-", None)
        ],
        "handles": [
            {"handle_id": 1, "id": "x", "uncanonicalized_id": "(1) 555"},
            {"handle_id": 2, "id": "?"},
        ],
        "chats": [{"chat_id": chat_id} for chat_id in (1, 2, 3)],
        "chat_handle_join": make_chat_link_rows(
            "handle_id", (1, 1), (1, 9), (2, 1), (2, 2), (2, 2), (None, None)
        ),
        "chat_message_join": make_chat_link_rows(
            "message_id", (1, 1), (9, 1), (1, 2), (3, 2), (2, 3), (2, 4), (1, 9), (9, 9)
        ),
    }

    report_df = run(
        "contact_erasure",
        [{}, {}, {"handle_id": 1}, {"text": "+1 555"}],
        store.folder.uri,
        **tables,
    )

    retained_rows = {
        "handles": [(2,)],
        "chats": [(2,), (3,)],
        "messages": [(2,), (4,)],
        "chat_handle_join": [(2, 2), (2, 2), (None, None)],
        "chat_message_join": [(3, 2), (2, 4), (9, 9)],
    }
    for table, rows in retained_rows.items():
        assert store.read(table).schema == ARCHIVE_TABLES[table]
        assert_same_rows(
            store.read(table).select(ARCHIVE_TABLES[table].names[1 : 1 + len(rows[0])]),
            rows,
        )
    erased_counts = zip(retained_rows.items(), [1, 1, 2, 3, 5], strict=True)
    assert_same_rows(
        report_df,
        [("a", table, len(rows), count) for (table, rows), count in erased_counts],
    )
    assert_same_rows(store.read("erased_messages"), [("a", 1), ("a", 3)])
