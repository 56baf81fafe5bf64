"""A small set of input tables that is dense with edge cases. Everything in it is made up for the tests.

One archive, chat, contact, date and updated message are hot. Ids recur across archives and exceed 32 bits;
join rows repeat, dangle and hold nulls; blobs are cut short; replies form a long chain and cycles.
"""

import plistlib
import random
from datetime import datetime, timedelta

from tests.support import (
    NEW_YEAR_NS,
    RICH_TEXT_HEADER,
    SECOND,
    Rows,
    make_rich_text_blob,
    rich_text,
    make_sqlite_file,
)

HOUR = 3600 * SECOND
ARCHIVES = ["hot", "copy-1", "copy-2", "Odd/../Name é", "unlisted"]
HANDLE_IDS = [0, *range(1, 14), 2**33]
CHAT_IDS = [*range(1, 10), 2**34]

ADDRESSES = [
    "+15550100001",
    "+1 (555) 010-0001",
    "+15550100002",
    "+15550100003",
    "Ann@Example.com",
    "ann@example.com",
    "École@example.com",
    "école@example.com",
    "a_b%c\\d",
    "line\nbreak",
    'Say, "Hi" ',
    "🎉party",
    "+++",
    "",
    None,
]
# Every archive knows these two, and one of them is an owner, so the graph has a triangle whatever the seed.
COMMON_CONTACTS = {2: "Ann@Example.com", 3: "+15550100003"}
TEXTS = [
    "hello",
    "Hello HELLO hello",
    "  padded\t\n",
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    "aaaa aaa",
    "CAFÉ café",
    "\N{OBJECT REPLACEMENT CHARACTER}",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    'say "hi", ok',
    "one\r\ntwo\nthree\rfour",
    "🎉 100% c:\\ dinner?",
    "привет 你好 ½",
    "nul\x00inside",
    "[Attachment]",
    "see HTTPS://WWW.Example.org./a http://...",
    "http://a.examplehttp://b.example https://www. http://example.org",
    "",
    "",
    None,
    None,
    None,
    None,
    None,
    None,
]
BLOBS = [
    b"",
    b"   ",
    b"\xff\xfe\x00",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    " é ".encode(),
    b"x" * 199,
    b"\xff" * 200,
    make_rich_text_blob("short"),
    make_rich_text_blob("m" * 25, "z" * 25),
    make_rich_text_blob("NS" + "x" * 30, "a \\x41 \"quoted\" 'run' here"),
    rich_text(("hi", {})),
    rich_text(("", {})),
    rich_text(("hello from a rich text", {})),
    rich_text(("a longer text whose length byte is printable", {})),
    rich_text(("résumé attached, " * 9, {})),
    rich_text(("cut short before its end is reached", {}))[:80],
    RICH_TEXT_HEADER,
    RICH_TEXT_HEADER + b"\x81\x05",
    RICH_TEXT_HEADER + b"\x80x",
    RICH_TEXT_HEADER + b"\x82\xff\xff\xff\xff",
    RICH_TEXT_HEADER + b"\x02\xff\xfe",
    plistlib.dumps({"url": "https://example.org"}, fmt=plistlib.FMT_BINARY),
    b'{"question": "tea?", "votes": 2}',
]
EDGE_CASE_DATES = [
    None,
    0,
    -1,
    -500,
    1,
    700_000_000,
    4_000_000_000,
    4_000_000_001,
    -978_307_200 * SECOND,
    NEW_YEAR_NS - 1,
    2**63 - 1,
    NEW_YEAR_NS + 1658 * HOUR + 1800 * SECOND,
]
SEARCH_TERMS = [
    None,
    "",
    "%",
    "_",
    "____%____",
    "aNN",
    "a_n",
    "(555)",
    "5550100001",
    "555%1",
    "example",
    "École",
    "école",
    "\\",
    "b%c\\",
    "e_b",
    "_party",
    "+++",
    ".",
    " ",
    '"hi"',
    "nobody",
]
PHRASES = [
    "hello",
    "HELLO",
    "aa",
    "café",
    "CAFÉ",
    "100%",
    "c:\\",
    "🎉",
    "two\nthree",
    "rich text",
    "attachment",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """The rows of every input table."""
    chance = random.Random(seed)
    tables: dict[str, Rows] = {
        "archive_list": _build_archive_list(),
        "archive_files": _build_archive_files(),
        "search_requests": _generate_search_requests(chance),
        "watch_terms": _build_watch_terms(),
        "message_updates": _generate_message_updates(chance),
    }
    for archive_id in ARCHIVES:
        for name, rows in _generate_archive(
            chance, 500 if archive_id == "hot" else 120
        ).items():
            tables.setdefault(name, []).extend(
                {**row, "archive_id": archive_id} for row in rows
            )
    for rows in tables.values():
        chance.shuffle(rows)
    return tables


def _generate_message_content(chance: random.Random, message_id: int) -> dict:
    pick = chance.choice
    some_guid = f"guid-{chance.randrange(40)}"
    date = NEW_YEAR_NS + pick(
        [
            0,
            chance.randrange(40) * HOUR + pick([0, 0, 1]),
            chance.randrange(300) * 24 * HOUR,
        ]
    )
    return {
        "guid": pick([f"guid-{message_id}"] * 12 + [some_guid, None]),
        "text": pick(TEXTS),
        "attributedbody": pick([None, pick(BLOBS)]),
        "payload_data": pick([None, None, pick(BLOBS)]),
        "date": pick([date, date, date, pick(EDGE_CASE_DATES)]),
        "date_read": pick([date + chance.randrange(HOUR), pick(EDGE_CASE_DATES)]),
        "date_delivered": pick([date, date + SECOND, pick(EDGE_CASE_DATES)]),
        "is_from_me": pick([0, 0, 0, 1, 1, 2, -1, None]),
        "service": pick(["IM", "IM", "SMS", "sms", "Unknown", "", None]),
        "account": pick(["e:owner@example.com", None]),
        "subject": pick(["hello", None]),
        "cache_has_attachments": pick([0, 0, 0, 0, 1, -1, None]),
        "balloon_bundle_id": pick(
            [None, None, None, "", " ", "com.example.game", "com.example.Game", "a,%s"]
        ),
        "associated_message_type": pick([0, 0, None, -1, 2000, 2000, 2005, 2006, 3000]),
        "message_summary_info": pick([None, b"", b"\x01\xab"]),
        "associated_message_guid": pick(["", "p:0/", "bp:"])
        + pick(["guid-1", "guid-2", some_guid, "gone", ""]),
        "reply_to_guid": pick(
            [None, None, some_guid, f"guid-{message_id}", "gone", ""]
        ),
        "handle_id": pick([*HANDLE_IDS, 404, None]),
    }


def _generate_archive(chance: random.Random, size: int) -> dict[str, Rows]:
    pick = chance.choice
    message_ids = [*range(1, size), 2**35]
    messages = [
        {"message_id": message_id, **_generate_message_content(chance, message_id)}
        for message_id in message_ids
    ]
    for step, message in enumerate(messages[200:400]):
        message.update(guid=f"chain-{step}", reply_to_guid=f"chain-{step - 1}")
    members = [(1, 1), (1, 1), (2, 1), (2, 2), (2, 3), (None, None), (None, None)]
    members += [
        (pick([*CHAT_IDS[2:], 99, None]), pick([*HANDLE_IDS, 404, None]))
        for _ in range(14)
    ]
    used_chats = [1] * 9 + [*CHAT_IDS[:-2], 2**34, 99, None]
    placements = [
        (pick(used_chats), pick([*message_ids, 9999, None])) for _ in messages * 2
    ]
    return {
        "messages": messages,
        "handles": [
            {
                "handle_id": handle_id,
                "id": COMMON_CONTACTS.get(handle_id, pick(ADDRESSES)),
                "uncanonicalized_id": pick(
                    [None] * 8 + [pick(ADDRESSES), f"({chance.randrange(9)}) 555"]
                ),
                "service": pick(["IM", "SMS", "", None]),
                "person_centric_id": pick([None] * 9 + ["", "", "card"]),
            }
            for handle_id in HANDLE_IDS
        ],
        "chats": [
            {"chat_id": chat_id, "display_name": pick([None, "", "Team"])}
            for chat_id in CHAT_IDS
        ],
        "chat_handle_join": [
            {"chat_id": chat_id, "handle_id": handle_id}
            for chat_id, handle_id in members
        ],
        "chat_message_join": [
            {"chat_id": chat_id, "message_id": message_id}
            for chat_id, message_id in placements
        ],
        "message_labels": [
            {"message_id": pick(message_ids), "is_junk": pick([True, False, None])}
            for _ in messages
        ],
    }


def _build_archive_list() -> Rows:
    names = ("archive_id", "owner_id", "owner_address", "copied_at", "time_zone")
    rows = [
        ("hot", 1, "+1 555 010 0002", datetime(2024, 6, 1), "America/New_York"),
        ("copy-1", 1, "+15550100002", datetime(2024, 3, 10, 2, 30), "Asia/Kathmandu"),
        ("copy-2", 1, None, datetime(2024, 6, 1), "europe/berlin"),
        ("empty", 1, "+15550100002", datetime(2023, 1, 1), None),
        ("Odd/../Name é", 2, "ANN@example.com", datetime(2024, 1, 1), "+01:00"),
        ("wiped", 2, "ann@example.com", datetime(9999, 1, 1), "UTC"),
        *(
            (f"blank-{month}", 1, None, datetime(2024, month, 1), None)
            for month in (1, 2, 7, 8, 9)
        ),
    ]
    return [dict(zip(names, row, strict=True)) for row in rows]


def _build_archive_files() -> Rows:
    contents = [
        make_sqlite_file(),
        make_sqlite_file(),
        None,
        b"not a database",
        make_sqlite_file("DROP TABLE chat;"),
    ]
    found = {"source_path": "/in/a.db", "copied_at": datetime(2025, 1, 1)}
    return [
        {**found, "archive_id": f"file-{place}", "content": content}
        for place, content in enumerate(contents)
    ]


def _generate_search_requests(chance: random.Random) -> Rows:
    asked = [("hot", term) for term in SEARCH_TERMS * 2]
    asked += [
        (archive_id, term)
        for archive_id in [*ARCHIVES, "empty", None]
        for term in ("", "example")
    ]
    return [
        {
            "request_id": request_id,
            "archive_id": archive_id,
            "term": term,
            "selection": chance.choice([None, None, 1, 1, 1, 2, 0, -1, 2**40]),
            "message_limit": chance.choice(
                [None, 0, -1, 1, 5, 255, 256, 257, 2**63 - 1]
            ),
        }
        for request_id, (archive_id, term) in enumerate(asked)
    ]


def _build_watch_terms() -> Rows:
    terms = [("contact", term) for term in SEARCH_TERMS] + [
        ("text", term) for term in PHRASES
    ]
    terms += [
        ("address", "+1 555-010-0003"),
        ("address", "nobody"),
        ("address", None),
        (None, "a"),
        ("Text", "a"),
    ]
    return [
        {"term_id": term_id, "term_kind": kind, "term": term}
        for term_id, (kind, term) in enumerate(terms)
    ]


def _generate_message_updates(chance: random.Random) -> Rows:
    pick = chance.choice
    # The day on which the scaled-out session's own time zone skips an hour.
    start = datetime(2025, 3, 9)
    updates = [
        {
            "update_id": update_id,
            "archive_id": pick(["hot", "hot", "hot", *ARCHIVES, "unknown"]),
            "message_id": pick(
                [
                    7,
                    7,
                    7,
                    7,
                    7,
                    chance.randrange(1, 600),
                    chance.randrange(1, 30),
                    pick([8, None]),
                ]
            ),
            "captured_at": start
            + timedelta(
                minutes=30 * chance.randrange(90), microseconds=pick([0, 0, 1])
            ),
            "change_kind": pick(["put"] * 8 + ["delete", "delete", "PUT", "", None]),
            "chat_id": pick([1, 1, 1, 2, 3, 99, None]),
            **_generate_message_content(chance, update_id),
        }
        for update_id in range(300)
    ]
    return updates + chance.sample(updates, 40)
