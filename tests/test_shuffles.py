"""Tests for the shuffle counts and shuffled columns of expensive queries, and their results on edge-case rows.

All addresses and messages are synthetic.
"""

import re

import pytest

from chatstrata.operators import threads
from chatstrata.plans import exports, keywords, links
from chatstrata.sources.tables import read_table
from tests.support import (
    NEW_YEAR_NS,
    assert_same_rows,
    assign_message_ids,
    run_sql,
    write_tables,
)


@pytest.fixture
def shuffles_of(capsys, monkeypatch, spark):
    """Return a function listing the input columns of each shuffle a query plans, including for intermediate writes."""
    df_class = type(spark.range(0))
    original_write = df_class.write

    def explain_and_write(df):
        df.explain("formatted")
        return original_write.fget(df)

    def get_shuffle_columns(query, *args):
        with monkeypatch.context() as patch:
            patch.setattr(df_class, "write", property(explain_and_write))
            query(*args).explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def make_pair_rows(first_column, second_column, *pairs):
    return [
        {first_column: first_value, second_column: second_value}
        for first_value, second_value in pairs
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write tables with duplicate links and dangling or null foreign keys.

    Chat 3 is a group chat, chat 9 does not exist, and message 2 belongs to two chats.
    """
    chat_handles = [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (9, 2),
        (1, None),
        (None, 1),
        (1, 8),
    ]
    chat_messages = [
        (1, 1),
        (1, 1),
        (1, 2),
        (3, 2),
        (2, 3),
        (4, 4),
        (5, 5),
        (5, 6),
        (9, 1),
        (1, None),
        (None, 3),
        (2, 8),
    ]
    messages = [
        {"text": "Tea tea all", "guid": "twice", "handle_id": 1, "date": NEW_YEAR_NS},
        {"text": "cake all", "guid": "twice", "handle_id": 3, "reply_to_guid": "twice"},
        {"text": "all jam", "handle_id": 2, "is_from_me": 1, "reply_to_guid": "gone"},
        {"text": "tea", "guid": "unnamed", "handle_id": 8},
        {
            "handle_id": 5,
            "associated_message_type": 2000,
            "associated_message_guid": "p:0/twice",
        },
        {"text": ""},
    ]
    tables = {
        "handles": make_pair_rows(
            "handle_id", "id", (1, "ann"), (2, "b,b"), (3, None), (4, "dee"), (5, "eve")
        ),
        "chats": [{"chat_id": chat_id} for chat_id in range(1, 6)],
        "chat_handle_join": make_pair_rows("chat_id", "handle_id", *chat_handles),
        "chat_message_join": make_pair_rows("chat_id", "message_id", *chat_messages),
        "messages": assign_message_ids(messages),
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


def test_top_words_shuffles_word_column_four_times(scaled_out, odd_dir, shuffles_of):
    shuffles = shuffles_of(keywords.contact_top_words, scaled_out, odd_dir)

    assert sum("word" in columns for columns in shuffles) == 4


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_top_words_deduplicates_messages_and_omits_contacts_without_words(
    request, odd_dir, session
):
    result_df = keywords.contact_top_words(request.getfixturevalue(session), odd_dir)

    assert_same_rows(
        result_df.drop("archive_id"),
        [
            (1, 1, "tea", 2, 2),
            (1, 2, "cake", 1, 2),
            (2, 1, "jam", 1, 1),
            (3, 1, "cake", 1, 2),
            (4, 1, "tea", 1, 2),
        ],
    )


def test_transcripts_are_numbered_and_written_after_one_shuffle_by_chat(
    spark, odd_dir, shuffles_of
):
    shuffles = shuffles_of(exports.chat_json_export, spark, odd_dir)

    assert sum({"chat_id", "date"} <= columns for columns in shuffles) == 1
    assert not any("record" in columns for columns in shuffles)


def test_referenced_guid_resolves_to_first_matching_message(spark, odd_dir):
    referenced_df = threads.find_referenced_messages(
        read_table(spark, odd_dir, "messages")
    )

    assert_same_rows(referenced_df.select("guid", "message_id"), [("twice", 1)])


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_transcripts_keep_messages_with_unknown_authors_parents_and_dates(
    request, odd_dir, session
):
    result_df = exports.chat_json_export(request.getfixturevalue(session), odd_dir)

    assert_same_rows(
        result_df.drop("archive_id"),
        [
            (1, 1, 2, "Unknown", None, "cake all", 1, ""),
            (1, 2, 1, "2024-01-01 00:00:00", "ann", "Tea tea all", None, "2000:1"),
            (2, 1, 3, "Unknown", "Me", "all jam", None, ""),
            (3, 1, 2, "Unknown", None, "cake all", 1, ""),
            (4, 1, 4, "Unknown", None, "tea", None, ""),
            (5, 1, 5, "Unknown", "eve", "[Reaction/Effect]", None, ""),
            (5, 2, 6, "Unknown", None, "[No text content]", None, ""),
        ],
    )


def test_csv_export_shuffles_contact_message_pairs_once_and_no_serialized_records(
    scaled_out, odd_dir, shuffles_of
):
    shuffles = shuffles_of(exports.csv_export, scaled_out, odd_dir)

    pair_shuffles = [
        columns for columns in shuffles if {"handle_id", "message_id"} <= columns
    ]
    assert sum("date" not in columns for columns in pair_shuffles) == 1
    assert not any("record" in columns for columns in shuffles)


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_duplicate_links_increase_path_count_but_not_record_count(
    request, odd_dir, session
):
    session = request.getfixturevalue(session)

    messages_df = links.distinct_messages(session, odd_dir)
    files_df = exports.csv_export(session, odd_dir)

    assert_same_rows(
        messages_df.drop("archive_id"),
        [(1, 1, 4), (1, 2, 3), (2, 3, 1), (3, 2, 1), (4, 4, 1), (5, 5, 1), (5, 6, 1)],
    )
    assert_same_rows(files_df.drop("file_path"), run_sql(odd_dir, "file_measures"))
