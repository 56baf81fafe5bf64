"""Test the physical plans of the core queries: column pruning, predicate pushdown, shuffles and joins."""

import re

import pytest

from chatstrata.archives import MAX_LISTED_ARCHIVES
from chatstrata.operators import links
from chatstrata.operators.search import search_contacts
from chatstrata.plans import get_query_registry
from chatstrata.schemas import CONTACT_KEY, MESSAGE_KEY
from chatstrata.sources.tables import read_archives
from tests.support import assert_same_rows, table

QUERIES = get_query_registry()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "text_recovery",
        "rich_text_decode",
        "timestamp_normalization",
        "keyword_search",
        "contact_filter",
    ],
)
def test_row_level_queries_have_no_shuffle_join_or_python_udf(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["contact_search", "contact_timeline", "empty_message_report", "keyword_search"],
)
def test_scaled_out_plans_have_only_equi_joins_and_no_single_partition(
    scaled_out, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](scaled_out, awkward_dir))

    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_timelines_never_shuffle_blobs(scaled_out, awkward_dir, plan_of):
    plan = plan_of(QUERIES["contact_timeline"](scaled_out, awkward_dir))

    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert "extracted_text" in shuffle_inputs
    assert not re.search("attributedbody|payload_data|guid", shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "unread"),
    [("contact_stats", "attributedbody"), ("timeline_order", "text")],
)
def test_scans_prune_unused_columns(spark, data_dir, plan_of, name, unread):
    schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(QUERIES[name](spark, data_dir)))
    )

    assert "date" in schemas and unread not in schemas


@pytest.mark.parametrize("count", [1, 5000])
def test_single_archive_requests_push_filter_down_to_every_scan(
    spark, data_dir, plan_of, count
):
    rows = [
        {"request_id": i, "archive_id": "wanted", "term": "555"} for i in range(count)
    ]

    hits = search_contacts(
        read_archives(spark, data_dir), table(spark, "search_requests", rows)
    )

    filters = re.findall("PushedFilters: .*", plan_of(hits))
    assert len(filters) == 5 and all(
        "EqualTo(archive_id,wanted)" in pushed for pushed in filters
    )


def test_archive_filter_applies_above_in_list_limit(scaled_out, awkward_dir):
    archive_ids = scaled_out.range(MAX_LISTED_ARCHIVES + 5).selectExpr(
        "if(id = 0, 'hot', string(id)) AS archive_id"
    )
    archives = read_archives(scaled_out, awkward_dir)

    assert_same_rows(
        archives.narrowed_to(archive_ids).messages,
        archives.only_archives(["hot"]).messages,
    )


def test_contact_filter_prunes_messages_without_shuffling_them(
    scaled_out, data_dir, plan_of
):
    archives = read_archives(scaled_out, data_dir)
    selected_contacts = archives.handles.filter("handle_id % 40 = 7")
    required_keys = (
        links.paths(archives)
        .join(selected_contacts, CONTACT_KEY)
        .select(MESSAGE_KEY)
        .distinct()
    )

    messages = archives.only_contacts(selected_contacts).messages

    assert required_keys.exceptAll(messages.select(MESSAGE_KEY)).isEmpty()
    assert 0 < messages.count() < archives.messages.count() / 4
    assert "attributedbody" not in " ".join(
        re.findall(r"Exchange\nInput .*", plan_of(messages))
    )
