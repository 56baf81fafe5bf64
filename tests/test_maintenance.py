"""Test the output tables and idempotency of the maintenance jobs."""

from chatstrata.jobs import maintenance
from chatstrata.operators import updates
from chatstrata.operators.contacts import contact_stats
from chatstrata.operators.recovery import DATE_COLUMNS
from chatstrata.schemas import CONTACT_KEY, MESSAGE_KEY
from chatstrata.sources.tables import read_archives, read_table
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_repair_writes_every_message_and_changes_only_dates(spark, awkward_dir, store):
    messages = read_table(spark, awkward_dir, "messages")

    changed_df = maintenance.repair_dates(messages, store).select(messages.columns)

    repaired_df = store.read("messages")
    assert_same_rows(repaired_df.drop(*DATE_COLUMNS), messages.drop(*DATE_COLUMNS))
    assert_same_rows(repaired_df.exceptAll(messages), changed_df)


def test_snapshot_merge_preserves_all_columns_and_is_deterministic(
    spark, awkward_dir, store
):
    messages = read_table(spark, awkward_dir, "messages")
    snapshots = read_table(spark, awkward_dir, "archive_list")

    merged_df = maintenance.merge_snapshots(messages, snapshots, store)
    maintenance.merge_snapshots(messages.repartition(3), snapshots, store)

    assert_same_rows(
        merged_df.select(messages.columns),
        messages.join(merged_df, MESSAGE_KEY, "left_semi"),
    )
    assert_same_rows(store.read("merged_messages"), merged_df)


def test_upsert_quarantines_invalid_updates_and_is_idempotent(
    spark, awkward_dir, store
):
    change_feed = read_table(spark, awkward_dir, "message_updates")

    first_run = maintenance.upsert_messages(
        read_table(spark, awkward_dir, "messages"), change_feed, store
    )
    second_run = maintenance.upsert_messages(store.read("messages"), change_feed, store)

    assert_same_rows(first_run, run_sql(awkward_dir, "updated_messages"))
    assert_same_rows(second_run, first_run)
    distinct_updates = collect_tuples(
        run_sql(awkward_dir, "distinct_updates").select(
            ["update_id", "message_id", "is_valid"]
        )
    )
    assert_same_rows(
        store.read("quarantine").select("update_id", "reason"),
        [
            (
                update_id,
                "missing_message_id" if message_id is None else "unknown_change_kind",
            )
            for update_id, message_id, is_valid in distinct_updates
            if not is_valid
        ],
    )


def test_refreshed_statistics_match_full_recompute(spark, awkward_dir, store):
    archives = read_archives(spark, awkward_dir)
    change_feed = read_table(spark, awkward_dir, "message_updates")

    first_run = maintenance.refresh_contact_stats(archives, change_feed, store)
    second_run = maintenance.refresh_contact_stats(archives, change_feed, store)

    assert (first_run.isEmpty(), second_run.isEmpty()) == (False, True)
    assert_same_rows(
        store.read_current(maintenance.CONTACT_STATS, CONTACT_KEY),
        contact_stats(
            updates.apply_to_archives(archives, updates.get_latest_updates(change_feed))
        ),
    )
