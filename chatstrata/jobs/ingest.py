"""Ingest raw archive files into Parquet tables."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives, build_archive_filter
from chatstrata.functions.basics import or_zero
from chatstrata.operators.snapshots import log_effects
from chatstrata.scaling.joins import broadcast_if_small
from chatstrata.schemas import ARCHIVE_KEY, TABLES
from chatstrata.session import run_concurrently
from chatstrata.sinks.scratch import materialize, materialize_and_count, scratch_scope
from chatstrata.sinks.store import Commit, Store
from chatstrata.sources.archive_files import scan_files

REPORT = "ingest_report"
QUARANTINE = "quarantine"
LOG_EFFECTS = "log_effects"

# Maps each ingested table to its row count column in the report.
ROW_COUNTS = {
    "messages": "message_rows",
    "handles": "handle_rows",
    "chats": "chat_rows",
    "chat_handle_join": "chat_handle_rows",
    "chat_message_join": "chat_message_rows",
}


@dataclass(frozen=True)
class IngestResult:
    """The archive tables and report rows written by a single commit."""

    archives: Archives
    report: DataFrame


def ingest(files: DataFrame, store: Store) -> DataFrame:
    """Ingest new files and return the report for all files processed so far.

    The store can then be used as the data folder for any other job. Each file is ingested atomically, including
    transactions committed in its write-ahead log. Rejected files go to the ``quarantine`` table with a reason.
    """
    with store.commit("ingest") as commit:
        ingest_into_commit(files, commit)
    return store.read_current(REPORT, ARCHIVE_KEY)


def ingest_live(files: DataFrame, store: Store) -> DataFrame:
    """Ingest databases copied while in use and return the per-message changes from their write-ahead logs.

    The changes are saved in the ``log_effects`` table and show what reading only the main files would miss.
    """
    with scratch_scope(store.spark), store.commit("ingest") as commit:
        new_files = _filter_new_files(files, store)
        ingested = _ingest_new_files(new_files, commit)
        accepted = ingested.report.filter(F.col("status") == "ok")
        pre_wal_messages = scan_files(new_files, with_log=False).archives.messages
        commit.append(
            LOG_EFFECTS,
            log_effects(pre_wal_messages, ingested.archives.messages, accepted),
        )
    return store.read(LOG_EFFECTS)


def ingest_into_commit(files: DataFrame, commit: Commit) -> IngestResult:
    """Ingest the new files in ``files`` as part of an existing commit."""
    with scratch_scope(commit.store.spark):
        return _ingest_new_files(_filter_new_files(files, commit.store), commit)


def _ingest_new_files(files: DataFrame, commit: Commit) -> IngestResult:
    scan_result = scan_files(files)
    is_ok = F.col("status") == "ok"
    tables = {
        # Sort by archive and ID to enable file skipping for jobs that read only a few archives.
        **{
            name: df.orderBy(df.columns[:2])
            for name, df in scan_result.archives.tables().items()
        },
        "archive_list": scan_result.verdicts.filter(is_ok).to(TABLES["archive_list"]),
        QUARANTINE: scan_result.verdicts.filter(~is_ok),
    }
    written_tables = run_concurrently(
        commit.store.spark,
        *(partial(commit.append, name, df) for name, df in tables.items())
    )
    archives = Archives(*written_tables[: len(ROW_COUNTS)])
    return IngestResult(
        archives,
        commit.upsert(REPORT, _report(scan_result.verdicts, archives), ARCHIVE_KEY),
    )


def _filter_new_files(files: DataFrame, store: Store) -> DataFrame:
    """Exclude already ingested archives and rejected copies. A newer copy of a rejected archive is retried.

    Only IDs and copy times are compared, so the contents of excluded files are never opened or shuffled.
    """
    if not store.has_table(REPORT):
        return files
    incoming = materialize(files.select("archive_id", "copied_at"))
    existing = build_archive_filter(incoming)(store.read_current(REPORT, ARCHIVE_KEY))
    is_processed = (existing["status"] == "ok") | (
        existing["copied_at"] >= incoming["copied_at"]
    )
    pending = incoming.join(
        existing,
        (incoming["archive_id"] == existing["archive_id"]) & is_processed,
        "left_anti",
    )
    pending, count = materialize_and_count(pending.select(ARCHIVE_KEY))
    return build_archive_filter(pending)(files).join(
        broadcast_if_small(pending, count), ARCHIVE_KEY, "left_semi"
    )


def _report(validation_results: DataFrame, archives: Archives) -> DataFrame:
    tagged_tables = [
        table.select("archive_id", F.lit(name).alias("table"))
        for name, table in archives.tables().items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_tables)
        .groupBy(ARCHIVE_KEY)
        .agg(
            *(
                F.count_if(F.col("table") == table).alias(name)
                for table, name in ROW_COUNTS.items()
            )
        )
    )
    return validation_results.join(counts, ARCHIVE_KEY, "left").select(
        "archive_id",
        "source_path",
        "copied_at",
        "status",
        *map(or_zero, ROW_COUNTS.values()),
        "detail"
    )
