"""Command-line interface. Each command prints its first result rows; commands that write save full results to OUTPUT."""

import argparse
import inspect
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatstrata.archives import Archives
from chatstrata.jobs import export, ingest, maintenance, reports
from chatstrata.operators import diagnostics, search, timeline
from chatstrata.operators.contacts import DEFAULT_HIT_LIMIT
from chatstrata.plans import get_query_registry
from chatstrata.session import build_session
from chatstrata.sinks.scratch import materialize, scratch_scope
from chatstrata.sinks.store import Store
from chatstrata.sources.archive_files import find_archive_files
from chatstrata.sources.tables import read_archives

_ARGUMENTS = {
    "input": {
        "help": "an SQLite archive, a folder of them, or a data folder with an archive_files table"
    },
    "data": {"help": "a data folder: Parquet tables, or the OUTPUT of ingest"},
    "output": {"help": "the folder to write to; created if absent"},
    "term": {
        "help": "a piece of an address, in which %% is any run of characters and _ any one"
    },
    "address": {
        "nargs": "+",
        "help": "a whole phone number or email address, in any spelling",
    },
    "--length": {
        "type": int,
        "default": timeline.PREVIEW_LENGTH,
        "help": "messages to show (default: %(default)s)",
    },
    "--term": {"help": "a piece of the address of the contact to export"},
    "--selection": {
        "type": int,
        "default": 1,
        "help": "which match to take, counted from the busiest (default: 1)",
    },
    "--limit": {
        "type": int,
        "default": DEFAULT_HIT_LIMIT,
        "help": "matches per archive (default: %(default)s)",
    },
    "--archive": {"action": "append", "help": "use only this archive; can be repeated"},
    "--zone": {
        "default": "UTC",
        "help": "the time zone in which dates are written (default: %(default)s)",
    },
    "--pattern": {
        "default": "*.db",
        "help": "which files of a folder are archives (default: %(default)s)",
    },
    "--output": {
        "help": "the folder for the query's tables and for its result, as the table 'result'"
    },
}


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Validate raw archive files and land their tables."""
    return ingest.ingest(
        find_archive_files(spark, arguments.input, arguments.pattern),
        Store(spark, arguments.output),
    )


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """List the busiest contacts that match a term in each archive."""
    archives = _load_archives(spark, arguments)
    hits = search.search_contacts(
        archives, _build_requests(archives, arguments.term), arguments.limit
    )
    return hits.drop("request_id").orderBy("archive_id", "rank")


def _run_preview(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the first messages of one matching contact per archive, without writing anything."""
    return timeline.build_previews(
        _load_selected_contacts(spark, arguments), arguments.length, arguments.zone
    ).orderBy("archive_id", "seq")


def _run_empty(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the earliest messages without stored text of one matching contact per archive."""
    return diagnostics.empty_message_report(
        _load_selected_contacts(spark, arguments)
    ).orderBy("archive_id", "seq")


def _run_analyze(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Report how readable the busiest match in each archive is, with diagnostics of its empty messages."""
    archives = _load_archives(spark, arguments)
    requests = _build_requests(archives, arguments.term)
    return reports.analyze_contacts(
        archives, requests, Store(spark, arguments.output)
    ).drop("request_id")


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Export one matching contact per archive as CSV or, without --term, every contact."""
    archives = _load_archives(spark, arguments)
    store = Store(spark, arguments.output)
    options = export.ExportOptions(zone=arguments.zone)
    if arguments.term is None:
        manifest = export.export_all(archives, store, options)
    else:
        requests = _build_requests(archives, arguments.term, arguments.selection)
        manifest = export.export_requested(archives, requests, store, options)
    return manifest.select(
        "archive_id", "contact_identifier", "record_count", "file_path"
    )


def _run_export_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Export one matching contact straight from each raw archive file, by default the busiest."""
    files = find_archive_files(spark, arguments.input, arguments.pattern)
    store = Store(spark, arguments.output)
    options = export.ExportOptions(zone=arguments.zone)
    manifest = export.export_from_files(
        files, arguments.term or "", arguments.selection, store, options
    )
    return store.read(export.ARCHIVE_REPORT).join(
        manifest.select("archive_id", "file_path"), "archive_id", "left"
    )


def _run_transcripts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Export every chat as a JSON Lines transcript with true authors, replies and reactions."""
    manifest = export.export_transcripts(
        _load_archives(spark, arguments), Store(spark, arguments.output), arguments.zone
    )
    return manifest.select(
        "archive_id", "chat_id", "display_name", "record_count", "file_path"
    )


def _run_erase(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write a copy of all archives without the people at these addresses."""
    terms = spark.createDataFrame(pa.table({"term": arguments.address}))
    return maintenance.erase_contacts(
        read_archives(spark, arguments.data), terms, Store(spark, arguments.output)
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    query = get_query_registry()[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, arguments.data, arguments.output)
        if accepts_output_dir
        else query(spark, arguments.data)
    )
    if not arguments.output:
        return result
    with Store(spark, arguments.output).commit("result") as commit:
        return commit.replace("result", result)


def _load_archives(spark: SparkSession, arguments: argparse.Namespace) -> Archives:
    archives = read_archives(spark, arguments.data)
    return archives.only_archives(arguments.archive) if arguments.archive else archives


def _load_selected_contacts(
    spark: SparkSession, arguments: argparse.Namespace
) -> Archives:
    archives = _load_archives(spark, arguments)
    requests = _build_requests(archives, arguments.term, arguments.selection)
    return archives.only_contacts(
        materialize(search.select_contacts(archives, requests))
    )


def _build_requests(archives: Archives, term: str, selection: int = 1) -> DataFrame:
    return search.build_search_requests(
        archives.handles.select("archive_id").distinct(), term, selection
    )


_COMMANDS = {
    "ingest": (_run_ingest, ["input", "output", "--pattern"]),
    "search": (_run_search, ["data", "term", "--limit", "--archive"]),
    "preview": (
        _run_preview,
        ["data", "term", "--selection", "--length", "--zone", "--archive"],
    ),
    "empty": (_run_empty, ["data", "term", "--selection", "--archive"]),
    "analyze": (_run_analyze, ["data", "term", "output", "--archive"]),
    "export": (
        _run_export,
        ["data", "output", "--term", "--selection", "--zone", "--archive"],
    ),
    "export-files": (
        _run_export_files,
        ["input", "output", "--term", "--selection", "--zone", "--pattern"],
    ),
    "transcripts": (_run_transcripts, ["data", "output", "--zone", "--archive"]),
    "erase": (_run_erase, ["data", "output", "address"]),
    "query": (_run_query, ["name", "data", "--output"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatstrata", description="Search, audit and export message archives."
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(required=True)
    queries = get_query_registry()
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    argument_specs = {
        **_ARGUMENTS,
        "name": {
            "choices": queries,
            "metavar": "name",
            "help": "one of the queries below",
        },
    }

    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=query_help if handler is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if an input does not exist."""
    arguments = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(arguments.log_level)
    try:
        with scratch_scope(spark):
            arguments.run(spark, arguments).show(arguments.rows, truncate=False)
    except FileNotFoundError as error:
        print(f"chatstrata: {error}", file=sys.stderr)
        return 1
    return 0
