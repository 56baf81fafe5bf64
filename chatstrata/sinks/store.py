"""A Parquet table store with atomic multi-table commits.

Each job run or streaming micro-batch writes to a new numbered directory and then publishes it with a
commit marker::

    output/000001-run/messages.parquet          full table snapshot
    output/000001-run/_PUBLISHED
    output/000002-batch-7/messages.changes      rows appended or upserted since the snapshot
    output/000019-batch-24/inbox.since-3        compacted changes from commits 3 to 19

Readers ignore directories without the marker, so a job can fail at any point and be rerun safely. Nothing is
overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatstrata.scaling.ranking import first_per_group
from chatstrata.sinks.folders import HadoopPath

_COMMIT_GLOB = "[0-9]*-*"
_COMMIT_MARKER = "_PUBLISHED"
_WHOLE = "parquet"
_CHANGES = "changes"
_SINCE = "since-"
_VERSION, _REMOVED = "_version", "_removed"

# Maximum number of parts in a table that is looked up by key. Above this, the newest parts are compacted.
MAX_PENDING_UPSERTS = 16


class Store:
    """A directory of tables that are replaced, appended to or upserted through commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._remembered: list[str] | None = None

    def as_sole_writer(self) -> Store:
        """Return a copy that caches the directory listing and updates it on commit, for jobs that commit often."""
        store = Store(self.spark, self.folder.uri)
        store._remembered = self._contents()
        return store

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Open a commit whose writes are published atomically if the block exits without an error."""
        number = max(map(_parse_commit_number, self._contents()), default=0) + 1
        name = f"{number:06d}-{label}"
        yield Commit(self, number, self.folder / name)
        (self.folder / name / _COMMIT_MARKER).touch()
        if self._remembered is not None:
            self._remembered += self.folder.find(f"{name}/*")

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label was published."""
        return any(
            path.partition("-")[2] == f"{label}/{_COMMIT_MARKER}"
            for path in self._contents()
        )

    def has_table(self, table: str) -> bool:
        """Return whether any published commit wrote to the table."""
        return bool(self.parts(table))

    def parts(self, table: str) -> list[str]:
        """Return the paths of the table's latest snapshot and the changes published after it."""
        contents = set(self._contents())
        match_part = re.compile(
            rf"([^/]+)/{re.escape(table)}\.(?:{_WHOLE}|{_CHANGES}|{_SINCE}\d+)"
        ).fullmatch
        published_paths = [
            match[0]
            for match in map(match_part, contents)
            if match and f"{match[1]}/{_COMMIT_MARKER}" in contents
        ]
        parts: list[str] = []
        for path in sorted(
            published_paths,
            key=lambda path: (_parse_commit_number(path), -_get_first_commit(path)),
        ):
            while parts and _parse_commit_number(parts[-1]) >= _get_first_commit(path):
                parts.pop()
            parts.append(path)
        return [f"{self.folder.uri}/{path}" for path in parts]

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table written with ``replace`` or ``append``."""
        parts = self.parts(table)
        if not parts:
            raise FileNotFoundError(f"no table '{table}' in {self.folder.uri}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def read_current(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key from an upserted table, excluding deleted keys."""
        df = self.read(table)
        df = _get_latest_versions(df, keys) if len(self.parts(table)) > 1 else df
        return df.filter(~F.col(_REMOVED)).drop(_VERSION, _REMOVED)

    def _contents(self) -> list[str]:
        return (
            self.folder.find(f"{_COMMIT_GLOB}/*")
            if self._remembered is None
            else self._remembered
        )


class Commit:
    """The writes of a single run or micro-batch. Each table can be written only once per commit."""

    def __init__(self, store: Store, number: int, folder: HadoopPath):
        self.store = store
        self.number = number
        self.folder = folder

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table with a full snapshot and return the written rows."""
        return self._write(f"{table}.{_WHOLE}", rows)

    def append(
        self, table: str, rows: DataFrame, lookup_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Append to the table and return the written rows.

        With ``lookup_keys``, the table is kept in a few sorted parts to enable data skipping on those keys.
        """
        if lookup_keys:
            return self._append_sorted(table, rows, lookup_keys, lambda df: df)
        return self._write(f"{table}.{_CHANGES}", rows)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert one row per key and delete the non-overlapping keys in ``removed``. Return the upserted rows."""
        changes_df = rows.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*keys, F.lit(True).alias(_REMOVED)),
                allowMissingColumns=True,
            )
        changes_df = changes_df.withColumn(_VERSION, F.lit(self.number))
        changes_df = self._append_sorted(
            table, changes_df, keys, lambda df: _get_latest_versions(df, keys)
        )
        return changes_df.filter(~F.col(_REMOVED)).drop(_VERSION, _REMOVED)

    def _append_sorted(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        compact: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append a sorted part, compacting the newest parts if there are too many.

        To limit write amplification, compaction starts at the first part that is no larger than all later parts
        combined, or at the last part if there is none.
        """
        written_df = self._write(
            f"{table}.{_CHANGES}", rows.sortWithinPartitions(*keys)
        )
        parts = self.store.parts(table)
        if len(parts) >= MAX_PENDING_UPSERTS:
            sizes = [HadoopPath(self.store.spark, part).size() for part in parts]
            start = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                len(parts) - 1,
            )
            merged_df = (
                self.store.spark.read.schema(rows.schema)
                .parquet(*parts[start:])
                .unionByName(written_df)
            )
            self._write(
                f"{table}.{_SINCE}{_get_first_commit(parts[start])}",
                compact(merged_df).orderBy(*keys),
            )
        return written_df

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder.uri}/{name}"
        rows.write.parquet(path)
        return self.store.spark.read.schema(rows.schema).parquet(path)


def _get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_group(df, keys, [F.desc(_VERSION)])


def _parse_commit_number(path: str) -> int:
    return int(path.split("/")[-2].split("-")[0])


def _get_first_commit(part: str) -> int:
    """Return the number of the earliest commit that a part covers."""
    suffix = part.rpartition(".")[2]
    if suffix.startswith(_SINCE):
        return int(suffix.removeprefix(_SINCE))
    return 0 if suffix == _WHOLE else _parse_commit_number(part)
