"""Store commits are atomic, and scratch data is written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from chatstrata.session import run_concurrently
from chatstrata.sinks import scratch
from chatstrata.sinks import store as stores
from chatstrata.sinks.folders import HadoopPath
from tests.support import collect_tuples


def make_key_value_df(spark, **values):
    arrow_table = pa.table(
        {
            "key": pa.array(values, pa.string()),
            "value": pa.array(values.values(), pa.int32()),
        }
    )
    return spark.createDataFrame(arrow_table)


def test_interrupted_commit_is_not_visible(spark, store):
    with store.commit("first") as commit:
        commit.append("log", make_key_value_df(spark, a=1))
    with pytest.raises(KeyboardInterrupt), store.commit("second") as commit:
        commit.append("log", make_key_value_df(spark, b=2))
        commit.replace("other", make_key_value_df(spark, b=2))
        raise KeyboardInterrupt

    assert (
        store.has_commit("first"),
        store.has_commit("second"),
        store.has_table("other"),
    ) == (True, False, False)
    with store.commit("second") as commit:
        commit.append("log", make_key_value_df(spark, b=2))
    assert sorted(collect_tuples(store.read("log"))) == [("a", 1), ("b", 2)]


def test_replace_supersedes_previous_rows_without_deleting_them(spark, store):
    with store.commit() as commit:
        original_df = commit.append("table", make_key_value_df(spark, a=1))
    with store.commit() as commit:
        commit.replace("table", make_key_value_df(spark, b=2))

    assert collect_tuples(store.read("table")) == [("b", 2)]
    assert collect_tuples(original_df) == [("a", 1)]


def test_upserts_keep_one_row_per_key_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    batches = [
        ({"a": 1, "b": 1}, {}),
        ({"a": 2}, {"b": 0}),
        ({"c": 3}, {}),
        ({"b": 4}, {"a": 0}),
    ]
    expected = [{"a": 1, "b": 1}, {"a": 2}, {"a": 2, "c": 3}, {"b": 4, "c": 3}]

    for (upserts, deletes), state in zip(batches, expected, strict=True):
        with store.commit() as commit:
            commit.upsert(
                "table",
                make_key_value_df(spark, **upserts),
                ["key"],
                removed=make_key_value_df(spark, **deletes),
            )
        assert sorted(collect_tuples(store.read_current("table", ["key"]))) == list(
            state.items()
        )
        assert len(store.parts("table")) <= 2


def test_small_commits_do_not_rewrite_base_data_or_list_earlier_commits(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 4)
    with store.commit() as commit:
        commit.upsert(
            "table",
            spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"),
            ["key"],
        )
    (base_part,), writer, original_find, patterns = (
        store.parts("table"),
        store.as_sole_writer(),
        HadoopPath.find,
        [],
    )
    monkeypatch.setattr(
        HadoopPath,
        "find",
        lambda path, pattern: patterns.append(pattern) or original_find(path, pattern),
    )

    for i in range(50):
        with writer.commit(f"batch-{i}") as commit:
            upserts_df, deletes_df = make_key_value_df(
                spark, **{str(i): 1}
            ), make_key_value_df(spark, **{str(100 + i): 0})
            commit.upsert(
                "table", upserts_df.coalesce(1), ["key"], deletes_df.coalesce(1)
            )
        assert writer.parts("table")[0] == base_part and len(writer.parts("table")) <= 4

    assert patterns == [f"{i + 2:06d}-batch-{i}/*" for i in range(50)]
    assert collect_tuples(
        store.read_current("table", ["key"]).selectExpr("count(*)", "sum(value)")
    ) == [(49_950, 50)]


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="no table 'absent'"):
        store.read("absent")


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()

    with HadoopPath(spark, str(tmp_path)).temporary_folder() as temp_dir:
        (temp_dir / "file").touch()

    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, count = scratch.materialize_and_count(spark.range(5))

    assert count == 5
    assert all(
        file.startswith(Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri())
        for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(5))

    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(5))
        )
        assert scoped_df.count() == 5

    assert unscoped_df.count() == 5
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scoped_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(cluster_session)
