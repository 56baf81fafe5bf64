"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatstrata.sinks.scratch import scratch_scope
from chatstrata.sinks.store import Commit, Store

# Late rows are never dropped, so no watermark evicts state. Use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits once per micro-batch, triggered every ``interval`` or, if unset, by ``availableNow``.

    Spark replays a batch if the query stopped before checkpointing it as complete. Commits are labeled with the batch
    ID, so replaying a committed batch writes nothing. The batch is still evaluated so that Spark persists its state.
    """
    store = store.as_sole_writer()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.has_commit(label):
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.commit(label) as commit:
            write_batch(batch, commit)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (store.folder / "_checkpoint").uri)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(commit_batch)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        return writer.start()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
