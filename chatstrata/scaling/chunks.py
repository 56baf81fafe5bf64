"""Process partitions in bounded chunks, for graph algorithms that do local work within a task."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chatstrata.session import GRAPH_CHUNK_ROWS


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition in consecutive chunks of at most ``GRAPH_CHUNK_ROWS`` rows."""
    chunk_rows = GRAPH_CHUNK_ROWS.read(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffer, batch])
            while table.num_rows >= chunk_rows:
                yield from func(table.slice(0, chunk_rows)).to_batches()
                table = table.slice(chunk_rows)
            buffer = table.to_batches() if table.num_rows else []
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(process_partition, schema)
