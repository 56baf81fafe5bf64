"""Read input tables from a data directory using their declared schemas.

A data directory contains one ``<table>.parquet`` file or directory per table, or is the output of the ingest job.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from chatstrata.archives import Archives
from chatstrata.schemas import ARCHIVE_TABLES, TABLES
from chatstrata.sinks.folders import HadoopPath
from chatstrata.sinks.store import Store


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Raises ``FileNotFoundError`` if it does not exist in ``data_dir``."""
    path = HadoopPath(spark, f"{data_dir}/{table}.parquet")
    if path.exists():
        return spark.read.schema(TABLES[table]).parquet(path.uri)
    return Store(spark, data_dir).read(table, TABLES[table])


def read_archives(spark: SparkSession, data_dir: str) -> Archives:
    """Read the five archive tables from ``data_dir``."""
    return Archives(
        **{table: read_table(spark, data_dir, table) for table in ARCHIVE_TABLES}
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 256
) -> DataFrame:
    """Stream the files added to ``<table>.parquet``, reading up to ``max_files_per_trigger`` per micro-batch."""
    path = HadoopPath(spark, f"{data_dir}/{table}.parquet")
    if not path.exists():
        raise FileNotFoundError(f"no table '{table}' in {data_dir}")
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(re.sub(r"parquet$", "{parquet}", path.uri))
