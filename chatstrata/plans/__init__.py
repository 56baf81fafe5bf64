"""Named queries over a data directory, grouped by subject.

Each query is a function of ``(spark, data_dir)`` that reads the tables it needs and returns a DataFrame. Queries
that write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a ``.sql`` file of the same name in their package. It is a DuckDB
reference implementation, not designed to scale, that the tests compare the query's results against.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chatstrata.sinks.scratch import scratch_path
from chatstrata.sinks.store import Store


def get_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return a query's output store, using a scratch directory if ``output_dir`` is not set."""
    return Store(spark, output_dir or scratch_path(spark, "output"))


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all subpackages, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return any(Path(__file__).parent.glob(f"*/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` with ``other.sql`` as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
