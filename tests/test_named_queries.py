"""Test every named query on the shared tables, edge-case tables (with scale-out paths forced) and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from chatstrata.plans import has_sql_definition, get_query_registry
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES = get_query_registry()
WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "shared": data_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, scaled_out, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, because each leaves most cores idle on such small input."""

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](
            scaled_out if tables == "awkward" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "awkward"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(folders[tables], name)

    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"schema_drift"}))
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
