"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.catalog import QUERIES
from meterlake.plain_sql import has_statement, load_statement
from tests.building import LARGE_DATA_CONF
from tests.comparing import assert_same_rows, run_sql

# Queries with one column that SQL can't reproduce: (statement for the rest, excluded column).
PARTIAL_SQL_QUERIES = {
    "rollup_nightly": ("nightly_figures", "computed_at"),
    "readings_republish": ("republished_values", "msg_value"),
    "stream_ingest": ("ingested_values", "reading_id"),
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_statement(name) or name in PARTIAL_SQL_QUERIES
]
# test_streaming covers streaming queries on the edge-case data, split into several batches.
CASES = [("sample", name) for name in QUERIES_WITH_SQL] + [
    ("awkward", name) for name in QUERIES_WITH_SQL if not name.startswith("stream_")
]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since one small query can't saturate the cores."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (large_data_session, awkward_dir),
    }

    def run_query(data, name):
        return QUERIES[name](*inputs[data]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(request, results, data, name):
    sql_name, *excluded_columns = PARTIAL_SQL_QUERIES.get(name, (name,))
    expected = run_sql(load_statement(sql_name), request.getfixturevalue(f"{data}_dir"))
    assert expected.num_rows > 0
    assert_same_rows(
        results[request.node.name].result().drop_columns(excluded_columns), expected
    )
