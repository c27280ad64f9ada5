from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.catalog import QUERIES
from meterlake.errors import LoadFailed
from meterlake.schemas import INCOMING_TABLES, STORED_TABLES
from tests.building import write_table

QUERIES_REQUIRING_FILES = ("dataset_load", "files_to_daily_rollup")
EMPTY_INPUT_ROW_COUNTS = {
    "rollup_verify": 1,
    "readings_purge_all": 1,
    "fleet_load_curve": 181 * 24,
}


def test_only_file_load_queries_fail_on_empty_tables(spark, tmp_path):
    for spec in (*STORED_TABLES, *INCOMING_TABLES):
        write_table(tmp_path, spec, [])

    def count_rows(name):
        return len(QUERIES[name](spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(count_rows, name) for name in QUERIES}
    for name in QUERIES_REQUIRING_FILES:
        with pytest.raises(LoadFailed):
            futures.pop(name).result()
    assert {
        name: future.result() for name, future in futures.items() if future.result()
    } == EMPTY_INPUT_ROW_COUNTS
