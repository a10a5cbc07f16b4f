"""Compare each query that has reference SQL against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook.operators.slicing import SLICE_ROWS_SETTING
from closebook.runtime import SMALL_INPUT_SETTING
from tests.support import get_all_queries, assert_rows_equal, run_sql, get_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Force the large-input code paths on small data: slice series, materialize reused results to
# storage, and use shuffle joins.
LARGE_INPUT_SETTINGS = {
    SLICE_ROWS_SETTING: "2",
    SMALL_INPUT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future of ``(dtypes, rows)`` for each selected test case.

    Cases run concurrently because a single query leaves most cores idle.
    """
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(key, value)

    def run_query(name, data):
        df = QUERIES[name](
            large_input_session if data == "awkward" else spark, folders[data]
        )
        return df.dtypes, df.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    dtypes, rows = results[name, data].result()
    expected_dtypes, expected_rows = run_sql(
        folders[data], get_reference_sql(QUERIES[name])
    )
    assert expected_rows, "two empty results prove nothing"
    assert dtypes == expected_dtypes
    assert_rows_equal(rows, expected_rows)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows_or_failures(results, name, data):
    _, rows = results[name, data].result()
    if name == "refresh_warehouse":
        assert [row.failures for row in rows] == [0] * 22
    else:
        assert rows == []
