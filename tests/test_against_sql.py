"""Parity tests: every query with a plain SQL equivalent must return the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventmart.catalog import QUERIES
from eventmart.operators.records import is_first_part
from eventmart.plain_sql import statement, list_statement_files
from eventmart.session import settings_applied
from tests.support import assert_same_rows, physical_plan, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_files()]


def compare(spark, name, data_dir) -> int:
    columns, expected = run_sql(data_dir, statement(name))
    result_df = QUERIES[name](spark, data_dir)
    assert [column for column in result_df.columns if column in columns] == columns
    records_df = (
        result_df.filter(is_first_part())
        if "part_no" in result_df.columns
        else result_df
    )
    assert_same_rows(records_df.select(*columns), expected)
    plan = physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    return len(expected)


@pytest.fixture(scope="class")
def compared(spark, request):
    """Yield comparison futures for the class's selected tests. Small jobs finish faster when run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    data_dir = request.getfixturevalue(request.cls.tables)
    with settings_applied(spark, request.cls.settings), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    tables, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, compared, name):
        assert compared[name].result() > 0


class TestEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, compared, name):
        compared[name].result()
