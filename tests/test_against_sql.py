"""Every query with a reference SQL statement returns the same rows as that statement."""

import re

import pytest

from skyledger.queries import sql
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import INPUT_TABLES
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    run_sql,
    write_tables,
    written_plans,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    with written_plans() as plans:
        result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, sql.load(name)))
    for plan in (*plans, get_query_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = collect_rows(QUERIES[name](spark, empty_dir))
    if name in QUERIES_WITH_SQL:
        assert_same_rows(rows, run_sql(empty_dir, sql.load(name)))
    else:
        assert len(rows) == (1 if name == "hourly_etl_report" else 0)
