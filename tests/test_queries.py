"""Test each built-in query against its reference SQL."""

import pytest

from loadledger.queries import all_queries, expected_sql
from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql, get_data_dir

QUERIES, SQL = all_queries(), expected_sql()


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=0, rows=0)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_sample_tables(spark, name):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), data_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, as_if_large, awkward_folder, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_folder)), awkward_folder, SQL[name]
    )
