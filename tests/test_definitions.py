"""Test queries against their reference SQL definitions on sample, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql, check_fleets_in_parallel
from volute.catalog import QUERIES
from volute.definitions import load_definition, find_definition_files

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_definition_files()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), load_definition(name), data_dir
        )

    sample_rows, edge_case_rows, _ = check_fleets_in_parallel(
        spark, check_query, sample_dir, awkward_dir, empty_dir
    )
    assert sample_rows and edge_case_rows


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result, empty_result = check_fleets_in_parallel(
        spark,
        lambda data_dir: QUERIES[name](spark, data_dir).collect(),
        awkward_dir,
        empty_dir,
    )
    assert edge_case_result and not empty_result
