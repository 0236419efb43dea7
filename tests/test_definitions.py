"""Tests that each built-in query matches its reference SQL definition."""

import pytest

from regionfeed.queries import get_query
from regionfeed.queries.definitions import load_sql_definitions
from tests.support import assert_matches_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        get_query(name)(spark, sample_dir), sample_dir, SQL_DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_edge_cases_with_hot_keys(
    spark, odd_dir, small_groups_are_hot, name
):
    assert_matches_sql(get_query(name)(spark, odd_dir), odd_dir, SQL_DEFINITIONS[name])
