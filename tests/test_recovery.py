"""Tests that results stay correct when shuffle output is lost mid-job, as on executor failure."""

import pytest

from regionfeed.queries import get_query
from regionfeed.queries.definitions import load_sql_definitions
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", ["region_timelines", "catalog_history"])
def test_skewed_queries_match_sql_after_shuffle_output_loss(
    spark, odd_dir, small_groups_are_hot, losing_shuffle_output, name
):
    assert_matches_sql(
        get_query(name)(spark, odd_dir), odd_dir, load_sql_definitions()[name]
    )
