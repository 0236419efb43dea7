"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import pytest

from regionfeed.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import read_table, read_sample_texts
from tests.support import collect_sorted_rows


def test_ranking_tolerates_shuffle_loss(spark, sample_dir, request):
    items = [
        (row["item_id"], row["text"]) for row in read_table(sample_dir, "benchmark")
    ]
    expected = brute_force.rank_by_bm25(
        list(read_sample_texts(sample_dir).items()), items, 50
    )
    request.getfixturevalue("losing_shuffle_output")
    assert collect_sorted_rows(queries.ranked_documents(spark, sample_dir)) == expected


def test_training_and_scoring_tolerate_shuffle_loss(spark, sample_dir, request):
    expected = dict(
        collect_sorted_rows(
            queries.text_likelihoods(spark, sample_dir), "doc_id", "score"
        )
    )
    request.getfixturevalue("losing_shuffle_output")
    actual = dict(
        collect_sorted_rows(
            queries.text_likelihoods(spark, sample_dir), "doc_id", "score"
        )
    )
    assert actual == pytest.approx(expected, rel=1e-9)
