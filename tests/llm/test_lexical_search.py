"""Tests that dual-tree search matches exhaustive scoring while pruning candidate pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionfeed.llm import queries
from regionfeed.llm.dual_tree import TopKTracker, MaxScoreTree, compute_tree_order
from regionfeed.llm.lexical_search import build_lexical_index, rank_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table,
    add_text_columns,
)
from tests.support import create_df, collect_sorted_rows


def build_maxima_tree(matrix: np.ndarray) -> tuple[MaxScoreTree, np.ndarray]:
    order = compute_tree_order(*np.nonzero(matrix), len(matrix))
    nonzero_indices = np.nonzero(matrix[order])
    return (
        MaxScoreTree(*nonzero_indices, matrix[order][nonzero_indices], matrix.shape),
        order,
    )


def generate_topic_matrix(
    rng: np.random.Generator, n_rows: int, density: float
) -> np.ndarray:
    """Generate a sparse matrix in which each row samples from one of four 50-term topics."""
    topic_mask = rng.integers(4, size=(n_rows, 1)) == np.arange(200) // 50
    nonzero_mask = topic_mask & (rng.random((n_rows, 200)) < density)
    return rng.integers(1, 9, (n_rows, 200)) * nonzero_mask


@pytest.mark.parametrize("n_items, n_documents", [(1, 1), (9, 64), (70, 3000)])
def test_upper_bound_pruning_preserves_top_k(n_items, n_documents):
    rng, k = np.random.default_rng(n_items), 5
    items = generate_topic_matrix(rng, n_items, 0.1)
    docs = generate_topic_matrix(rng, n_documents, 0.1)
    items[:, 0] = docs[::7, 0] = 1
    item_tree, item_order = build_maxima_tree(items)
    tracker = TopKTracker(*np.zeros((2, n_items), np.int64), k)
    for offset in range(0, n_documents, 500):
        doc_tree, doc_order = build_maxima_tree(docs[offset : offset + 500])
        tracker.search(item_tree, doc_tree, offset + doc_order)

    for scores, ids, is_found in zip(
        items[item_order] @ docs.T, tracker.ids, tracker.is_found
    ):
        top_k = np.argsort(-scores, kind="stable")[:k]
        assert ids[is_found].tolist() == top_k[scores[top_k] > 0].tolist()
    assert tracker.n_scored <= max(0.3 * n_items * n_documents, 9 * 64)


@pytest.mark.parametrize("block_terms, n_tasks", [(500_000, 1), (30, 20)])
def test_handles_edge_cases_and_ties_across_block_sizes_and_task_counts(
    spark, block_terms, n_tasks
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "long"),
        (7, "Long_TEXT É"),
        (7, "Long_TEXT É"),
    ]
    docs += [
        (-n, generate_text(1, 30) if n % 3 == 0 else generate_text(n, n))
        for n in range(1, 120)
    ]
    items = [
        *zip("abcde", EDGE_CASE_TEXTS),
        ("f", generate_text(1, 9)),
        ("f", generate_text(2, 9)),
        ("g", "absent"),
    ]
    items += [
        (None, generate_text(3, 20)),
        ("h", "É x"),
        ("i", generate_text(1, 30)),
        ("j", generate_text(4, 3).upper()),
    ]
    index = build_lexical_index(
        add_text_columns(create_documents_df(spark, docs), "task", "score").repartition(
            n_tasks
        )
    )
    items_df = add_text_columns(
        create_df(spark, "item_id string, text string", items), "term", "rank"
    )
    result_df = rank_documents(index, items_df, k=10, block_terms=block_terms)
    assert collect_sorted_rows(result_df) == brute_force.rank_by_bm25(docs, items, 10)


def test_returns_no_results_for_empty_tables_or_zero_idf_term(spark):
    docs_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    items_df = create_df(spark, "item_id long, text string", [(1, "same")])
    index = build_lexical_index(docs_df)
    assert (index.n_documents, index.n_terms) == (3000, 3000)
    assert collect_sorted_rows(rank_documents(index, items_df, k=3)) == []
    assert collect_sorted_rows(rank_documents(index, items_df.limit(0), k=3)) == []
    assert (
        collect_sorted_rows(
            rank_documents(build_lexical_index(docs_df.limit(0)), items_df, k=3)
        )
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_table(sample_dir, "benchmark")
    ]
    result_df = queries.ranked_documents(spark, sample_dir)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force.rank_by_bm25(docs, items, 50)
