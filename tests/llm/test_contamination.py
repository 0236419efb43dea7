"""Tests for FM-index search and word-level benchmark contamination detection."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionfeed import scratch
from regionfeed.llm import queries
from regionfeed.llm.contamination import find_contamination, remove_contaminated_spans
from regionfeed.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table,
    read_sample_texts,
    add_text_columns,
    words,
)
from tests.support import collect_column, create_df, freeze, collect_sorted_rows

SYMBOL_LISTS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=200)


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    SYMBOL_LISTS,
    st.lists(st.sampled_from([1, 2, 3, 4, 0, 1 << 20]), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array(symbols, int))
    length = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), length, length)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    long_item_words = words(0, 30)
    other_item = generate_text(1, 13)
    items = [
        (10, " ".join(long_item_words)),
        (9, " ".join(long_item_words[5:20])),
        (2, other_item),
        (2, other_item),
    ]
    items += [(3, "Long-Text"), (4, None), (5, "?!"), (None, "가나다")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_item_words[:12]),
        " ".join(long_item_words[12:25]),
        f"{', '.join(long_item_words[:14])} x {other_item} {' '.join(long_item_words[10:])}",
        "long",
        "text",
    ]
    docs_df = add_text_columns(
        create_documents_df(spark, texts), "spans", "items", "n_hit"
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), block_bytes=block_bytes
    )
    expected = [
        (doc_id, *freeze(row))
        for doc_id, row in enumerate(brute_force.measure_contamination(texts, items))
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == sorted(expected, key=repr)


def test_multi_block_passes_materialize_matches_without_text(spark, monkeypatch):
    saved_columns, original_save = [], scratch._save

    def record_columns_and_save(df, *args):
        saved_columns.append(df.columns)
        return original_save(df, *args)

    monkeypatch.setattr(scratch, "_save", record_columns_and_save)
    texts = ["one two three four", "one two three four", "two one", None]
    docs_df = add_text_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "digest"
    )
    items_df = create_benchmark_df(
        spark, [(1, "one two"), (2, "two three"), (3, "five"), (4, "four")]
    )
    result_df = find_contamination(docs_df, items_df, block_bytes=1)
    assert saved_columns == [["digest", "spans", "items"]] * 4
    expected = [(0, [], "mine")] * 2 + [(4, ["1", "2", "4"], "mine")] * 2
    assert collect_sorted_rows(result_df, "n_hit", "items", "digest") == [
        freeze(row) for row in expected
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item = generate_text(0, 13)
    texts = [item + " x" * 247, item + " x" * 248, None]
    result_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, [(1, item)])
    )
    assert collect_column(result_df, "contaminated", "doc_id") == [True, False, False]


def test_removes_merged_contaminated_spans(spark):
    docs_df = create_documents_df(
        spark, ["é: one TWO, three! é one-two", None, "two one"]
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, "one two"), (2, "two three")])
    )
    cleaned_df = remove_contaminated_spans(result_df)
    assert collect_column(cleaned_df, "text", "doc_id") == ["é: ! é ", None, "two one"]


def test_handles_empty_tables_and_duplicate_rows(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(None, "a b")] * 2), create_benchmark_df(spark, [])
    )
    assert (
        collect_sorted_rows(result_df, "n_words", "n_hit", "contaminated")
        == [(2, 0, False)] * 2
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    items = [
        (row["item_id"], row["text"]) for row in read_table(sample_dir, "benchmark")
    ]
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in zip(
        texts, brute_force.measure_contamination(texts.values(), items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(item_ids), digest, 20 * n_hit >= n_words > 0)
        )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sorted(expected, key=repr)
