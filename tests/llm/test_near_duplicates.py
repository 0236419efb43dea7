"""Tests that near-duplicate groups match an all-pairs comparison, regardless of block size."""

import random

import pytest

from regionfeed.llm import near_duplicates, queries
from regionfeed.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
    find_unmatchable_texts,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_texts,
    add_text_columns,
    words,
)
from tests.support import collect_column, collect_sorted_rows


def collect_components(result_df) -> dict[int, tuple[int, int]]:
    rows = collect_sorted_rows(result_df)
    assert all(
        is_kept == (doc_id == component) for doc_id, _, component, is_kept in rows
    )
    return {
        doc_id: (n_shingles, component) for doc_id, n_shingles, component, _ in rows
    }


def replace_random_words(tokens: list[str], seed: int, n_edits: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(tokens)
    )


def test_min_collisions_is_derived_from_false_negative_rate():
    assert MinHash().min_collisions == 32
    assert MinHash(min_percent=100).min_collisions == 64


def test_75_percent_jaccard_threshold_is_inclusive(spark):
    texts = {}
    for doc_id in range(0, 300, 3):
        tokens = [f"w{doc_id}-{i}" for i in range(104)]
        variants = (
            " ".join(tokens),
            "\n".join(tokens[:79]).upper(),
            " ".join(tokens[-78:]),
        )
        texts |= dict(enumerate(variants, doc_id))
    expected = {
        doc_id: ((100, doc_id), (75, doc_id - 1), (74, doc_id))[doc_id % 3]
        for doc_id in texts
    }
    assert (
        collect_components(group_near_duplicates(create_documents_df(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 22, 1 << 15])
def test_handles_large_groups_with_borderline_matches_chains_and_boilerplate(
    spark, block_bytes
):
    base_words = words(0, 120)
    chain_words = words(1, 600)
    boilerplate = generate_text(2, 70)
    texts = [replace_random_words(base_words, n, n % 6) for n in range(200)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 500, 10)]
    texts += [f"{boilerplate} {generate_text(100 + n, 5 + n % 30)}" for n in range(90)]
    random.Random(0).shuffle(texts)
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), MinHash(block_bytes=block_bytes)
    )
    assert collect_components(result_df) == brute_force.near_duplicates(
        dict(enumerate(texts))
    )


def test_prefilters_texts_with_too_few_shared_shingles(spark):
    boilerplate = " ".join(f"b{i}" for i in range(79))
    suffixes = [
        "".join(f" w{count}-{i}" for i in range(count)) for count in (24, 25, 26, 60)
    ]
    texts = {doc_id: boilerplate + suffix for doc_id, suffix in enumerate(suffixes)}
    docs_df = create_documents_df(spark, [*texts.items(), (3, texts[3])])
    assert collect_column(find_unmatchable_texts(docs_df, MinHash()), "doc_id") == [
        2,
        3,
    ]


def test_skips_comparisons_between_clusters_that_share_only_boilerplate(
    spark, monkeypatch
):
    boilerplate = generate_text(0, 84)
    cluster_texts = [generate_text(1, 16), generate_text(2, 16)]
    texts = {
        doc_id: f"{boilerplate} {cluster_texts[doc_id % 2]} own{doc_id}"
        for doc_id in range(1200)
    }
    original_link_tiles = near_duplicates._link_tiles
    tile_row_counts = []

    def count_rows_and_link_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_link_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_tiles", count_rows_and_link_tiles)
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), MinHash(block_bytes=1 << 17)
    )
    assert collect_components(result_df) == brute_force.near_duplicates(texts)
    assert tile_row_counts[0] < 10 * len(texts) and sum(tile_row_counts[1:]) == 0


def test_handles_edge_case_texts(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "a b",
                "A\tB",
                "b a",
                "É",
                "é",
                "a b c d e",
            ]
        )
    )
    docs_df = add_text_columns(
        create_documents_df(spark, texts), "digest", "label", "kept"
    )
    assert collect_components(
        group_near_duplicates(docs_df)
    ) == brute_force.near_duplicates(texts)
    assert (
        collect_sorted_rows(group_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_drop_near_duplicates_removes_duplicate_rows_and_keeps_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, None),
        (None, "a"),
        (None, "b"),
    ]
    docs_df = add_text_columns(create_documents_df(spark, rows), "kept", "row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_column(deduplicated_df, "doc_id") == [None, None, 1, 3, 4]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(read_sample_texts(sample_dir))
    assert (
        collect_components(queries.near_duplicate_groups(spark, sample_dir)) == expected
    )
