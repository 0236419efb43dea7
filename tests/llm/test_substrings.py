"""Tests that repeated passages are found at any offset and deduplicated on exact word boundaries."""

import random

import numpy as np
import pyarrow as pa
import pytest

from regionfeed.llm import queries
from regionfeed.llm.substrings import (
    chunk_texts,
    find_chunk_boundaries,
    remove_repeated_passages,
)
from regionfeed.llm.texts import Words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_texts,
    add_text_columns,
    words,
)
from tests.support import collect_sorted_rows


def collect_deduplicated_texts(spark, texts) -> dict:
    return dict(
        collect_sorted_rows(
            remove_repeated_passages(create_documents_df(spark, texts)),
            "doc_id",
            "text",
        )
    )


def get_word_positions(spans) -> set[int]:
    return {position for start, end, _, _ in spans for position in range(start, end)}


def test_insertion_changes_only_nearby_chunk_boundaries():
    def get_boundaries(text_words: list[str]) -> np.ndarray:
        tokenized = Words.of(pa.array([" ".join(text_words)]))
        return find_chunk_boundaries(tokenized, tokenized.hashes(), window=20)[0]

    original = words(0, 2000)
    before = get_boundaries(original)
    after = get_boundaries([*original[:1000], "new", *original[1000:]])
    assert np.diff(before).max() <= 20 and len(set(np.diff(before))) > 10
    assert before[before < 970].tolist() == after[after < 970].tolist()
    assert (before[before > 1030] + 1).tolist() == after[after > 1031].tolist()


@pytest.mark.parametrize("length, is_removed", [(49, False), (50, True), (130, True)])
def test_removes_passage_on_exact_word_boundaries_at_any_offset(
    spark, length, is_removed
):
    texts, expected = {}, {}
    for n in range(0, 200, 2):
        passage = generate_text(n, length)
        prefix = generate_text(1000 + n, n % 37)
        suffix = generate_text(2000 + n, n % 23)
        texts[n] = expected[n] = (
            f"{generate_text(3000 + n, n % 11)} first {passage} copy"
        )
        texts[n + 1] = f"{prefix} é\n{passage.replace(' ', '  ', 3)}\tend {suffix}"
        expected[n + 1] = f"{prefix} é\n\tend {suffix}" if is_removed else texts[n + 1]
    assert collect_deduplicated_texts(spark, texts) == expected


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = generate_text(0, 60)
    texts = {n: f"a{n} {passage} b{n} {passage}" for n in range(300)}
    assert collect_deduplicated_texts(spark, texts) == {0: texts[0]} | {
        n: f"a{n}  b{n} " for n in range(1, 300)
    }


def test_removes_entire_passage_despite_earlier_partial_matches(spark):
    passage = words(0, 50)
    texts = [" ".join(passage[:40]), " ".join(passage[10:]), *[" ".join(passage)] * 2]
    assert collect_deduplicated_texts(spark, texts) == dict(enumerate([*texts[:3], ""]))


def test_does_not_merge_adjacent_short_repeats(spark):
    parts = [generate_text(n, 45) for n in range(3)]
    texts = [
        *(f"{part} {generate_text(10 + n, 40)}" for n, part in enumerate(parts)),
        " ".join(parts),
    ]
    assert collect_deduplicated_texts(spark, texts) == dict(enumerate(texts))


@pytest.mark.parametrize("min_words", [12, 25, 50])
def test_removed_words_match_brute_force_on_random_fragments(spark, min_words):
    rng = random.Random(min_words)
    source_words = [
        *words(0, 900),
        *["same"] * 80,
        *["tick", "tock"] * 40,
        *words(1, 900),
    ]

    def sample_fragment() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(1, 2 * min_words)])

    texts = {
        n: " ".join(sample_fragment() for _ in range(rng.randint(0, 5)))
        for n in range(300)
    }
    result_df = remove_repeated_passages(create_documents_df(spark, texts), min_words)
    removed_positions = {
        doc_id: get_word_positions(spans)
        for doc_id, spans in collect_sorted_rows(result_df, "doc_id", "spans")
    }
    assert removed_positions == brute_force.find_repeated_word_positions(
        texts, min_words
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 80)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, text),
        (5, text),
        (6, text),
        (6, text),
        (None, text),
    ]
    docs_df = add_text_columns(
        create_documents_df(spark, rows), "spans", "n_removed_words", "digest"
    )
    result_df = remove_repeated_passages(docs_df)
    expected = [
        (doc_id, "" if doc_id == 6 else doc_text, 80 * (doc_id == 6), "mine")
        for doc_id, doc_text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_words", "digest"
    ) == sorted(expected, key=repr)
    assert collect_deduplicated_texts(spark, []) == {}


def test_rejects_min_words_below_chunk_size(spark):
    with pytest.raises(ValueError, match="at least 12 words"):
        chunk_texts(create_documents_df(spark, []), min_words=11)


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = brute_force.find_repeated_word_positions(texts)
    result_rows = collect_sorted_rows(
        queries.repeated_passages(spark, sample_dir), "doc_id", "text", "spans"
    )
    assert {
        doc_id: get_word_positions(spans) for doc_id, _, spans in result_rows
    } == expected
    for doc_id, text, _ in result_rows:
        original_words = enumerate(texts[doc_id].encode().split())
        assert text.encode().split() == [
            word
            for position, word in original_words
            if position not in expected[doc_id]
        ]
