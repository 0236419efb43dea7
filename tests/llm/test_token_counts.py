"""Tests that token IDs match the tokenizer libraries and cached texts are not re-encoded."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regionfeed.llm import queries, token_counts
from regionfeed.llm.token_counts import count_tokens
from regionfeed.llm.tokens import JsonEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_texts,
    add_text_columns,
)
from tests.support import collect_column, collect_sorted_rows

FRAGMENTS = [*"ab Z9'.,|<>\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000é가😀"]
FRAGMENTS += ["'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path) -> JsonEncoder:
    return JsonEncoder(Path(path).read_bytes())


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_library_token_ids(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_query_counts_tokens_for_every_document(spark, sample_dir, library_ids):
    texts = read_sample_texts(sample_dir)
    counts = {
        doc_id: (len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 1024)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_handles_edge_case_rows(spark, path, tmp_path, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "same id"),
        (None, "no id"),
    ]
    docs_df = add_text_columns(
        create_documents_df(spark, rows), "digest", "n_tokens", "content"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)), False)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(count_tokens(docs_df, path, str(tmp_path))) == sorted(
        expected, key=repr
    )
    assert (
        collect_sorted_rows(
            count_tokens(create_documents_df(spark, []), path, str(tmp_path))
        )
        == []
    )


def test_appends_only_distinct_cache_misses(spark, path, tmp_path):
    def collect_cache_hit_flags(*texts, **options) -> list[bool]:
        counts_df = count_tokens(
            create_documents_df(spark, texts), path, str(tmp_path), **options
        )
        return collect_column(counts_df, "was_cached", "doc_id")

    assert collect_cache_hit_flags("a", "a", None, "") == [False] * 4
    assert collect_cache_hit_flags("a", "b", "b", "A") == [True, False, False, False]
    assert collect_cache_hit_flags(" b ", normalise=F.trim) == [True]
    assert spark.read.parquet(f"{tmp_path}/*/run-*").count() == 4


def test_cache_is_isolated_per_tokenizer(spark, tmp_path):
    text = "Two  Words, <|endoftext|> </s> 가"
    json_path = resolve_tokenizer_path("word_bpe_49k.json")
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    expected = {
        json_path: Tokenizer.from_file(json_path)
        .encode(text, add_special_tokens=False)
        .ids,
        sentencepiece_path: SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode(text),
    }
    for tokenizer_path, ids in expected.items():
        counts_df = count_tokens(
            create_documents_df(spark, [text]), tokenizer_path, str(tmp_path)
        )
        assert collect_sorted_rows(counts_df, "n_tokens", "was_cached") == [
            (len(ids), False)
        ]


def test_warm_cache_filters_hits_before_shuffle(spark, path, tmp_path, monkeypatch):
    texts = [f"text {n}" for n in range(2000)]
    candidate_counts = []
    original_prefilter = token_counts._perhaps_among

    def filter_and_count(*dfs):
        candidates_df = original_prefilter(*dfs)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(token_counts, "_perhaps_among", filter_and_count)
    count_tokens(create_documents_df(spark, texts[:1980]), path, str(tmp_path))
    counts_df = count_tokens(create_documents_df(spark, texts), path, str(tmp_path))
    assert (
        collect_column(counts_df, "was_cached", "doc_id")
        == [True] * 1980 + [False] * 20
    )
    assert candidate_counts == [20]
