"""Tests that the quality classifier learns from document-level labels and attends to the relevant passage."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regionfeed.llm import queries
from regionfeed.llm.attention import AttentionModel
from regionfeed.llm.quality import (
    PASSAGE_WORDS,
    encode_passages,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table,
    add_text_columns,
    words,
)
from tests.support import collect_column, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def generate_text_with_bad_passage(
    seed: int, n_passages: int, bad_passage_index: int | None
) -> str:
    text_words = words(seed, n_passages * PASSAGE_WORDS)
    if bad_passage_index is not None:
        bad_slice = slice(
            bad_passage_index * PASSAGE_WORDS, (bad_passage_index + 1) * PASSAGE_WORDS
        )
        text_words[bad_slice] = [f"{word}$$$" for word in text_words[bad_slice]]
    return " ".join(text_words)


@pytest.fixture(scope="module")
def model(spark) -> AttentionModel:
    texts = [
        generate_text_with_bad_passage(n, 2 + n % 5, n % 2 if n % 3 == 0 else None)
        for n in range(150)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(150)]
    )
    return fit_quality_model(create_documents_df(spark, texts), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 5))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([0, 1, 1])
    fitted = AttentionModel.fit(features, offsets, labels, steps=1)
    weights = {
        name: rng.normal(size=value.shape) / 3 for name, value in fitted.weights.items()
    }
    model = AttentionModel(fitted.centre, fitted.spread, weights)

    def compute_loss() -> float:
        scores, _ = model.predict(features, offsets)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, offsets, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_single_bad_passage_in_documents_longer_than_training_examples(
    spark, model
):
    texts = [
        generate_text_with_bad_passage(900, 40, None),
        generate_text_with_bad_passage(901, 40, 39),
        generate_text_with_bad_passage(902, 40, 17),
    ]
    scored_df = score_quality(create_documents_df(spark, texts), model)
    assert [score >= 0.7 for score in collect_column(scored_df, "score", "doc_id")] == [
        True,
        False,
        False,
    ]
    assert collect_sorted_rows(
        scored_df.filter("doc_id > 0"), "n_passages", "top_passage"
    ) == [(40, 17), (40, 39)]


def test_scores_match_reference_forward_pass_and_ties_select_first_passage(
    spark, model
):
    texts = [
        generate_text_with_bad_passage(n, 1 + n, n // 2 if n % 2 else None)
        for n in range(8)
    ]
    weights = model.weights
    expected = []
    for text in texts:
        inputs = (
            encode_passages(pa.array([text]))[0].astype(float) - model.centre
        ) / model.spread
        hidden = [
            (passage @ weights["encode"] + weights["encode_bias"]).clip(0)
            for passage in inputs
        ]
        gated = [
            np.tanh(h @ weights["value"]) / (1 + np.exp(-h @ weights["gate"]))
            for h in hidden
        ]
        pooled = np.average(
            hidden, axis=0, weights=np.exp(np.array(gated) @ weights["attend"])
        )
        expected.append(
            1 / (1 + np.exp(-pooled @ weights["score"] - weights["score_bias"][0]))
        )
    docs_df = create_documents_df(spark, texts)
    assert collect_column(
        score_quality(docs_df, model), "score", "doc_id"
    ) == pytest.approx(expected)
    assert set(collect_column(score_quality(docs_df, None), "top_passage")) == {0}


def test_features_are_independent_of_other_texts_in_batch():
    texts = [generate_text(0, 300), "", "  a b a b a b ", "x", " ", generate_text(1, 5)]
    batch_features, offsets = encode_passages(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert np.array_equal(
            encode_passages(pa.array([text]))[0], batch_features[start:end]
        )


def test_scores_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "")]
    docs_df = add_text_columns(create_documents_df(spark, rows), "score", "n_passages")
    scores = dict(collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score"))
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[None]
    assert (
        collect_sorted_rows(score_quality(create_documents_df(spark, []), model)) == []
    )


def test_fit_handles_invalid_or_conflicting_labels_and_passage_limit(spark):
    docs_df = create_documents_df(
        spark,
        [
            (0, None),
            (1, generate_text(1, 500)),
            (1, generate_text(1, 500)),
            (None, "x"),
        ],
    )
    invalid_labels = [(None, 1), (0, None), (1, 7), (9, 1)]
    assert (
        fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, invalid_labels))
        is None
    )
    assert collect_sorted_rows(score_quality(docs_df, None), "score") == [(1.0,)] * 4

    labels_df = create_df(spark, LABELS_SCHEMA, [*invalid_labels, (1, 1), (1, 0)])
    assert max(
        collect_sorted_rows(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
        )
    ) < (0.5,)
    assert fit_quality_model(docs_df, labels_df, max_passages=3) is None


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    predictions = collect_sorted_rows(scored_df, "doc_id", "predicted")
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_table(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    original_model, flipped_model = (
        queries.train_quality_model(spark, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert all(
        map(
            np.array_equal,
            original_model.weights.values(),
            flipped_model.weights.values(),
        )
    )
