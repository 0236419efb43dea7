"""A quality classifier using attention-based multiple-instance learning on document labels.

Each document is a bag of passages. Passages are encoded as byte, word and repetition features,
pooled with gated attention, and the weighted mean is scored. A single low-quality passage can
therefore determine a long document's score, where averaging over the whole text would mask it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.llm.attention import AttentionModel
from regionfeed.llm.texts import (
    Words,
    lengths_to_offsets,
    pack_strings,
    apply_text_udf,
    ngram_hashes,
    text_or_empty,
    unpack_strings,
    with_struct_fields,
)
from regionfeed.scratch import materialize, scratch_scope

PASSAGE_WORDS = 128
WORD_BUCKETS = 64
_SHAPE_FEATURES = 7
N_FEATURES = 256 + WORD_BUCKETS + _SHAPE_FEATURES
_PASSAGE_BYTES = N_FEATURES * np.dtype(np.float16).itemsize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 60_000,
) -> AttentionModel | None:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, label)``, using only text-derived features.

    Training uses a deterministic sample of whole documents: at most ``max_documents``, with at most
    ``max_passages`` passages (40 MB by default) in total. Labels other than 0 or 1, null ids and
    labels without a matching document are ignored. Conflicting labels resolve to 0. Returns None
    if no training data remains.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sample = F.broadcast(deduplicated_labels.orderBy(*sort_keys).limit(max_documents))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id")
    with scratch_scope(docs.sparkSession):
        passages = apply_text_udf(_encode_for_fitting, "passages binary", F.col("text"))
        encoded = materialize(
            with_struct_fields(texts, passages).drop("text").dropDuplicates(["doc_id"])
        )
        size = F.octet_length("passages")
        byte_budget = max_passages * _PASSAGE_BYTES
        sizes = encoded.filter(size <= byte_budget).select("doc_id", size.alias("size"))
        cumulative_size = F.sum("size").over(Window.orderBy(*sort_keys))
        within_budget = sizes.withColumn("used", cumulative_size).filter(
            F.col("used") <= byte_budget
        )
        bags = (
            encoded.join(F.broadcast(within_budget), "doc_id").toArrow().sort_by("used")
        )
    if not len(bags):
        return None
    data, offsets = unpack_strings(bags["passages"].combine_chunks())
    features = (
        np.frombuffer(data, np.float16).reshape(-1, N_FEATURES).astype(np.float32)
    )
    return AttentionModel.fit(
        features, offsets // _PASSAGE_BYTES, bags["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Add ``score`` (the probability of label 1), ``n_passages`` and ``top_passage``.

    ``top_passage`` is the index of the passage with the highest attention weight; ties go to the
    first. Every passage of every ``text`` is processed, without a shuffle. A null or empty text is
    scored as a single empty passage. Without a model, all scores are 1 so that no document is
    rejected without evidence. Existing output columns are overwritten, duplicate rows are
    preserved, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, offsets = encode_passages(texts)
        scores, attention = np.ones(len(texts)), np.ones(len(features))
        if model:
            scores, attention = model.predict(features.astype(np.float64), offsets)
        return {
            "score": scores,
            "n_passages": np.diff(offsets),
            "top_passage": [
                weights.argmax() for weights in np.split(attention, offsets[1:-1])
            ],
        }

    schema = "score double, n_passages long, top_passage long"
    return with_struct_fields(
        docs, apply_text_udf(score_batch, schema, text_or_empty(), max_bytes=1 << 20)
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    The final offset is the total row count. Each text is split evenly into passages of at most
    ``PASSAGE_WORDS`` words.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    word_to_doc = words.owners()
    n_passages = offsets[-1]
    passage_to_doc = np.repeat(np.arange(len(texts)), passage_counts)
    index_in_doc = np.arange(n_passages) - offsets[passage_to_doc]
    words_before = (
        index_in_doc * words.counts[passage_to_doc] // passage_counts[passage_to_doc]
    )
    first_word = words.first_word[passage_to_doc] + words_before
    n_words = np.diff(first_word, append=len(word_to_doc))
    first_byte = np.where(
        index_in_doc == 0,
        words.text_offsets[passage_to_doc],
        np.append(words.starts, 0)[first_word],
    )
    n_bytes = np.diff(first_byte, append=len(words.data))
    word_to_passage = np.repeat(np.arange(n_passages), n_words)

    def sqrt_frequencies(
        rows: np.ndarray, buckets: np.ndarray, n_buckets: int, totals: np.ndarray
    ):
        counts = np.bincount(
            rows * n_buckets + buckets, minlength=n_passages * n_buckets
        )
        return np.sqrt(counts.reshape(-1, n_buckets) / np.maximum(totals, 1)[:, None])

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_passage[mask], minlength=n_passages) / np.maximum(
            n_words, 1
        )

    hashes = words.hashes()
    trigram_hashes = np.pad(ngram_hashes(hashes, 3), (0, min(len(hashes), 2)))
    is_trigram_start = np.arange(len(hashes)) + 3 <= words.first_word[word_to_doc + 1]
    byte_to_passage = np.repeat(np.arange(n_passages), n_bytes)
    columns = [
        sqrt_frequencies(
            byte_to_passage, np.frombuffer(words.data, np.uint8), 256, n_bytes
        ),
        sqrt_frequencies(
            word_to_passage,
            (hashes % WORD_BUCKETS).astype(np.int64),
            WORD_BUCKETS,
            n_words,
        ),
        word_fraction(_flag_duplicates(hashes, word_to_passage)),
        word_fraction(_flag_duplicates(trigram_hashes, word_to_doc) & is_trigram_start),
        word_fraction(words.ends - words.starts <= 3),
        word_fraction(words.ends - words.starts > 15),
        np.log1p(n_bytes / np.maximum(n_words, 1)),
        np.log1p(n_words),
        np.log1p(words.counts[passage_to_doc]) / 2,
    ]
    return np.column_stack(columns).astype(np.float32), offsets


def _flag_duplicates(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same group."""
    keys = hashes + groups.astype(np.uint64) * 0x9E3779B97F4A7C15
    # Dictionary codes are assigned in order of first appearance, so only new keys raise the running max.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _encode_for_fitting(texts: pa.Array) -> dict:
    features, offsets = encode_passages(texts)
    return {
        "passages": pack_strings(
            features.astype(np.float16).tobytes(), offsets * _PASSAGE_BYTES
        )
    }
