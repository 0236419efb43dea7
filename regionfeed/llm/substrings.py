"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the words, and a chunk boundary is placed at the minimum of
each sliding window. Boundaries depend only on nearby words, so an insertion affects only adjacent
ones. Chunks are deduplicated by digest, and only those in multiple documents are processed further.

Passages rarely align with chunk boundaries. However, every n-gram of the minimum passage length
contains one chunk determined solely by its own words. The n-grams that map to a chunk form that
chunk's *context*. If both a chunk and its context are duplicates, the whole context is removed.
Individual n-grams are compared only where a chunk's contexts differ, at the edges of passages.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.texts import (
    SPAN_SCHEMA,
    Words,
    lengths_to_offsets,
    iter_text_slices,
    text_or_empty,
    remove_spans,
)
from regionfeed.scratch import materialize, scratch_scope

# The 64-bit gear hash shifts by 16 bits per word, so each value depends on only four words.
GEAR_WORDS = 4
# Shorter chunks could match by chance.
MIN_CHUNK_WORDS = 8

_DIGEST_BASE = 0x9E3779B97F4A7C15
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<{SPAN_SCHEMA}>"


def remove_repeated_passages(docs_df: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller ``doc_id``.

    A word is removed if and only if it is in an n-gram of ``min_words`` words that such a document
    also contains. Words are split on ASCII whitespace, and n-grams are compared by 64-bit digest.
    Duplicates within a single document are kept. Adds ``spans`` (the removed passages as word
    indices and byte offsets into the original text) and ``n_removed_words``, replacing any
    existing columns with those names.

    All rows are preserved. Null and short texts are unchanged, as are rows with a null id, which
    are excluded from matching. Rows sharing an id must be duplicates and count as one document.
    Long texts are not truncated, and empty input returns no rows.
    """
    spans_df = find_repeated_passages(docs_df, min_words)
    joined_df = docs_df.drop("spans").join(spans_df, "doc_id", "left")
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return joined_df.withColumns(
        {
            "text": remove_spans(F.col("text"), spans),
            "spans": spans,
            "n_removed_words": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end_word - span.first_word,
            ),
        }
    )


def find_repeated_passages(docs_df: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents :func:`remove_repeated_passages` modifies."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    texts_df = texts_df.filter(F.col("doc_id").isNotNull())
    with scratch_scope(docs_df.sparkSession) as persist_result:
        chunks_df = materialize(chunk_texts(texts_df, min_words))
        chunk_stats_df = chunks_df.groupBy("digest").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_repeated"),
            (F.min("context") < F.max("context")).alias("is_at_edge"),
        )
        repeated_df = materialize(
            chunk_stats_df.filter("is_repeated").drop("is_repeated")
        )
        shared_df = materialize(chunks_df.join(repeated_df, "digest"))
        shared_df = _with_first_doc_id(shared_df, "digest", "context")
        is_duplicate = F.coalesce(F.col("owner") < F.col("doc_id"), F.lit(False))
        shared_df = materialize(
            shared_df.select(
                "doc_id", *_SPAN_FIELDS, "is_at_edge", is_duplicate.alias("goes")
            )
        )
        # Expand only the first document per context, so a heavily duplicated edge is checked once.
        edges_df = shared_df.filter(F.col("is_at_edge") & ~F.col("goes"))
        ngrams_df = _with_first_doc_id(
            materialize(_enumerate_ngrams(edges_df, texts_df, min_words)), "digest"
        )
        dup_contexts_df = shared_df.filter("goes").select("doc_id", *_SPAN_FIELDS)
        return persist_result(
            _merge_spans(
                dup_contexts_df.union(
                    ngrams_df.filter(is_duplicate).select(dup_contexts_df.columns)
                )
            )
        )


def chunk_texts(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return each chunk of ``(doc_id, text)``: its ``digest``, ``context`` digest and context span."""
    window = (min_words - MIN_CHUNK_WORDS - GEAR_WORDS + 2) // 2
    if window < 1:
        raise ValueError(
            f"Passages must have at least {MIN_CHUNK_WORDS + GEAR_WORDS} words"
        )
    chunk_batches = partial(_map_slices, partial(_build_chunk_batch, window, min_words))
    return texts_df.mapInArrow(chunk_batches, _build_span_schema("digest", "context"))


def find_chunk_boundaries(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices where the gear hash is the minimum of a ``window`` within one text.

    The second array holds the start index of the first such window for each boundary.
    """
    n_words = len(hashes)
    padded = np.pad(hashes, (0, GEAR_WORDS))
    gear = np.zeros(n_words, np.uint64)
    for offset in range(GEAR_WORDS):
        gear = (gear << (64 // GEAR_WORDS)) + padded[offset : offset + n_words]
    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    window_min = (gear >> 32 << 32) | np.arange(n_words, dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        width += step
    text_ends = np.repeat(words.first_word[1:], words.counts)
    window_starts = np.flatnonzero(
        np.arange(n_words) + window + GEAR_WORDS - 1 <= text_ends
    )
    boundaries = (window_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    is_new = np.diff(boundaries, prepend=-1) > 0
    return boundaries[is_new], window_starts[is_new]


def _build_span_schema(*digest_cols: str) -> str:
    return ", ".join(
        f"`{name}` long" for name in ("doc_id", *_SPAN_FIELDS, *digest_cols)
    )


def _map_slices(
    func: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield func(
                batch[row_slice], Words.of(batch["text"][row_slice], lower=False)
            )


def _build_chunk_batch(
    window: int, min_words: int, batch: pa.RecordBatch, words: Words
) -> pa.RecordBatch:
    """Build chunks from each boundary to the next one at least ``MIN_CHUNK_WORDS`` words away.

    An n-gram maps to the chunk that starts at the boundary of its first window. The window is short
    enough that the n-gram's own words also determine where the chunk ends.
    """
    hashes = words.hashes()
    boundaries, starts = find_chunk_boundaries(words, hashes, window)
    doc_idx = np.searchsorted(words.first_word, boundaries, side="right") - 1
    last_ngram_starts = np.append(starts, len(hashes))[1:] - 1
    ends = np.minimum(last_ngram_starts + min_words, words.first_word[doc_idx + 1])
    has_ngram = ends - starts >= min_words
    chunk_starts = boundaries[has_ngram]
    starts = starts[has_ngram]
    ends = ends[has_ngram]
    doc_idx = doc_idx[has_ngram]
    chunk_ends = boundaries[np.searchsorted(boundaries, chunk_starts + MIN_CHUNK_WORDS)]
    digest, context = _hash_word_ranges(
        hashes, np.stack([chunk_starts, starts]), np.stack([chunk_ends, ends])
    )
    return _build_span_batch(
        batch, words, doc_idx, starts, ends, digest=digest, context=context
    )


def _enumerate_ngrams(
    contexts_df: DataFrame, texts_df: DataFrame, min_words: int
) -> DataFrame:
    """Return the span and ``digest`` of every ``min_words``-word n-gram in the given contexts."""
    # A document has fewer contexts than words, so the set size is bounded by the document length.
    context_spans = F.collect_set(F.struct("first_word", "end_word")).alias("places")
    joined_df = texts_df.join(
        contexts_df.groupBy("doc_id").agg(context_spans), "doc_id"
    )
    return joined_df.mapInArrow(
        partial(_map_slices, partial(_build_ngram_batch, min_words)),
        _build_span_schema("digest"),
    )


def _build_ngram_batch(
    min_words: int, batch: pa.RecordBatch, words: Words
) -> pa.RecordBatch:
    doc_idx = pc.list_parent_indices(batch["places"]).to_numpy()
    spans = batch["places"].flatten()
    first_words = spans.field("first_word").to_numpy()
    end_words = np.minimum(spans.field("end_word").to_numpy(), words.counts[doc_idx])
    ngram_counts = np.maximum(end_words - first_words - min_words + 1, 0)
    offsets = (
        words.first_word[doc_idx] + first_words - lengths_to_offsets(ngram_counts)[:-1]
    )
    starts = np.arange(ngram_counts.sum()) + np.repeat(offsets, ngram_counts)
    ends = starts + min_words
    digest = _hash_word_ranges(words.hashes(), starts, ends)
    return _build_span_batch(
        batch, words, np.repeat(doc_idx, ngram_counts), starts, ends, digest=digest
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **digests: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per range of ``words``, with offsets relative to the start of its document."""
    word_range = np.stack([starts, ends]) - words.first_word[doc_idx]
    byte_range = (
        np.stack([words.starts[starts], words.ends[ends - 1]])
        - words.text_offsets[doc_idx]
    )
    span_cols = dict(zip(_SPAN_FIELDS, [*word_range, *byte_range]))
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(doc_idx), **span_cols, **digests}
    )


def _hash_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each word range."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_DIGEST_BASE, pow(_DIGEST_BASE, -1, 1 << 64))
    )
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _with_first_doc_id(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``owner``, the minimum ``doc_id`` per ``keys``, or null if only one document has them.

    ``df`` should be materialized.
    """
    id_bounds_df = df.groupBy(*keys).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    # Materialize because AQE only splits skewed keys when both join sides come straight from a shuffle.
    first_docs_df = materialize(
        id_bounds_df.filter(F.col("owner") < F.col("last")).drop("last")
    )
    return df.join(first_docs_df, list(keys), "left")


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into ``spans`` per ``doc_id``. Spans must not be nested."""
    collected_spans = F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS))).alias(
        "parts"
    )
    spans = F.col("parts")

    def has_gap_before(index: Column) -> Column:
        has_gap = (
            F.get(spans, index - 1)["end_word"] < F.get(spans, index)["first_word"]
        )
        return F.coalesce(has_gap, F.lit(True))

    def merge_pair(first: Column, last: Column) -> Column:
        return first.withField("end_word", last["end_word"]).withField(
            "end", last["end"]
        )

    first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    merged_spans = F.zip_with(first_spans, last_spans, merge_pair).alias("spans")
    return (
        spans_df.groupBy("doc_id").agg(collected_spans).select("doc_id", merged_spans)
    )
