"""Detect and remove benchmark contamination in a training corpus, using an FM-index per shard.

Each task indexes its documents one shard at a time, runs a backward search for every window (word
n-gram) of the benchmark items, locates the matches and merges them into removal spans, without a
shuffle. A large benchmark is searched in blocks, one pass per block. Intermediate passes
materialize only their hits, never the corpus, and the final pass merges them with a single join.
"""

import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.fm_index import FmIndex
from regionfeed.llm.texts import (
    SPAN_SCHEMA,
    Words,
    lengths_to_offsets,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
    remove_spans,
)
from regionfeed.scratch import materialize, scratch_scope

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TEXT_END, _FIRST_WORD = 1, 2
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, spans array<{SPAN_SCHEMA}>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 48 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each ``text`` and the ``benchmark`` items.

    ``benchmark`` has the columns ``(item_id, text)``. Matching ignores ASCII case. An item's
    windows are its n-grams of ``window`` words, or the whole item if it is shorter. A document
    word is a hit if it lies within any occurrence of a window. The following columns are added,
    replacing existing columns of the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts,
    - ``spans``: the merged runs of matched words, as word indices and byte offsets, end-exclusive,
    - ``items``: the ids of the matched items, as sorted strings,
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Every row is preserved and searched in full. Null or empty text has no words, in either input.
    Item ids are deduplicated; an item with a null id still matches but is not listed. At most
    ``block_bytes`` of the benchmark, plus one item, are broadcast at a time. Hits from all blocks
    but the last are materialized in the caller's scratch scope. An empty benchmark matches
    nothing, and empty ``docs`` produce an empty result.
    """
    blocks = (
        _build_windows(block, window)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    current_block = next(blocks)
    next_block = next(blocks, None)
    docs_with_hits = _with_empty_hits(docs)
    if next_block:
        with scratch_scope(docs.sparkSession) as retain:
            hit_dfs = []
            while next_block:
                block_broadcast = broadcast(current_block)
                hit_dfs.append(materialize(_find_block_hits(docs, block_broadcast)))
                block_broadcast.destroy()
                current_block, next_block = next_block, next(blocks, None)
            docs_with_hits = _join_hits(docs, retain(_aggregate_hits(hit_dfs)))
    annotated_df = _search_benchmark_block(docs_with_hits, broadcast(current_block))
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return annotated_df.withColumn("contaminated", is_contaminated)


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by :func:`find_contamination` from ``text``, keeping all rows."""
    return annotated_df.withColumn("text", remove_spans(F.col("text"), F.col("spans")))


def _search_benchmark_block(docs: DataFrame, windows: Broadcast) -> DataFrame:
    """Merge one block's hits into the existing ``spans`` and ``items`` columns of ``docs``."""
    search = partial(_search_shard, windows)
    prior_hits = F.col("spans"), F.col("items")
    return with_struct_fields(
        docs, apply_text_udf(search, _RESULT_SCHEMA, text_or_empty(), *prior_hits)
    )


def _text_digest() -> Column:
    """Hash ``text`` into a join key. Hits depend only on the text, so no row id is needed."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def _empty_hit_columns() -> dict[str, Column]:
    return {
        "spans": F.array().cast(f"array<{SPAN_SCHEMA}>"),
        "items": F.array().cast("array<string>"),
    }


def _with_empty_hits(docs: DataFrame) -> DataFrame:
    return docs.withColumns(_empty_hit_columns())


def _find_block_hits(docs: DataFrame, windows: Broadcast) -> DataFrame:
    """Return ``digest``, ``spans`` and ``items`` for each distinct text that matches one block."""
    matched_df = _search_benchmark_block(
        _with_empty_hits(docs.select("text")), windows
    ).filter(F.col("n_hit") > 0)
    return matched_df.select(
        _text_digest().alias("digest"), "spans", "items"
    ).dropDuplicates(["digest"])


def _aggregate_hits(hit_dfs: list[DataFrame]) -> DataFrame:
    """Aggregate per-block hits (at most one row per text each) into a single row per text.

    The resulting spans may still overlap.
    """
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "items")
    )
    return reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs)


def _join_hits(docs: DataFrame, hits_df: DataFrame) -> DataFrame:
    temp_name = f"_{uuid.uuid4().hex}"
    hit_struct = F.col(temp_name)
    joined_df = docs.join(
        hits_df.select(F.struct("*").alias(temp_name)),
        _text_digest() == hit_struct["digest"],
        "left",
    )
    hit_columns = {
        field: F.coalesce(hit_struct[field], default)
        for field, default in _empty_hit_columns().items()
    }
    return joined_df.withColumns(hit_columns).drop(temp_name)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield benchmark items in size-bounded blocks, or one empty block if there are no items."""
    block, size = [], 0
    items_df = benchmark.select(F.col("item_id").cast("string"), text_or_empty())
    for item_id, text in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode()) + 64
    yield block


def _build_windows(block: list[tuple[str, str]], window: int) -> dict:
    """Tokenize a block and compute each window's end and length, and each item's end offset."""
    words = Words.of(pa.array([text for _, text in block], pa.string()), _SEPARATORS)
    item_indices = words.owners()
    lengths = np.minimum(words.counts, window)[item_indices]
    ends = np.arange(1, len(item_indices) + 1)
    is_full_window = ends - lengths >= words.first_word[item_indices]
    return {
        "vocabulary": words.vocabulary,
        "words": words.ids,
        "ends": ends[is_full_window].astype(np.int32),
        "lengths": lengths[is_full_window].astype(np.int32),
        "item_ends": words.first_word[1:],
        "items": np.array([item_id for item_id, _ in block], object),
    }


def _search_shard(
    shared: Broadcast, texts: pa.Array, spans: pa.Array, items: pa.Array
) -> dict:
    """Search a shard for one block, merging with the ``spans`` and ``items`` of earlier blocks."""
    windows = shared.value
    words = Words.of(texts, _SEPARATORS)
    # Terminate each indexed text with a sentinel that never appears in a window.
    index = FmIndex(np.insert(words.ids + _FIRST_WORD, words.first_word[1:], _TEXT_END))
    text_starts = words.first_word + np.arange(len(texts) + 1)
    symbols = pc.index_in(windows["vocabulary"], words.vocabulary).fill_null(
        -_FIRST_WORD
    )
    phrases = symbols.to_numpy()[windows["words"]] + _FIRST_WORD
    low, high = index.search(phrases, windows["ends"], windows["lengths"])

    # Identical windows share a suffix array range, so deduplicate to locate each range only once.
    hits = np.flatnonzero(low < high)
    ranges = np.column_stack([low[hits], (high - low)[hits], windows["lengths"][hits]])
    ranges, hit_to_range = np.unique(ranges, axis=0, return_inverse=True)
    first_rows, counts, lengths = ranges.T
    row_to_range = np.repeat(np.arange(len(ranges)), counts)
    rows = (
        np.arange(counts.sum())
        + (first_rows - lengths_to_offsets(counts)[:-1])[row_to_range]
    )
    positions = index.locate(rows)
    doc_indices = np.searchsorted(text_starts, positions, side="right") - 1

    items_by_range = [set() for _ in ranges]
    hit_items = windows["items"][
        np.searchsorted(windows["item_ends"], windows["ends"][hits])
    ]
    for range_idx, item_id in zip(hit_to_range.ravel(), hit_items):
        items_by_range[range_idx].add(item_id)
    items_by_doc = [set(prior_items) for prior_items in items.to_pylist()]
    for doc_idx, range_idx in np.unique(
        np.column_stack([doc_indices, row_to_range]), axis=0
    ):
        items_by_doc[doc_idx] |= items_by_range[range_idx]

    starts = [positions]
    ends = [positions + lengths[row_to_range]]
    prior_text_starts = text_starts[pc.list_parent_indices(spans).to_numpy()]
    starts.append(prior_text_starts + spans.flatten().field("first_word").to_numpy())
    ends.append(prior_text_starts + spans.flatten().field("end_word").to_numpy())
    merged = _merge_spans(
        words, text_starts, np.concatenate(starts), np.concatenate(ends)
    )
    return {
        "n_words": words.counts,
        "n_hit": [
            sum(end - start for start, end, _, _ in doc_spans) for doc_spans in merged
        ],
        "spans": merged,
        "items": [sorted(item_ids - {None}) for item_ids in items_by_doc],
    }


def _merge_spans(
    words: Words, text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list[tuple]]:
    """Merge overlapping or adjacent index ranges and return the resulting spans for each text."""
    merged = [[] for _ in words.counts]
    # With starts and ends both sorted, there is a gap wherever a start exceeds the previous end.
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    for start, end in zip([*starts[:1], *starts[gaps + 1]], [*ends[gaps], *ends[-1:]]):
        doc_idx = np.searchsorted(text_starts, start, side="right") - 1
        byte_range = np.array(
            [words.starts[start - doc_idx], words.ends[end - doc_idx - 1]]
        )
        word_range = np.array([start, end]) - text_starts[doc_idx]
        merged[doc_idx].append(
            (*word_range, *(byte_range - words.text_offsets[doc_idx]))
        )
    return merged
