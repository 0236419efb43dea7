"""Exact top-k BM25 retrieval for many query items, using a dual-tree search.

The corpus is indexed once, without a shuffle, into shards of a few megabytes with documents in
tree order. Items are searched in bounded-size blocks, each with its own tree. A block scans the
shards in waves that grow 16x, and each wave uses the k-th best scores so far as pruning thresholds.
Larger corpora are pruned more heavily, and a wave emits only documents that beat the thresholds,
so the number of candidates per item does not grow with the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.llm.dual_tree import TopKTracker, MaxScoreTree, compute_tree_order
from regionfeed.llm.texts import (
    Words,
    iter_single_row_batches,
    binary_to_numpy,
    to_single_row_batch,
    iter_text_slices,
    text_or_empty,
)
from regionfeed.operators.relational import lookup_table, empty_dataframe
from regionfeed.scratch import materialize, scratch_scope

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_WAVE_GROWTH_FACTOR = 16
# A shard stores one posting list per term: document indices (places) and term frequencies (counts).
_SHARD_SCHEMA = """doc_ids array<long>, lengths array<long>, n_terms long,
    terms array<string>, n_holders array<int>, places binary, counts binary"""
_PLACE, _COUNT = "<u2", "<u4"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on the order terms are summed in."""

    k1_tenths: int = 20
    b_percent: int = 50

    def dampers(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths.

        This is the term frequency at which a term reaches half its maximum impact.
        """
        scaled_lengths = [
            self.b_percent * n * n_documents // n_terms for n in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return each term's score contribution per unit of term weight, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized index shards, tagged with the ``task`` that built them, and corpus totals."""

    shards: DataFrame
    n_tasks: int
    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class _ItemBlock:
    ids: pa.Array
    vocabulary: pa.Array
    tree: MaxScoreTree


def build_lexical_index(docs: DataFrame) -> LexicalIndex:
    """Build an inverted index on the full ``text`` of every row, in the caller's scratch scope.

    Terms are lowercased (A-Z only). A row is skipped if its ``doc_id`` is null or its text is null
    or has no terms. Duplicate rows are counted and ranked once per occurrence. A very long text
    gets its own shard. Other columns are ignored, and empty input produces an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                words = Words.of(batch["text"][row_slice], _SEPARATORS)
                if len(words.ids):
                    yield _build_shard(batch["doc_id"][row_slice].to_numpy(), words)

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    shards = materialize(
        texts.mapInArrow(index_partition, _SHARD_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    totals = shards.agg(
        F.max("task") + 1, F.sum(F.size("lengths")), F.sum("n_terms")
    ).first()
    return LexicalIndex(shards, *(total or 0 for total in totals))


def rank_documents(
    index: LexicalIndex,
    items: DataFrame,
    k: int,
    scorer: Bm25 = Bm25(),
    block_terms: int = 500_000,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents.

    An item's query is the distinct terms of all ``(item_id, text)`` rows with its id; null is a
    valid id. Ranks start at 1 and ties go to the smaller ``doc_id``. Only positive scores are
    returned, so an item without terms has no rows, and the result is empty if either input is.
    Other columns are ignored. Items are broadcast in blocks of about ``block_terms`` terms;
    each block costs one scan of the index, and the block size does not affect the result.
    """
    spark = items.sparkSession
    hit_schema = (
        StructType()
        .add("item_id", items.schema["item_id"].dataType)
        .add("item", "long")
    )
    hit_schema.add("doc_id", "long").add("score", "long")
    with scratch_scope(spark) as materialize_result:
        term_weights = materialize(_compute_term_weights(index, items))
        n_blocks = -(-term_weights.count() // block_terms)
        block_results = [_select_top_k(empty_dataframe(spark, hit_schema), k)]
        for block_id in range(n_blocks):
            terms = term_weights.filter(
                F.pmod(F.xxhash64("item_id"), n_blocks) == block_id
            ).toArrow()
            if len(terms):
                block_results.append(
                    _search_block(
                        index, _build_item_block(terms), k, scorer, hit_schema
                    )
                )
        return materialize_result(
            reduce(DataFrame.union, block_results).select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def _build_shard(doc_ids: np.ndarray, words: Words) -> pa.RecordBatch:
    doc_ids = doc_ids[words.counts > 0]
    lengths = words.counts[words.counts > 0]
    token_docs = np.repeat(np.arange(len(lengths)), lengths)
    posting_keys, term_freqs = np.unique(
        words.ids * np.int64(len(lengths)) + token_docs, return_counts=True
    )
    term_ids, doc_indices = np.divmod(posting_keys, len(lengths))
    order = compute_tree_order(doc_indices, term_ids, len(lengths))
    return to_single_row_batch(
        doc_ids=doc_ids[order],
        lengths=lengths[order],
        n_terms=len(words.ids),
        terms=words.vocabulary.cast(pa.string()),
        n_holders=np.bincount(term_ids).astype(np.int32),
        places=np.argsort(order)[doc_indices].astype(_PLACE).tobytes(),
        counts=term_freqs.astype(_COUNT).tobytes(),
    )


def _compute_term_weights(index: LexicalIndex, items: DataFrame) -> DataFrame:
    """Return ``(item_id, term, weight)`` for indexed query terms with a positive IDF weight."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term_col = F.explode(
        F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)
    ).alias("term")
    query_terms = items.select("item_id", term_col).distinct()
    doc_freqs = index.shards.select(F.inline(F.arrays_zip("terms", "n_holders"))).toDF(
        "term", "n"
    )
    query_doc_freqs = doc_freqs.join(
        lookup_table(query_terms.select("term").distinct()), "term", "semi"
    )
    idf_ratio = F.lit(2.0 * index.n_documents + 2) / (2 * F.sum("n") + 1)
    weights = query_doc_freqs.groupBy("term").agg(
        F.floor(1000 * F.log(idf_ratio)).alias("weight")
    )
    return query_terms.join(lookup_table(weights.filter(F.col("weight") > 0)), "term")


def _build_item_block(term_weights: pa.Table) -> _ItemBlock:
    items = (
        term_weights["item_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    terms = term_weights["term"].combine_chunks().dictionary_encode()
    rows = items.indices.to_numpy()
    columns = terms.indices.to_numpy()
    shape = len(items.dictionary), len(terms.dictionary)
    order = compute_tree_order(rows, columns, shape[0])
    tree = MaxScoreTree(
        np.argsort(order)[rows], columns, term_weights["weight"].to_numpy(), shape
    )
    return _ItemBlock(items.dictionary.take(order), terms.dictionary, tree)


def _search_block(
    index: LexicalIndex, block: _ItemBlock, k: int, scorer: Bm25, hit_schema: StructType
) -> DataFrame:
    spark = index.shards.sparkSession
    thresholds = np.zeros((2, len(block.ids)), np.int64)
    top_k = empty_dataframe(spark, hit_schema)
    start_task = 0
    end_task = spark.sparkContext.defaultParallelism
    while start_task < index.n_tasks:
        if start_task:
            kth_hits = top_k.filter(F.col("rank") == k).toArrow()
            thresholds[:, kth_hits["item"].to_numpy()] = (
                kth_hits["score"].to_numpy(),
                kth_hits["doc_id"].to_numpy(),
            )
        broadcast_state = spark.sparkContext.broadcast((block, thresholds))
        search_fn = _make_search_fn(
            broadcast_state, k, scorer, index.n_documents, index.n_terms
        )
        wave_hits = index.shards.filter(
            F.col("task").between(start_task, end_task - 1)
        ).mapInArrow(search_fn, hit_schema)
        top_k = materialize(
            _select_top_k(wave_hits.union(top_k.select(*hit_schema.names)), k)
        )
        broadcast_state.destroy()
        start_task = end_task
        end_task = end_task * _WAVE_GROWTH_FACTOR
    return top_k


def _make_search_fn(
    broadcast_state: Broadcast, k: int, scorer: Bm25, n_documents: int, n_terms: int
):
    """Return a ``mapInArrow`` function that tracks the top k across shards and emits it once."""

    def search_shard(
        shard: pa.RecordBatch, block: _ItemBlock, tracker: TopKTracker
    ) -> None:
        vocab_indices = pc.index_in(
            shard["terms"].flatten(), block.vocabulary
        ).fill_null(-1)
        term_ids = np.repeat(
            vocab_indices.to_numpy(), shard["n_holders"].flatten().to_numpy()
        )
        matched_postings = np.flatnonzero(term_ids >= 0)
        if len(matched_postings):
            doc_indices = binary_to_numpy(shard["places"], _PLACE)[matched_postings]
            term_freqs = binary_to_numpy(shard["counts"], _COUNT)[
                matched_postings
            ].astype(np.int64)
            length_norms = scorer.dampers(
                shard["lengths"].flatten().to_numpy(), n_documents, n_terms
            )
            impacts = scorer.impacts(term_freqs, length_norms[doc_indices])
            tree = MaxScoreTree(
                doc_indices,
                term_ids[matched_postings],
                impacts,
                (len(length_norms), len(block.vocabulary)),
            )
            tracker.search(block.tree, tree, shard["doc_ids"].flatten().to_numpy())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, thresholds = broadcast_state.value
        tracker = TopKTracker(*thresholds, k)
        for shard in iter_single_row_batches(batches):
            search_shard(shard, block, tracker)
        hit_indices = np.nonzero(tracker.is_found)
        yield pa.record_batch(
            {
                "item_id": block.ids.take(hit_indices[0]),
                "item": hit_indices[0],
                "doc_id": tracker.ids[hit_indices],
                "score": tracker.scores[hit_indices],
            }
        )

    return search_partition


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)
