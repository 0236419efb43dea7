"""Approximate nearest neighbour search by maximum inner product, using learned partitions.

A tree of routers, each fitted on a bounded sample, assigns every vector to its most probable
partition and routes each query to several partitions, where candidates are reranked exactly. The
probability threshold for probing a partition is calibrated: it is the highest value that reaches
the target recall against a brute-force search of the whole index.

Partitions and their queries are split into blocks, so large or hot partitions do not skew tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.llm.partition_tree import (
    PartitionTree,
    as_matrix,
    count_blocks,
    build_partition_tree,
    sample_vectors,
)
from regionfeed.scratch import materialize, scratch_scope

_ROWS_PER_BATCH = 256
# The same probability may round differently when computed in a different block of rows.
_ROUNDING_TOLERANCE = 1e-9
_SCORE_SCHEMA = "query_id long, vec_id long, score double, part string"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized ``(vec_id, embedding, part)`` table and the routing tree for its partitions.

    Holds the vectors of the most common dimension. ``others`` has one index per other dimension.
    """

    vectors: DataFrame
    tree: PartitionTree | None
    dimension: int
    others: tuple["NeighbourIndex", ...] = ()


def build_index(
    vectors: DataFrame, sample_rows: int = 16_384, sample_rows_per_part: int = 256
) -> NeighbourIndex:
    """Index valid ``(vec_id, embedding)`` rows, fitting each router on at most ``sample_rows``.

    A row is invalid if its id is null or its vector is null, zero, or has a null or non-finite
    component. Inner products require equal dimensions, so each dimension is indexed and searched
    separately. Duplicate ids keep the lexicographically smallest vector. Other columns are
    ignored, and empty input produces an empty index.

    A router creates one partition per ``sample_rows_per_part`` sampled rows. A partition with more
    than ``sample_rows`` rows gets its own router unless it is mostly duplicates, so the partition
    count grows with the corpus. The index is materialized in the caller's scratch scope.
    """
    valid_vectors = materialize(_deduplicate_by_id(_filter_valid_vectors(vectors)))
    dimension_col, indexes = F.size("embedding"), []
    for dimension, _ in sorted(
        valid_vectors.groupBy(dimension_col).count().collect(), key=lambda row: -row[1]
    ):
        same_dim_vectors = valid_vectors.filter(dimension_col == dimension)
        tree, partitioned_vectors = build_partition_tree(
            same_dim_vectors, sample_rows, sample_rows_per_part
        )
        indexes.append(NeighbourIndex(partitioned_vectors, tree, dimension))
    if not indexes:
        return NeighbourIndex(valid_vectors.withColumn("part", F.lit("")), None, 0)
    return replace(indexes[0], others=tuple(indexes[1:]))


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    measured_queries: int = 512,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top k.

    Queries are ``(vec_id, embedding)`` rows, validated as in :func:`build_index`; invalid queries
    return no rows. The vector with the query's own id is excluded. Ranks start at 1, ties go to
    the smaller id, and a query has fewer than ``k`` results only if the index has fewer candidates.
    The score is the inner product in double precision. Recall is measured on at most
    ``measured_queries`` queries. A ``target_recall`` of 1 probes every partition instead, so the
    result is exact for all queries.
    """
    search_args = k, target_recall, measured_queries, block_rows
    results = (
        _search_matching_dimension(subindex, queries, *search_args)
        for subindex in (index, *index.others)
    )
    return reduce(DataFrame.union, results)


def _search_matching_dimension(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    measured_queries: int,
    block_rows: int,
) -> DataFrame:
    spark = queries.sparkSession
    with scratch_scope(spark) as materialize_result:
        matches_dimension = F.size("embedding") == index.dimension
        valid_queries = materialize(
            _deduplicate_by_id(_filter_valid_vectors(queries)).filter(matches_dimension)
        )
        sample = sample_vectors(valid_queries, measured_queries)
        if not len(sample):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        threshold = (
            calibrate_probe_threshold(index, sample, k, target_recall)
            if target_recall < 1
            else -np.inf
        )
        routed_queries = materialize(
            index.tree.probe(valid_queries, threshold, min_rows=k + 1)
        )
        tiles = _build_tiles(index, routed_queries, block_rows).groupBy(
            "part", "query_block", "vector_block"
        )

        def rerank(tile: pa.Table) -> pa.Table:
            is_query = tile["is_query"].to_numpy()
            return _compute_block_top_k(
                tile.filter(is_query), tile.filter(~is_query), k
            )

        return materialize_result(
            _select_top_k(tiles.applyInArrow(rerank, _SCORE_SCHEMA), k).drop("part")
        )


def calibrate_probe_threshold(
    index: NeighbourIndex, sample: pa.Table, k: int, recall: float
) -> float:
    """Return the log-probability threshold at which the ``sample`` queries reach ``recall``."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_block_top_k(sample, pa.table(batch), k).to_batches()

    ground_truth = _select_top_k(
        index.vectors.mapInArrow(search_brute_force, _SCORE_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 0.0
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    query_targets = sample.take(query_indices).append_column(
        "target", ground_truth["part"]
    )
    scored_targets = index.tree.log_chances(
        index.vectors.sparkSession.createDataFrame(query_targets)
    )
    log_probs = scored_targets.select("log_chance").toArrow()["log_chance"].to_numpy()
    return (
        float(np.quantile(log_probs, 1 - recall, method="lower")) - _ROUNDING_TOLERANCE
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda v: v != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _build_tiles(
    index: NeighbourIndex, routed_queries: DataFrame, block_rows: int
) -> DataFrame:
    """Pair every query block with every vector block within each partition."""
    query_blocks = count_blocks(routed_queries, block_rows, "query_blocks")
    vector_blocks = count_blocks(index.vectors, block_rows, "vector_blocks")
    block_counts = materialize(query_blocks.join(vector_blocks, "part"))

    def replicate_across_blocks(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return df.join(block_counts, "part").select(
            "vec_id",
            "embedding",
            "part",
            F.lit(block_col == "query_block").alias("is_query"),
            F.pmod(F.hash("vec_id"), F.col(f"{block_col}s")).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )

    return replicate_across_blocks(
        routed_queries, "query_block", "vector_block"
    ).unionByName(replicate_across_blocks(index.vectors, "vector_block", "query_block"))


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score", "part")
    return ranked.filter(F.col("rank") <= k)


def _compute_block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the exact top ``k`` from a block of candidates for each query in a block."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    query_ids = queries["vec_id"].to_numpy()
    candidates = candidates.sort_by("vec_id")
    if len(queries) and len(candidates):
        candidates = candidates.filter(
            _count_prior_duplicates(as_matrix(candidates["embedding"])) <= k
        )
        ids = candidates["vec_id"].to_numpy()
        vectors = as_matrix(candidates["embedding"])
        query_vectors = as_matrix(queries["embedding"])
        for start in range(0, len(queries), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            rows, columns, scores = _find_nearest(
                query_vectors[row_slice], vectors, query_ids[row_slice, None] == ids, k
            )
            results.append((rows + start, columns, scores))
    rows, columns, scores = (np.concatenate(chunks) for chunks in zip(*results))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": candidates["vec_id"].take(columns),
            "score": scores,
            "part": candidates["part"].take(columns),
        }
    )


def _find_nearest(
    query_vectors: np.ndarray, vectors: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple:
    """Return ``(rows, columns, scores)`` of each query's top ``k``; ties go to the lowest column.

    Matrix multiplication rounds differently from block to block, so it is only used to shortlist
    candidates, with a margin. Final scores are summed in a fixed order to be deterministic.
    """
    approx_scores = np.where(is_self_match, -np.inf, query_vectors @ vectors.T)
    kth_scores = np.partition(approx_scores, -min(k, len(vectors)), axis=1)[
        :, -min(k, len(vectors))
    ]
    margin = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        (approx_scores >= (kth_scores - margin)[:, None]) & ~is_self_match
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(query_vectors.T, vectors.T):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((columns, -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], scores[order]


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors preceding each one. Only the first few can reach the top k."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(as_bytes, kind="stable")
    prior_counts = np.empty(len(order), np.int64)
    prior_counts[order] = np.arange(len(order)) - np.searchsorted(
        as_bytes[order], as_bytes[order]
    )
    return prior_counts
