"""Near-duplicate document clustering with an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed under every (coordinate, value) pair of its signature. Two similar
   documents collide in at least T posting lists, so they still collide after each drops its T - 1
   longest lists. Only the remaining prefix is joined (prefix filtering), which skips the long
   lists caused by boilerplate.
3. Posting lists with the same smallest document id (the pivot) form a candidate bucket. Within a
   bucket, a task counts collisions, verifies pairs with at least T on their full shingle sets, and
   emits a spanning forest.
4. A large bucket is first linked in overlapping blocks, at linear cost. Members with too many
   unique shingles to match any other are then pruned, which removes those that share only
   boilerplate. If many remain outside the largest group, the same bound is applied across groups.
   Members still outside the largest group are then compared with all other members.

No step emits all pairs within a group, and no candidate is dropped because of posting list size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.texts import (
    Words,
    mix64,
    lengths_to_offsets,
    apply_text_udf,
    ngram_hashes,
    iter_text_slices,
    text_or_empty,
    with_struct_fields,
)
from regionfeed.operators.components import connected_components
from regionfeed.operators.relational import lookup_table
from regionfeed.scratch import materialize, materialize_and_count, scratch_scope

# Each document counts as at least this many bytes, which also bounds the rows per block.
_MIN_DOC_WEIGHT = 4096
_SHINGLES_PER_BATCH = 1024
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search settings for near-duplicate detection.

    A pair at exactly ``min_percent`` similarity is missed with probability at most ``miss_rate``;
    more similar pairs are missed far less often. ``block_bytes`` bounds memory per task and does
    not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5
    block_bytes: int = 1 << 20

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        similarity = self.min_percent / 100
        miss_prob = 0.0
        for count in range(self.coordinates):
            n_combinations = math.comb(self.coordinates, count)
            miss_prob += (
                n_combinations
                * similarity**count
                * (1 - similarity) ** (self.coordinates - count)
            )
            if miss_prob > self.miss_rate:
                return max(count, 1)
        return self.coordinates


def group_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by its set of shingles: word n-grams, split on ASCII whitespace,
    lowercased (A-Z only) and compared by 64-bit hash. A text shorter than one n-gram is a single
    shingle. Documents are linked if the Jaccard similarity of their full sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks the document with that id.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null component. Rows that share an id must be exact duplicates and get the same
    result. Very long texts are not truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with scratch_scope(docs.sparkSession) as materialize_result:
        sketch = apply_text_udf(
            partial(_sketch_texts, settings), _SKETCH_SCHEMA, F.col("text")
        )
        weight = F.greatest(F.octet_length("text"), F.lit(_MIN_DOC_WEIGHT))
        sketches = materialize(
            with_struct_fields(texts.withColumn("weight", weight), sketch).drop("text")
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        representative = F.min(F.struct("doc_id", "weight", "signature")).alias("first")
        by_digest = sketches.filter(is_eligible).groupBy("digest").agg(representative)
        distinct_sets = materialize(by_digest.select("digest", "first.*"))
        components = _find_duplicate_components(distinct_sets, texts, settings)
        digest_labels = _with_labels(distinct_sets, components).select(
            "digest", "label"
        )
        component_id = F.when(is_eligible, F.col("label")).otherwise(F.col("doc_id"))
        return materialize_result(
            sketches.join(digest_labels, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, deduplicated by non-null id."""
    assignments = group_near_duplicates(docs, settings).dropna(subset="doc_id")
    ids = (
        assignments.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_ids, n_repeated = materialize_and_count(ids, F.col("kept"))
    unique_docs = docs.join(
        _hint_shuffle_hash(duplicate_ids.select("doc_id")), "doc_id", "anti"
    ).select(docs["*"])
    if not n_repeated:
        return unique_docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    repeated_rows = rows.join(
        lookup_table(duplicate_ids.filter("kept").select("doc_id")), "doc_id", "semi"
    )
    return unique_docs.union(repeated_rows.dropDuplicates(["doc_id"]).select("row.*"))


def _hint_shuffle_hash(ids: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, to avoid sorting texts or broadcasting corpus-sized id tables."""
    return ids.hint("shuffle_hash")


def _iter_shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for row_slice in iter_text_slices(texts):
        words = Words.of(texts[row_slice])
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, length)
        for start, end in zip(words.first_word, words.first_word[1:]):
            if end - start >= length:
                doc_shingles = np.sort(shingles[start : end - length + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            else:
                yield (
                    ngram_hashes(hashes[start:end], int(end - start))
                    if end > start
                    else hashes[:0]
                )


def _compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))[:, None] | 1
    signatures = np.full((len(shingle_sets), n_permutations), ~np.uint64(0))
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures.view(np.int64)


def _sketch_texts(settings: MinHash, texts: pa.Array) -> dict:
    shingle_sets = list(_iter_shingle_sets(texts, settings.shingle_words))
    signatures = _compute_signatures(shingle_sets, settings.coordinates)
    offsets = np.arange(len(texts) + 1) * settings.coordinates
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
    }


def _find_duplicate_components(
    distinct_sets: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Return ``(node, component)`` for each document connected to one with a smaller id."""
    members = materialize(_build_candidate_buckets(distinct_sets, settings))
    is_large = F.col("blocks") > 1
    bucket_sizes = members.groupBy("pivot").agg(
        F.count("*").alias("n"), _n_blocks(settings).alias("blocks")
    )
    bucket_sizes, n_large = materialize_and_count(
        bucket_sizes.filter(F.col("n") > 1).drop("n"), is_large
    )
    members = members.join(bucket_sizes, "pivot")
    # Texts are half the size of their shingle sets, so shuffle texts and re-shingle in each tile.
    candidate_texts = materialize(
        texts.join(_hint_shuffle_hash(members.select("doc_id")), "doc_id", "semi")
    )

    # Assign each member to two random blocks so that a large group stays connected across blocks.
    block_ids = F.array(
        *(_assign_random_block(F.col("blocks"), seed) for seed in range(2))
    )
    tiles = members.select(
        "pivot",
        "doc_id",
        F.col("doc_id").alias("label"),
        F.explode(F.array_distinct(block_ids)).alias("tile"),
    )
    components = connected_components(
        materialize(_link_tiles(tiles, candidate_texts, settings))
    )
    if not n_large:
        return components
    large_bucket_members = members.filter(is_large).drop("blocks")
    large_bucket_texts = candidate_texts.join(
        _hint_shuffle_hash(large_bucket_members.select("doc_id")), "doc_id", "semi"
    )
    candidates = large_bucket_members.join(
        find_unmatchable_texts(large_bucket_texts, settings), "doc_id", "anti"
    )
    labelled = materialize(_with_labels(candidates, components))
    block_plan, n_multi_block = materialize_and_count(
        _plan_bucket_blocks(labelled, settings), F.col("outer") > 1
    )
    if n_multi_block:
        labelled = materialize(
            _prune_by_overlap_bound(labelled, candidate_texts, settings)
        )
        block_plan = materialize(_plan_bucket_blocks(labelled, settings))
    edges, n_edges = materialize_and_count(
        _link_tiles(
            _build_cross_group_tiles(labelled, block_plan), candidate_texts, settings
        )
    )
    return connected_components(edges.union(components)) if n_edges else components


def _with_shingles(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles`` and their count ``n``."""

    def compute_shingles(batch: pa.Array) -> dict:
        shingle_sets = _iter_shingle_sets(batch, settings.shingle_words)
        return {"shingles": [shingles.view(np.int64) for shingles in shingle_sets]}

    shingled = with_struct_fields(
        texts, apply_text_udf(compute_shingles, "shingles array<long>", F.col("text"))
    )
    return shingled.withColumn("n", F.size("shingles").cast("long")).drop("text")


def find_unmatchable_texts(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return ids of texts with too few shingles in any other text to reach the threshold."""
    shingled = _with_shingles(texts, settings)
    doc_shingles = shingled.select(
        "doc_id", "n", F.explode("shingles").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last"),
        F.min("n").alias("n"),
    )
    unique_counts = (
        shingle_stats.filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id", "n")
        .count()
    )
    max_overlap = F.col("n") - F.col("count")
    return unique_counts.filter(
        100 * max_overlap < settings.min_percent * F.col("n")
    ).select("doc_id")


def _prune_by_overlap_bound(
    labelled: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Drop members whose Jaccard upper bound rules out a match with any other group.

    The bound is safe: a member's overlap with a member of another group is limited to its shingles
    that occur in several groups, and the other member is no smaller than the bucket's smallest.
    """
    members = labelled.select("doc_id", "label").distinct()
    member_texts = texts.join(_hint_shuffle_hash(members), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    shingled = materialize(_with_shingles(member_texts, settings))
    doc_shingles = shingled.select(
        "doc_id", "label", "n", F.explode("shingles").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_shingles = doc_shingles.join(
        materialize(shingle_stats.filter("is_shared").select("shingle")),
        "shingle",
        "semi",
    )
    max_overlap = F.col("count")
    n = F.col("n")
    min_percent = settings.min_percent
    shared_counts = (
        shared_shingles.groupBy("doc_id", "n")
        .count()
        .filter(100 * max_overlap >= min_percent * n)
    )
    candidates = materialize(labelled.join(shared_counts, "doc_id"))
    min_sizes = materialize(candidates.groupBy("pivot").agg(F.min(n).alias("smallest")))
    can_match = 100 * max_overlap >= min_percent * (n + F.col("smallest") - max_overlap)
    return (
        candidates.join(min_sizes, "pivot").filter(can_match).select(*labelled.columns)
    )


def _build_candidate_buckets(distinct_sets: DataFrame, settings: MinHash) -> DataFrame:
    """Return ``(pivot, doc_id, weight)`` for each pivot of a document's prefix posting lists."""
    postings = distinct_sets.select(
        "doc_id", "weight", F.posexplode("signature").alias("coordinate", "value")
    ).select("doc_id", "weight", F.xxhash64("coordinate", "value").alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("pivot")
    )
    # Singleton lists are the shortest, so they count towards the prefix but yield no candidates.
    shared_postings = postings.join(
        materialize(list_stats.filter(F.col("length") > 1)), "list"
    )
    lists_by_length = F.sort_array(F.collect_list(F.struct("length", "list", "pivot")))
    doc_lists = shared_postings.groupBy("doc_id", "weight").agg(
        lists_by_length.alias("lists")
    )
    prefix_length = F.greatest(F.size("lists") - settings.min_collisions + 1, F.lit(0))
    pivots = F.array_distinct(F.slice("lists", 1, prefix_length)["pivot"])
    return doc_lists.select(F.explode(pivots).alias("pivot"), "doc_id", "weight")


def _n_blocks(settings: MinHash) -> Column:
    return F.least(F.ceil(F.sum("weight") / settings.block_bytes), F.count("*"))


def _assign_random_block(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "pivot", F.lit(seed)), n_blocks)


def _with_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("label", "doc_id"))


def _plan_bucket_blocks(labelled: DataFrame, settings: MinHash) -> DataFrame:
    """Return each multi-group bucket's largest group and the block counts inside and outside it."""
    groups = labelled.groupBy("pivot", "label").agg(F.sum("weight").alias("weight"))
    largest_group = F.max(F.struct("weight", "label"))
    totals = groups.groupBy("pivot").agg(
        largest_group.alias("main"), F.sum("weight").alias("total")
    )
    outer_bytes = F.col("total") - F.col("main.weight")
    block_bytes = settings.block_bytes
    return totals.filter(outer_bytes > 0).select(
        "pivot",
        F.col("main.label").alias("main"),
        F.ceil(outer_bytes / block_bytes).alias("outer"),
        F.ceil(F.col("main.weight") / block_bytes).alias("inner"),
    )


def _build_cross_group_tiles(labelled: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside the largest group with every other member."""
    # Blocks outside the largest group are numbered first. A tile id encodes (min block, max block).
    n_outer, n_inner = F.col("outer"), F.col("inner")
    is_outside_main = F.col("label") != F.col("main")
    block_id = F.when(is_outside_main, _assign_random_block(n_outer)).otherwise(
        n_outer + _assign_random_block(n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_outer + F.when(is_outside_main, n_inner).otherwise(0) - 1
    )
    replicated = labelled.join(block_plan, "pivot").withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_id = F.least(block_id, "partner") * (n_outer + n_inner) + F.greatest(
        block_id, "partner"
    )
    return replicated.select("pivot", "doc_id", "label", tile_id.alias("tile"))


def _link_tiles(tiles: DataFrame, texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return edges ``(a, b)`` that connect the labels of similar documents within each tile."""
    min_collisions = settings.min_collisions

    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        shingle_sets = list(
            _iter_shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
        )
        signatures = _compute_signatures(shingle_sets, settings.coordinates)
        new_labels = _merge_labels(
            old_labels,
            signatures,
            _ShingleSets(shingle_sets),
            min_collisions,
            settings.min_percent,
        )
        changed = old_labels != new_labels
        return pa.table({"a": old_labels[changed], "b": new_labels[changed]})

    tile_texts = tiles.join(texts, "doc_id").drop("doc_id")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_edges, "a long, b long"
    )


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded for vectorized one-against-all intersection."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._ids = encoded.indices.to_numpy().astype(np.intp)
        self._offsets = lengths_to_offsets(self.sizes)
        self._n_distinct = len(encoded.dictionary)

    def overlaps(self, index: int) -> np.ndarray:
        in_set = np.zeros(self._n_distinct, bool)
        in_set[self._ids[self._offsets[index] : self._offsets[index + 1]]] = True
        return np.add.reduceat(in_set[self._ids], self._offsets[:-1], dtype=np.int64)


def _merge_labels(
    labels: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: _ShingleSets,
    min_collisions: int,
    min_percent: int,
) -> np.ndarray:
    """Merge the labels of similar members, skipping pairs that already share a label."""
    labels = labels.copy()
    for i in range(len(labels) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[
            (signatures[candidates] == signatures[i]).sum(axis=1) >= min_collisions
        ]
        if len(candidates):
            intersection = shingle_sets.overlaps(i)[candidates]
            union = (
                shingle_sets.sizes[i] + shingle_sets.sizes[candidates] - intersection
            )
            matched_labels = labels[
                np.append(candidates[100 * intersection >= min_percent * union], i)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
