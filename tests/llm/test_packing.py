"""Tests that packing preserves all tokens, respects capacity, and improves on best-fit decreasing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionfeed.llm import queries
from regionfeed.llm.grouping import Island
from regionfeed.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from regionfeed.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_texts,
    add_text_columns,
)
from tests.support import create_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_sequences(packed_df, capacity: int) -> int:
    """Return the sequence count, asserting each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def generate_triplet_sizes(num_bins: int) -> list[int]:
    """Generate sizes that exactly fill ``num_bins`` bins of 1000 but pack poorly with best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 480, num_bins)
    second = rng.integers(250, 270, num_bins)
    return sorted(
        [*first.tolist(), *second.tolist(), *(1000 - first - second).tolist()]
    )


def generate_best_fit_counterexamples(num_cases: int) -> list[tuple[list[int], int]]:
    """Generate ``(sizes, min_bins)`` cases where best-fit decreasing is suboptimal at capacity 100."""
    rng, cases = np.random.default_rng(3), []
    while len(cases) < num_cases:
        sizes = rng.integers(18, 56, 11).tolist()
        best_fit_bins = brute_force.count_best_fit_decreasing_bins(sizes, 100)
        if sum(sizes) <= 100 * (best_fit_bins - 1):
            min_bins = brute_force.compute_min_bins(sizes, 100)
            cases += [(sizes, min_bins)] * (min_bins < best_fit_bins)
    return cases


def test_island_finds_optimum_when_best_fit_is_suboptimal():
    for sizes, min_bins in generate_best_fit_counterexamples(60):
        island = Island(np.array(sizes), 100, seed=[0])
        best, *_ = island.evolve(island.founders(6), size=6, children=300)
        assert island.fewest_possible <= min_bins == best.max() + 1


def test_packing_finds_optimum_when_best_fit_is_suboptimal(spark):
    for sizes, min_bins in generate_best_fit_counterexamples(2):
        pieces_df = create_df(
            spark, PIECES_SCHEMA, [(n, 0, size) for n, size in enumerate(sizes)]
        )
        assert count_sequences(pack_pieces(pieces_df, 100), 100) == min_bins


def test_crossover_and_mutation_produce_complete_valid_packings():
    island = Island(np.random.default_rng(1).integers(1, 101, 300), 100, seed=[0])
    receiver, *donors = island.founders(6)
    for donor in donors:
        child = island.mutate(island.cross(receiver, donor))
        bin_loads = np.bincount(child, island.sizes)
        assert len(child) == 300 and 0 < bin_loads.min() and bin_loads.max() <= 100


def test_evolution_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = generate_triplet_sizes(60)
    pieces_df = create_df(
        spark, PIECES_SCHEMA, [(n, 0, size) for n, size in enumerate(sizes)]
    )
    packed_df = pack_pieces(pieces_df, 1000)
    assert (
        60
        <= count_sequences(packed_df, 1000)
        <= brute_force.count_best_fit_decreasing_bins(sizes, 1000) - 3
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(7), 1000)
    ) == collect_sorted_rows(packed_df)


def test_batched_packing_with_skewed_lengths_stays_close_to_best_fit(spark):
    sizes = [*np.random.default_rng(2).integers(1, 101, 4000).tolist(), *[37] * 2000]
    pieces_df = create_df(
        spark, PIECES_SCHEMA, [(n, 0, size) for n, size in enumerate(sizes)]
    )
    packed_df = pack_pieces(pieces_df, 100, EvolutionConfig(lot_pieces=1000))
    assert packed_df.count() == len(sizes)
    assert count_sequences(
        packed_df, 100
    ) <= 1.01 * brute_force.count_best_fit_decreasing_bins(sizes, 100)


def test_edge_case_documents_round_trip_through_sequences(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(0, 3000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    docs_df = add_text_columns(create_documents_df(spark, texts), "length", "ids")
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), capacity=64, end_id=2
    )
    assert collect_sorted_rows(
        pieces_df.filter("doc_id > 4"), "doc_id", "piece", "start", "length"
    ) == [
        (5, 0, 0, 64),
        (6, 0, 0, 1),
        (6, 1, 1, 64),
        (7, 0, 0, 64),
        (7, 1, 64, 64),
    ]
    restored = defaultdict(dict)
    for _, ids, sequence_pieces in collect_sorted_rows(
        assemble_sequences(pack_pieces(pieces_df, 64))
    ):
        for offset, length, doc_id, piece in sequence_pieces:
            restored[doc_id][piece] = np.frombuffer(ids, "<u4")[
                offset : offset + length
            ].tolist()
    for doc_id, text in enumerate(texts):
        restored_ids = [
            token for _, ids in sorted(restored[doc_id].items()) for token in ids
        ]
        assert restored_ids == [*library_ids(text), 2]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, tmp_path):
    pieces_df = create_df(
        spark, PIECES_SCHEMA, [(1, 0, 6), (1, 0, 6), (None, None, 4), (None, None, 4)]
    )
    packed_df = pack_pieces(
        add_text_columns(pieces_df, "offset", "lot", "row", "order"), 10
    )
    assert count_sequences(packed_df, 10) == 2
    assert (
        collect_sorted_rows(packed_df, "lot", "row", F.col("`a.b`"))
        == [("mine",) * 3] * 4
    )
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.packed_sequences(spark, str(tmp_path))) == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_query_packs_every_token(spark, sample_dir, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 2]
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    packed_df = queries.packed_sequences(spark, sample_dir)
    pieces = collect_sorted_rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
    lengths = [piece[2] for piece in pieces]
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert count_sequences(
        packed_df, 1024
    ) <= brute_force.count_best_fit_decreasing_bins(lengths, 1024)
