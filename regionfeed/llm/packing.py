"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized ones.

Pieces are split into lots: bounded-size partitions stratified by length. Each lot is bin-packed by
an island-model genetic algorithm with a ring topology and one task per island. Between epochs, each
island's best packing migrates to the next through a shuffle. All randomness is seeded, so task
retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.llm.grouping import Island
from regionfeed.llm.texts import (
    lengths_to_offsets,
    pack_strings,
    iter_text_slices,
    text_or_empty,
    unpack_strings,
)
from regionfeed.llm.tokens import TOKEN_ID_BYTES, SharedTokenizer
from regionfeed.scratch import materialize, scratch_scope

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_POPULATION_SCHEMA = "lot long, island int, sizes binary, packing binary"
_PLACEMENT_SCHEMA = "lot long, item int, bin long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The cost per piece is independent of corpus size."""

    lot_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only a document's first piece may be shorter than ``capacity``. A null or empty text
    yields only ``end_id``. Duplicate rows are processed independently, and other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                encoded = tokenizer.encode(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], encoded, capacity, end_id
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Other columns pass through, and existing ``sequence_id`` and
    ``offset`` columns are overwritten. The result is deterministic up to the order of tied rows.
    Empty input produces empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    rows = input_df.select(
        F.struct(input_df["*"]).alias("row"),
        "length",
        F.xxhash64("doc_id", "piece").alias("order"),
    )
    with scratch_scope(pieces.sparkSession) as persist_result:
        rows = materialize(rows)
        is_invalid = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
        n_pieces, n_invalid = rows.agg(F.count("*"), F.count_if(is_invalid)).first()
        if n_invalid:
            raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
        n_lots = max(-(-n_pieces // config.lot_pieces), 1)
        items = materialize(_partition_round_robin(rows, n_lots))
        placements = _assign_bins(
            _evolve_islands(items, n_lots, capacity, config), capacity
        )
        sequence_id = F.col("bin") * n_lots + F.col("lot")
        packed = items.join(placements, ["lot", "item"])
        return persist_result(
            packed.select("row.*", sequence_id.alias("sequence_id"), "offset")
        )


def pack_with_ids(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Run :func:`pack_pieces` on :func:`tokenize_into_pieces` output, shuffling ``ids`` only once.

    The large ``ids`` column is materialized in the caller's scratch scope and joined back after
    the lengths are packed.
    """
    materialized = materialize(
        pieces.withColumn("number", F.monotonically_increasing_id())
    )
    lengths = materialized.select("number", "doc_id", "piece", "length")
    placements = pack_pieces(lengths, capacity, config).select(
        "number", "sequence_id", "offset"
    )
    return materialized.join(placements.hint("shuffle_hash"), "number").drop("number")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered ``ids`` and piece metadata for attention masks."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            F.col("parts.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, offsets = unpack_strings(encoded)
    ids = np.insert(np.frombuffer(data, "<u4"), offsets[1:] // TOKEN_ID_BYTES, end_id)
    token_counts = np.diff(offsets) // TOKEN_ID_BYTES + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack_strings(ids, lengths_to_offsets(lengths) * TOKEN_ID_BYTES).cast(
                pa.binary()
            ),
        }
    )


def _partition_round_robin(rows: DataFrame, n_lots: int) -> DataFrame:
    """Assign pieces to lots round-robin by length, then index each lot's pieces, longest first.

    Rows are ranked within ``n_lots`` hash buckets, so no length becomes a hot key.
    """
    bucket = F.pmod("order", F.lit(n_lots))
    bucket_rank = F.row_number().over(
        Window.partitionBy(bucket).orderBy("length", "order")
    )
    partitioned = rows.withColumn("lot", F.pmod(bucket_rank + bucket, F.lit(n_lots)))
    lot_rank = F.row_number().over(
        Window.partitionBy("lot").orderBy(F.desc("length"), "order")
    )
    return partitioned.withColumn("item", lot_rank - 1)


def _evolve_islands(
    items: DataFrame, n_lots: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the final population of every island."""

    def make_epoch_udf(epoch: int):
        def evolve_island(group: pa.Table) -> pa.Table:
            lot = group["lot"][0].as_py()
            island = group["island"][0].as_py()
            sizes = group["sizes"][0].as_py()
            seed = [config.seed, lot, island, epoch]
            solver = Island(np.frombuffer(sizes, np.int32), capacity, seed)
            serialized = sorted(filter(None, group["packing"].to_pylist()))
            population = [
                np.frombuffer(packing, np.int32).astype(np.int64)
                for packing in serialized
            ]
            population = population or solver.founders(config.population)
            survivors = solver.evolve(population, config.population, config.children)
            target_islands = [island] * len(survivors) + [(island + 1) % config.islands]
            with_migrant = [*survivors, survivors[0]]
            return pa.table(
                {
                    "lot": [lot] * len(target_islands),
                    "island": pa.array(target_islands, pa.int32()),
                    "sizes": [sizes] * len(target_islands),
                    "packing": [
                        packing.astype(np.int32).tobytes() for packing in with_migrant
                    ],
                }
            )

        return evolve_island

    def init_islands(group: pa.Table) -> pa.Table:
        sizes = np.sort(group["length"].to_numpy().astype(np.int32))[::-1].tobytes()
        return pa.table(
            {
                "lot": [group["lot"][0].as_py()] * config.islands,
                "island": pa.array(range(config.islands), pa.int32()),
                "sizes": [sizes] * config.islands,
                "packing": pa.nulls(config.islands, pa.binary()),
            }
        )

    populations = (
        items.select("lot", "length")
        .groupBy("lot")
        .applyInArrow(init_islands, _POPULATION_SCHEMA)
    )
    # Islands are small but compute-heavy, so AQE must not coalesce their partitions.
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_lots * config.islands, 4 * parallelism)
    for epoch in range(config.epochs):
        islands = populations.repartition(n_tasks, "lot", "island").groupBy(
            "lot", "island"
        )
        populations = islands.applyInArrow(make_epoch_udf(epoch), _POPULATION_SCHEMA)
    return populations


def _assign_bins(populations: DataFrame, capacity: int) -> DataFrame:
    """Return each item's bin and offset in the lowest-cost packing of its lot."""

    def compute_placements(group: pa.Table) -> pa.Table:
        solver = Island(
            np.frombuffer(group["sizes"][0].as_py(), np.int32), capacity, [0]
        )
        packings = (
            np.frombuffer(packing, np.int32)
            for packing in sorted(group["packing"].to_pylist())
        )
        best = min(packings, key=solver.cost).astype(np.int64)
        order = np.argsort(best, kind="stable")
        starts = lengths_to_offsets(solver.sizes[order])[:-1]
        return pa.table(
            {
                "lot": np.full(len(order), group["lot"][0].as_py()),
                "item": order.astype(np.int32),
                "bin": best[order],
                "offset": starts - starts[np.searchsorted(best[order], best[order])],
            }
        )

    return populations.groupBy("lot").applyInArrow(
        compute_placements, _PLACEMENT_SCHEMA
    )
