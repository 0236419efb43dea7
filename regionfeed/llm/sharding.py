"""Partition ordered groups of rows into contiguous shards, minimising the largest shard.

A capacity is feasible if greedy, in-order packing fits all groups into the available shards; binary
search finds the smallest one. Instead of collecting every group, the search runs on a histogram of
key ranges and solves a relaxation in which a multi-group range can be split anywhere. Ranges that
contain a cut are re-aggregated at a finer granularity until every cut is on a group boundary. An
optimum of the relaxation that is feasible for the original problem is also optimal for it, so the
result is exact.

Rows are processed with built-in DataFrame functions only.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.scratch import materialize, scratch_scope

# The initial histogram has up to 2**12 ranges; refining a range yields up to 2**8 subranges.
FIRST_BITS, REFINE_BITS = 12, 8
CELLS_PER_SHARD = 1024


class KeyRange(NamedTuple):
    low: int
    high: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.low == self.high


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column, row_key: Column
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (consecutive from 0 within each shard).

    Rows with the same integer ``group_key`` share a shard, and shards are ordered by that key; use
    a text hash to co-locate duplicates. The split minimises the total ``size`` of the largest
    shard. An oversized group gets its own shard, and the remaining shards are still balanced.
    Slots are a deterministic shuffle by ``row_key``; rows with equal keys get adjacent slots.

    Null keys are treated as 0, and null sizes or sizes below 1 as 1. With too few groups, trailing
    shards are empty. All rows are preserved, and existing ``shard`` and ``slot`` columns are
    replaced. Empty input returns no rows. ``df`` is scanned three times, so materialize it first.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.coalesce(group_key.cast("long"), F.lit(0))
    with scratch_scope(df.sparkSession):
        sizes_df = df.select(
            key.alias("key"), F.greatest(size, F.lit(1)).cast("long").alias("size")
        )
        groups_df = materialize(
            sizes_df.groupBy("key").agg(F.sum("size").alias("size"))
        )
        boundaries = _find_shard_boundaries(groups_df, n_shards)
    payload_df = df.drop("shard", "slot")
    sharded_df = df.select(
        F.struct(payload_df["*"]).alias("row"),
        _binary_search_shard(key, boundaries, 0, len(boundaries)).alias("shard"),
        F.xxhash64(row_key).alias("order"),
    )
    return _assign_slots(sharded_df).select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str, size: Column) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet and return a manifest of the files.

    Output is partitioned into ``shard=N`` directories. A large shard is written by several tasks,
    so each file holds a sorted, contiguous range of slots. The manifest is read back from the
    output and lists ``shard``, ``file``, ``first_slot``, ``n_rows`` and ``size`` per file, which
    lets a loader resume from any slot.

    Empty shards have no directory, and null sizes count as 0. Fails if ``path`` already exists.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    file = written_df.metadataColumn("_metadata")["file_path"].alias("file")
    sizes_df = written_df.select(
        "shard", "slot", file, F.coalesce(size, F.lit(0)).alias("size")
    )
    return sizes_df.groupBy("shard", "file").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_rows"),
        F.sum("size").alias("size"),
    )


def _find_shard_boundaries(groups_df: DataFrame, n_shards: int) -> list[int]:
    """Return the minimum key of each shard except the first."""
    ranges = _summarize_key_ranges(groups_df, F.shiftright("key", 64 - FIRST_BITS))
    while ranges:
        cumulative = _CumulativeRanges(ranges)
        capacity = cumulative.smallest_capacity(n_shards)
        to_refine = cumulative.ranges_split_by(
            cumulative.greedy_cuts(capacity, n_shards)
        )
        if not to_refine:
            return [
                ranges[index].low for index in cumulative.even_cuts(capacity, n_shards)
            ]
        subranges = _summarize_key_ranges(groups_df, _subrange_start_key(to_refine))
        ranges = sorted([*set(ranges).difference(to_refine), *subranges])
    return []


def _subrange_start_key(ranges: list[KeyRange]) -> Column:
    """Map each key to the start of its subrange, or to null if it is outside ``ranges``."""
    cases = []
    for low, high, _ in ranges:
        shift = max((low ^ high).bit_length() - REFINE_BITS, 0)
        start_expr = f"greatest(shiftleft(shiftright(key, {shift}), {shift}), {low}L)"
        cases.append(f"WHEN key BETWEEN {low}L AND {high}L THEN {start_expr}")
    return F.expr(f"CASE {' '.join(cases)} END")


def _summarize_key_ranges(groups_df: DataFrame, bucket: Column) -> list[KeyRange]:
    bucketed_df = groups_df.withColumn("part", bucket).filter(F.col("part").isNotNull())
    stats_df = (
        bucketed_df.groupBy("part")
        .agg(F.min("key"), F.max("key"), F.sum("size"))
        .drop("part")
    )
    return sorted(KeyRange(*row) for row in stats_df.collect())


class _CumulativeRanges:
    """Prefix sums over sorted key ranges. Offsets are measured in cumulative size."""

    def __init__(self, ranges: list[KeyRange]):
        self.ranges = ranges
        self.edges = [0, *accumulate(key_range.size for key_range in ranges)]
        self.total = self.edges[-1]

    def reach(self, start: int, capacity: int) -> int:
        """Return the maximum end offset of a shard at ``start``, covering at least one group."""
        limit = start + capacity
        if limit >= self.total:
            return self.total
        index = bisect_right(self.edges, limit) - 1
        if not self.ranges[index].is_one_group:
            return limit
        return self.edges[index] if self.edges[index] > start else self.edges[index + 1]

    def greedy_cuts(self, capacity: int, n_shards: int) -> list[int]:
        cuts = [0]
        for _ in range(n_shards):
            cuts.append(self.reach(cuts[-1], capacity))
        return cuts[1:]

    def smallest_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, n_shards)[-1] == self.total

        return bisect_left(range(self.total + 1), True, lo=1, key=is_feasible)

    def ranges_split_by(self, cuts: list[int]) -> list[KeyRange]:
        """Return the multi-group ranges that contain a cut, or are adjacent to one that does.

        Adjacent ranges are included because the cut may move into them after refinement.
        """
        cut_indices = ((cut, bisect_right(self.edges, cut) - 1) for cut in cuts)
        split_indices = {
            index for cut, index in cut_indices if self.edges[index] != cut
        }
        candidates = {
            r
            for index in split_indices
            for r in self.ranges[max(index - 1, 0) : index + 2]
        }
        return sorted(r for r in candidates if not r.is_one_group)

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the indices of the ranges that start a new shard.

        Spare capacity is spread across the shards instead of being left in the last one.
        """
        earliest_cuts = [len(self.ranges)]
        for _ in range(n_shards - 1):
            end = earliest_cuts[-1]
            start = bisect_left(self.edges, self.edges[end] - capacity)
            is_oversized_group = (
                end and start == end and self.ranges[end - 1].is_one_group
            )
            earliest_cuts.append(start - 1 if is_oversized_group else start)
        cuts = [0]
        for n_remaining in range(n_shards - 1, 0, -1):
            start = self.edges[cuts[-1]]
            latest_cut = bisect_right(self.edges, self.reach(start, capacity)) - 1
            feasible_cuts = range(
                max(earliest_cuts[n_remaining], cuts[-1] + 1), latest_cut + 1
            )
            if not feasible_cuts:
                break
            target_offset = start + (self.total - start) / (n_remaining + 1)
            cuts.append(
                min(
                    feasible_cuts,
                    key=lambda index: abs(self.edges[index] - target_offset),
                )
            )
        return [index for index in cuts[1:] if index < len(self.ranges)]


def _binary_search_shard(
    key: Column, boundaries: list[int], low: int, high: int
) -> Column:
    """Build a balanced CASE WHEN tree that maps ``key`` to a shard from ``low`` to ``high``."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    lower_branch = F.when(
        key < boundaries[mid], _binary_search_shard(key, boundaries, low, mid)
    )
    return lower_branch.otherwise(_binary_search_shard(key, boundaries, mid + 1, high))


def _assign_slots(sharded_df: DataFrame) -> DataFrame:
    """Number each shard's rows by hash bucket, so that no task sorts a whole shard or group."""
    bucketed_df = sharded_df.withColumn("cell", F.pmod("order", F.lit(CELLS_PER_SHARD)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    counts_df = bucketed_df.groupBy("shard", "cell").count()
    offsets_df = counts_df.select(
        "shard", "cell", (running_total - F.col("count")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("order")
    )
    joined_df = bucketed_df.join(offsets_df, ["shard", "cell"])
    return joined_df.withColumn("slot", F.col("offset") + row_number - 1)
