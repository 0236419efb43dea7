"""Tests for the skew-handling operators against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from regionfeed.limits import BROADCAST_BYTES
from regionfeed.operators.components import connected_components
from regionfeed.operators.gaps import find_adjacent_values
from regionfeed.operators.ordering import (
    collect_in_order,
    find_skewed_groups,
    rank_within_groups,
    sort_with_row_ids,
)
from regionfeed.operators.relational import (
    broadcast_if_small,
    lookup_table,
    get_latest_by_key,
)
from regionfeed.queries import get_query
from regionfeed.schema import TIMELINE_CHUNKS_SCHEMA
from tests.support import (
    DAY,
    append_parquet_file,
    alert,
    create_df,
    message,
    collect_sorted_rows,
    settings,
    shuffles,
)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return rows for two hot keys (one null) with many duplicates, plus many small groups."""
    rng = random.Random(7)
    keys = ["hot"] * 200 + [None] * 100 + [str(rng.randrange(150)) for _ in range(200)]
    return [(key, rng.choice([None, 5, 5, 5, rng.randrange(100)])) for key in keys]


def group_and_sort(records) -> dict:
    groups = defaultdict(list)
    for key, value in sorted(
        records, key=lambda record: (record[1] is not None, record[1])
    ):
        groups[key].append(value)
    return groups


def test_rank_lag_and_lead_are_correct_across_slice_boundaries(
    spark, records, small_groups_are_hot
):
    expected = []
    for key, values in group_and_sort(records).items():
        padded = [None, *((value,) for value in values), None]
        expected += [
            (key, value, n + 1, len(values), padded[n], padded[n + 2])
            for n, value in enumerate(values)
        ]
    df = create_df(spark, "key string, value long", records).repartition(5)
    assert collect_sorted_rows(
        rank_within_groups(df, ["key"], ["value"], carry=["value"])
    ) == sorted(expected, key=repr)


def test_collect_in_order_preserves_order_in_skewed_groups(
    spark, records, small_groups_are_hot
):
    df = create_df(spark, "key string, value long", records).repartition(5)
    expected = [
        (key, tuple(v for v in values if v is not None))
        for key, values in group_and_sort(records).items()
    ]
    assert collect_sorted_rows(
        collect_in_order(df, ["key"], ["value"], "value", "values")
    ) == sorted(expected, key=repr)


def test_only_large_groups_are_detected_as_skewed(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert len(find_skewed_groups(df, ["key"])) == 1
    assert find_skewed_groups(df.filter("key > 0"), ["key"]) == []


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    partition_sizes_df = (
        sort_with_row_ids(duplicates_df, ["text"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) <= 15_000


def test_get_latest_by_key_ranks_nulls_lowest_and_returns_whole_row(spark):
    df = create_df(
        spark,
        "key string, time long, text string",
        [(None, 1, "a"), (None, 2, None), ("k", None, "z"), ("k", 0, "b")],
    )
    assert collect_sorted_rows(get_latest_by_key(df, ["key"], ["time"])) == [
        ("k", 0, "b"),
        (None, 2, None),
    ]


@pytest.mark.parametrize("prepare", [broadcast_if_small, lookup_table])
def test_broadcast_hint_is_applied_only_below_size_threshold(spark, prepare):
    def has_broadcast_hint(n_rows: int) -> bool:
        return (
            "broadcast"
            in prepare(spark.range(n_rows))._jdf.queryExecution().analyzed().toString()
        )

    with settings(spark, {BROADCAST_BYTES.setting: "1000"}):
        assert [
            has_broadcast_hint(0),
            has_broadcast_hint(10),
            has_broadcast_hint(1000),
        ] == [True, True, False]


def test_find_adjacent_values_handles_any_gap_size(spark):
    rng = random.Random(3)
    values = [
        sign * rng.randrange(2 ** rng.randrange(1, 59))
        for sign in (1, -1)
        for _ in range(200)
    ]
    values += [2**15 - 1, 2**15, 2**30 - 1, 2**30, 0, 0, -1]
    df = create_df(
        spark, "key long, value long", [(value % 2, value) for value in values]
    )
    expected = [
        (key, *pair)
        for key in (0, 1)
        for pair in pairwise(sorted({v for v in values if v % 2 == key}))
    ]
    result_df = find_adjacent_values(
        df, ["key"], "value", possible=range(-(2**58), 2**58)
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100, 400), 60)
    edges = [
        *pairwise(chain),
        *((n, 50) for n in range(10, 30)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = (
        {n: min(chain) for n in chain}
        | dict.fromkeys([*range(10, 30), 50], 10)
        | {2: 1}
    )
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    assert dict(collect_sorted_rows(components_df)) == {
        node: label for node, label in expected.items() if node != label
    }


def test_components_converging_in_different_iterations_match_bfs(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(-3000, 3000), rng.randrange(-3000, 3000)) for _ in range(3100)
    ]
    edges += [*edges[:500], (None, 1), (None, None)]
    adjacency, labels = defaultdict(set), {}
    for a, b in edges[:-2]:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(adjacency):
        frontier = {root} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, root)
            frontier = {
                neighbour
                for node in frontier
                for neighbour in adjacency[node]
                if neighbour not in labels
            }
    expected = [(node, label) for node, label in labels.items() if node != label]
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df) == sorted(expected, key=repr)


def test_converged_components_are_excluded_from_later_iterations(spark):
    pairs = [(n, n + 1) for n in range(1000, 5000, 2)]
    edges_df = create_df(spark, "a long, b long", [*pairs, *pairwise(range(64))])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffles(
        spark
    ) as shuffle_sizes:
        components_df = connected_components(edges_df)
    assert components_df.count() == len(pairs) + 63
    # The chain needs seven iterations of five shuffles; the pairs are only in two, plus the result.
    assert (
        sum(size >= len(pairs) for size in shuffle_sizes)
        <= 11
        < sum(size > 0 for size in shuffle_sizes) / 2
    )


@pytest.mark.parametrize("name", ["daily_region_timelines", "region_tree_documents"])
def test_paginated_row_size_is_bounded_for_skewed_region(spark, tmp_path, name):
    append_parquet_file(
        tmp_path, "alerts", [alert(str(n), to=f"A {n % 3 and n}") for n in range(900)]
    )
    chunks = [(n, DAY, "A", str(n % 3 and n), [message(str(n))]) for n in range(900)]
    append_parquet_file(
        tmp_path,
        "timeline_chunks",
        [dict(zip(TIMELINE_CHUNKS_SCHEMA.names, c)) for c in chunks],
    )
    result_df = get_query(name)(spark, str(tmp_path))
    message_count = (
        F.size("messages") if "messages" in result_df.columns else F.col("n_messages")
    )
    assert result_df.agg(F.max(message_count), F.sum(message_count)).first() == (
        100,
        900,
    )
