"""Tests that shards cover contiguous key ranges, never split a group, and minimize the maximum shard size."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from regionfeed.llm import queries
from regionfeed.llm.sharding import assign_shards, write_shards
from tests.llm import brute_force
from tests.llm.corpus import read_sample_texts, add_text_columns
from tests.support import collect_column, create_df, collect_sorted_rows, settings

INPUT_SCHEMA = "id long, key long, size long"


def assign_test_shards(df, n_shards: int):
    return assign_shards(df, n_shards, F.col("size"), F.col("key"), F.col("id"))


def validate_and_get_shard_sizes(sharded_df) -> list[int]:
    """Return shard sizes, asserting shards follow key order, groups are unsplit and slots are contiguous."""
    shards_by_key = defaultdict(set)
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for key, size, shard, slot in collect_sorted_rows(
        sharded_df, "key", "size", "shard", "slot"
    ):
        shards_by_key[key or 0].add(shard)
        slots_by_shard[shard].append(slot)
        sizes[shard] += size or 1
    shards_in_key_order = [
        shard for key in sorted(shards_by_key) for shard in shards_by_key[key]
    ]
    assert len(shards_in_key_order) == len(
        shards_by_key
    ) and shards_in_key_order == sorted(shards_in_key_order)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


@pytest.mark.parametrize("key_bits, n_shards", [(12, 7), (30, 1), (45, 40), (63, 13)])
def test_minimizes_max_shard_size(spark, key_bits, n_shards):
    rng = random.Random(key_bits)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(600)]
    records = [
        (n, rng.choice(keys), int(rng.paretovariate(1.5) * 50)) for n in range(1500)
    ]
    group_sizes = Counter()
    for _, key, size in records:
        group_sizes[key] += size
    optimal_max_size = brute_force.compute_optimal_max_shard_size(
        [group_sizes[key] for key in sorted(group_sizes)], n_shards
    )
    sizes = validate_and_get_shard_sizes(
        assign_test_shards(create_df(spark, INPUT_SCHEMA, records), n_shards)
    )
    assert (len(sizes), max(sizes)) == (n_shards, optimal_max_size)


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    records = [(n, 450 if n >= 900 else n + (n >= 450), 1) for n in range(1350)]
    assert (
        validate_and_get_shard_sizes(
            assign_test_shards(create_df(spark, INPUT_SCHEMA, records), 7)
        )
        == [150] * 3 + [450] + [150] * 3
    )


def test_handles_edge_case_rows(spark):
    records = [
        (None, None, None),
        (1, 0, 5),
        (1, 0, 5),
        (2, 2**63 - 1, 0),
        (3, -(2**63), 9),
    ]
    input_df = add_text_columns(
        create_df(spark, INPUT_SCHEMA, records), "shard", "slot", "row", "cell"
    )
    result_df = assign_test_shards(input_df, 40)
    assert validate_and_get_shard_sizes(result_df) == [9, 11, 1]
    assert collect_sorted_rows(result_df, "row", "cell") == [("mine", "mine")] * 5
    assert (
        collect_sorted_rows(assign_test_shards(create_df(spark, INPUT_SCHEMA, []), 40))
        == []
    )


def test_writes_contiguous_slot_ranges_and_splits_hot_shard_across_files(
    spark, tmp_path
):
    records = [(n, max(n, 300), None if n == 7 else 2) for n in range(600)]
    sharded_df = assign_test_shards(
        add_text_columns(create_df(spark, INPUT_SCHEMA, records), "file"), 3
    )
    path = str(tmp_path / "shards")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = (
            write_shards(sharded_df, path, F.col("size"))
            .orderBy("shard", "first_slot")
            .collect()
        )
    written_rows = []
    for shard, file, first_slot, n_rows, _ in files:
        table = pq.ParquetFile(file.removeprefix("file:")).read().to_pydict()
        assert table["slot"] == list(range(first_slot, first_slot + n_rows))
        written_rows += [
            (shard, *row) for row in zip(table["slot"], table["id"], table["file"])
        ]
    assert written_rows == sorted(
        collect_sorted_rows(sharded_df, "shard", "slot", "id", "file")
    )
    assert sum(file["size"] for file in files) == 1198
    assert sum(file.shard == 0 for file in files) > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, path, F.col("size"))
    assert (
        collect_sorted_rows(
            write_shards(sharded_df.limit(0), str(tmp_path / "none"), F.col("size"))
        )
        == []
    )


def test_plan_avoids_python_udfs_single_partitions_and_nested_loop_joins(spark):
    result_df = assign_test_shards(
        create_df(spark, INPUT_SCHEMA, [(n, n, 1) for n in range(9)]), 3
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|SinglePartition|NestedLoop", plan)


def test_query_assigns_duplicate_texts_to_same_shard(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    result_df = queries.balanced_shards(spark, sample_dir)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded.items()
    ]
    assert collect_sorted_rows(result_df.drop("shard", "slot")) == sorted(
        expected, key=repr
    )
    assignments = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_sorted_rows(result_df, "doc_id", "shard")
    }
    assert len(assignments) == len(set(texts.values()))
    assert {shard for _, shard in assignments} == set(range(40))
    shards_df = result_df.groupBy("shard").agg(
        F.sum("size"), F.sort_array(F.collect_list("slot"))
    )
    _, sizes, slots_per_shard = zip(*collect_sorted_rows(shards_df))
    assert all(slots == tuple(range(len(slots))) for slots in slots_per_shard)
    grouped_by_key = queries.load(spark, sample_dir, "documents").groupBy(
        F.xxhash64("text").alias("key")
    )
    group_sizes = collect_column(
        grouped_by_key.agg(F.sum(F.octet_length("text") + 16).alias("size")),
        "size",
        "key",
    )
    assert max(sizes) == brute_force.compute_optimal_max_shard_size(group_sizes, 40)
