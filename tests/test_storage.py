"""Tests for versioned tables, file operations, scratch space and the key-value sink."""

import json
import sys
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regionfeed.schema import FEED_LINKS_SCHEMA
from regionfeed.scratch import get_checkpoint_root, materialize, scratch_scope
from regionfeed.sinks.table import Table
from tests.support import DAY, NOON, create_df, collect_sorted_rows


def create_dated_df(spark, *records):
    return create_df(spark, "day string, n long", records)


def test_replace_accepts_df_derived_from_same_table(spark, storage):
    table = Table(storage)
    original_df = table.replace(create_dated_df(spark, ("a", 1)))
    table.replace(original_df.withColumn("n", F.col("n") + 1))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(table.unused_folders()) == 1


def test_reads_latest_version_after_many_writes(spark, storage):
    for n in range(10):
        assert collect_sorted_rows(
            Table(storage).replace(create_dated_df(spark, ("a", n)))
        ) == [("a", n)]


def test_failed_write_preserves_previous_version(spark, storage):
    table = Table(storage)
    table.replace(create_dated_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull())
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_replace_partitions_overwrites_only_listed_and_written_partitions(
    spark, storage
):
    table = Table(storage, partition_by="day")
    table.replace(create_dated_df(spark, ("01", 1), ("02", 2), ("03", 3)))
    untouched_files = table.read(["03"]).inputFiles()
    table.replace_partitions(
        create_dated_df(spark, ("01", 10), ("04", 40)), partitions=["02"]
    )
    assert collect_sorted_rows(table.read()) == [("01", 10), ("03", 3), ("04", 40)]
    assert table.read(["03"]).inputFiles() == untouched_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=01",
        "day=02",
    ]


def test_upsert_into_computed_partitions(spark, storage):
    table = Table(
        storage, partition_by="month", partition_value=F.substring("day", 1, 6)
    )
    table.upsert(
        create_dated_df(spark, ("20250801", 1), ("20250802", 2), ("20250901", 3)),
        ["day"],
    )
    table.upsert(create_dated_df(spark, ("20250802", 20)), ["day"])
    table.upsert(create_dated_df(spark), ["day"])
    assert collect_sorted_rows(table.read()) == [
        ("20250801", 1),
        ("20250802", 20),
        ("20250901", 3),
    ]


def test_reading_missing_table_raises_unless_schema_is_given(spark, storage):
    with pytest.raises(FileNotFoundError):
        Table(storage).read()
    assert (
        Table(storage).read(schema=FEED_LINKS_SCHEMA).columns == FEED_LINKS_SCHEMA.names
    )


def test_put_file_overwrites_target_on_non_local_filesystem(storage):
    storage._is_local = False
    storage.write_text("new", "가")
    storage.write_text("target", "old")
    storage.put_file("new", "target")
    assert (storage.list(), storage.read_text("target")) == (["target"], "가")


def test_scratch_tables_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists() and get_checkpoint_root(spark) in str(scoped_file)
    assert unscoped_file.exists() and not scoped_file.exists()


def make_link_upsert_case(spark):
    later = NOON + timedelta(minutes=1)
    updates = [
        (1, DAY, "old", NOON, 9),
        (1, DAY, None, later, 1),
        (2, DAY, "a", NOON, 2),
        (2, DAY, "b", NOON, 3),
    ]
    return create_df(spark, FEED_LINKS_SCHEMA, updates * 2), [updates[1], updates[3]]
