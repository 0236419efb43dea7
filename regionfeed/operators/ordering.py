"""Skew-tolerant row numbering and lag/lead within ordered groups of any size.

A window function processes each group in a single task, so only unskewed groups use a plain
window. Skewed groups are range-partitioned across tasks, and a lookup table with one row per
group and partition supplies the row offsets and the rows adjacent to each partition boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.limits import HOT_GROUP_ROWS
from regionfeed.operators.relational import join_null_safe, lookup_table
from regionfeed.scratch import checkpoint

ROW_ID = "_row"
_PARTITION_ID = "_slice"
_ROW_BITS_PER_PARTITION = 33
_SKEWED_GROUPS_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing partitions of repetitive rows,
    which look small because they compress well.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def sort_with_row_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_cols: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Sort ``df`` globally and add ``ROW_ID``, an id that increases in ``order_by`` order.

    Ids are consecutive within a partition. The result is checkpointed, because range bounds
    are sampled and every consumer must see the same ones. The source partition id breaks ties,
    which spreads out large runs of identical rows and, unlike a random salt, is stable on retry.
    ``output_cols`` are evaluated after the sort and included in the checkpoint.
    """
    return checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
        .select(*output_cols, F.monotonically_increasing_id().alias(ROW_ID))
    )


def sorted_partition_id() -> Column:
    """Return the id of the partition that :func:`sort_with_row_ids` assigned the row to."""
    return F.shiftright(ROW_ID, _ROW_BITS_PER_PARTITION)


def with_exclusive_prefix_sum(
    sorted_df: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    """Add column ``name``, the sum of ``value`` over the preceding rows with the same ``key``.

    ``sorted_df`` must come from :func:`sort_with_row_ids`. Each partition computes a local running
    sum, offset by the totals of the preceding partitions.
    """

    def sum_preceding(amount: Column, keys: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    partitioned = sorted_df.withColumn(_PARTITION_ID, sorted_partition_id())
    totals = partitioned.groupBy(key, _PARTITION_ID).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        key,
        _PARTITION_ID,
        sum_preceding(F.col("total"), [key], _PARTITION_ID).alias("_before"),
    )
    joined = join_null_safe(partitioned, lookup_table(offsets), [key, _PARTITION_ID])
    prefix_sum = F.col("_before") + sum_preceding(value, [key, _PARTITION_ID], ROW_ID)
    return joined.select(*sorted_df.columns, prefix_sum.alias(name))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of the groups that are too large for one task.

    Takes the largest groups, at most four per shuffle partition, so no group left out by that
    limit can exceed a quarter of the average partition size. Groups with at most
    ``HOT_GROUP_ROWS`` rows are never treated as skewed.
    """
    skew_threshold = HOT_GROUP_ROWS.of(df.sparkSession)
    max_groups = _SKEWED_GROUPS_PER_PARTITION * get_shuffle_partitions(df)
    group_sizes = df.groupBy(_key_hash(keys).alias("group")).count()
    largest_groups = group_sizes.filter(F.col("count") > skew_threshold).orderBy(
        F.desc("count"), "group"
    )
    return [row.group for row in largest_groups.limit(max_groups).collect()]


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    hot: list[int] | None = None,
) -> DataFrame:
    """Number the rows in each group of ``keys`` by ``order_by``, ascending with nulls first.

    Adds the 1-based row number ``pos`` and the group size ``n_rows``. With ``carry`` it also adds
    ``previous`` and ``following``: the lag and lead of those columns as structs, null at the
    group boundaries. ``df`` is read more than once, so materialize an expensive input first.
    ``hot`` accepts a precomputed result of :func:`find_skewed_groups`.
    """
    hot = find_skewed_groups(df, keys) if hot is None else hot
    if not hot:
        return _rank_unskewed_groups(df, keys, order_by, carry)
    is_skewed = _is_skewed(keys, hot)
    unskewed = _rank_unskewed_groups(df.filter(~is_skewed), keys, order_by, carry)
    return unskewed.unionByName(
        _rank_skewed_groups(df.filter(is_skewed), keys, order_by, carry)
    )


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Collect each group's non-null ``value_col`` values into array ``name``, in ``order_by`` order.

    A skewed group's partitions are sorted and collected in parallel; only the final concatenation
    runs in a single task. The resulting array must still fit in one row.
    """

    def collect_sorted(entry: Column) -> Column:
        return F.sort_array(F.collect_list(entry))[value_col]

    skewed_hashes = find_skewed_groups(df, keys)
    unskewed = df.filter(~_is_skewed(keys, skewed_hashes)) if skewed_hashes else df
    entry = F.when(
        F.col(value_col).isNotNull(), F.struct(*dict.fromkeys([*order_by, value_col]))
    )
    # Partial aggregation would not shrink the shuffle, so repartition first and collect once.
    collected = (
        unskewed.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_sorted(entry).alias(name))
    )
    if not skewed_hashes:
        return collected
    partitioned = _range_partition(
        df.filter(_is_skewed(keys, skewed_hashes)), keys, order_by
    )
    entry = F.when(F.col(value_col).isNotNull(), F.struct(ROW_ID, value_col))
    partial_arrays = partitioned.groupBy(*keys, _PARTITION_ID).agg(
        collect_sorted(entry).alias(value_col)
    )
    concatenated = F.flatten(collect_sorted(F.struct(_PARTITION_ID, value_col)))
    return collected.unionByName(
        partial_arrays.groupBy(*keys).agg(concatenated.alias(name))
    )


def _is_skewed(keys: Sequence[str], hot: list[int]) -> Column:
    return _key_hash(keys).isin(hot)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sorted_df = sort_with_row_ids(df, [*keys, *order_by])
    return sorted_df.withColumn(_PARTITION_ID, sorted_partition_id())


def _key_hash(keys: Sequence[str]) -> Column:
    # A hash collision is harmless: it only causes an unskewed group to be handled as skewed.
    return F.xxhash64(*keys)


def _rank_unskewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "pos": F.row_number().over(window).cast("long"),
        "n_rows": F.count("*").over(full_window),
    }
    if carry:
        new_cols["previous"] = F.lag(F.struct(*carry)).over(window)
        new_cols["following"] = F.lead(F.struct(*carry)).over(window)
    return df.withColumns(new_cols)


def _rank_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    partitioned = _range_partition(df, keys, order_by)
    boundaries = lookup_table(_compute_partition_boundaries(partitioned, keys, carry))
    joined = join_null_safe(partitioned, boundaries, [*keys, _PARTITION_ID])

    new_cols = {
        "pos": F.col("_before") + F.col(ROW_ID) - F.col("_first_row") + 1,
        "n_rows": F.col("_total"),
    }
    if carry:
        joined = joined.repartition(get_shuffle_partitions(df), *keys, _PARTITION_ID)
        window = Window.partitionBy(*keys, _PARTITION_ID).orderBy(ROW_ID)
        new_cols["previous"] = F.coalesce(
            F.lag(F.struct(*carry)).over(window), "_previous"
        )
        new_cols["following"] = F.coalesce(
            F.lead(F.struct(*carry)).over(window), "_following"
        )
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in new_cols.items())
    )


def _compute_partition_boundaries(
    partitioned: DataFrame, keys: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Return the row offset, group size and adjacent rows for each group and partition."""
    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    aggregates = [F.count("*").alias("size"), F.min(ROW_ID).alias("_first_row")]
    columns = [
        "_first_row",
        (F.sum("size").over(window) - F.col("size")).alias("_before"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("_total"),
    ]
    if carry:
        aggregates += [
            F.min_by(F.struct(*carry), ROW_ID).alias("head"),
            F.max_by(F.struct(*carry), ROW_ID).alias("tail"),
        ]
        columns += [
            F.lag("tail").over(window).alias("_previous"),
            F.lead("head").over(window).alias("_following"),
        ]
    return (
        partitioned.groupBy(*keys, _PARTITION_ID)
        .agg(*aggregates)
        .select(*keys, _PARTITION_ID, *columns)
    )
