"""Relational helpers that tolerate heavily skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.limits import BROADCAST_BYTES
from regionfeed.scratch import materialize


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and generators do not recompute it.

    The optimizer inlines a plain projection into every filter pushed down through it, but it
    does not inline a generator.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key, treating nulls as lowest.

    ``also`` lists extra aggregates to compute per key. Uses an aggregate rather than a window,
    so each map task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_best"), *also
    )
    extra_agg_cols = latest_df.columns[len(keys) + 1 :]
    columns = [
        name if name in keys else F.col("_best")[name].alias(name)
        for name in rows.columns
    ]
    return latest_df.select(*columns, *extra_agg_cols)


def outer_join_latest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    stored_order: Sequence[str] = (),
    incoming_order: Sequence[str] = (),
) -> DataFrame:
    """Return each side's latest row per key as the structs ``stored`` and ``incoming``.

    Equivalent to a null-safe full outer join of two :func:`get_latest_by_key` results, but needs
    only one shuffle.
    """

    def pack_as_struct(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        value_cols = [
            column for column in rows.columns if column not in (*keys, *order)
        ]
        return rows.select(*keys, F.struct(*order, *value_cols).alias(name))

    combined_df = pack_as_struct(stored, stored_order, "stored").unionByName(
        pack_as_struct(incoming, incoming_order, "incoming"), allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(
        F.max("stored").alias("stored"), F.max("incoming").alias("incoming")
    )


def fields_differ(left: str, right: str, fields: Sequence[str]) -> Column:
    """Check whether two struct columns differ in any of ``fields``, using null-safe equality."""
    return ~reduce(
        Column.__and__,
        [F.col(left)[name].eqNullSafe(F.col(right)[name]) for name in fields],
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the broadcast threshold.

    Measuring the size triggers a scan, so ``rows`` should be cheap to read. Above the threshold
    the join shuffles, and adaptive query execution (AQE) splits its skewed partitions.
    """
    size_bytes = rows.agg(_size_in_bytes(rows)).first()[0]
    return (
        F.broadcast(rows)
        if size_bytes <= BROADCAST_BYTES.of(rows.sparkSession)
        else rows
    )


def materialize_and_measure(
    rows: DataFrame, row_bytes: Column | None = None
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is small enough to broadcast.

    Pass ``row_bytes`` to override the per-row size when only part of each row will be broadcast.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, _size_in_bytes(rows, row_bytes).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] <= BROADCAST_BYTES.of(
        rows.sparkSession
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits within the threshold.

    Materializing also lets AQE split a skewed key on the other side, which it cannot do when the
    join reads directly from an aggregate.
    """
    materialized_df, is_small = materialize_and_measure(rows)
    return F.broadcast(materialized_df) if is_small else materialized_df


def _size_in_bytes(rows: DataFrame, row_bytes: Column | None = None) -> Column:
    if row_bytes is None:
        row_bytes = F.octet_length(F.to_json(F.struct(*rows.columns)))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(Column.__and__, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect a column's distinct non-null values to the driver, in sorted order.

    Intended for low-cardinality columns such as date keys.
    """
    values = rows.select(column).distinct().collect()
    return sorted(value for (value,) in values if value is not None)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
