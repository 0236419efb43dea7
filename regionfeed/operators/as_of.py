"""Forward as-of join: match each row to the next event for its key without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.times import to_seconds
from regionfeed.operators.relational import lookup_table


def with_next_event(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add the ``order_by`` columns of the key's first event at or after ``time_col``, or nulls.

    ``order_by`` must start with the event time. Keys and times must be non-null. ``df`` is read
    twice. Both sides are reduced to distinct timestamps, which are searched within each second and
    then across seconds, so window size is bounded by the time range even for a skewed key.
    """
    event, timestamp = F.col("event"), F.col(time_col)
    event_times = events.select(
        *keys, F.col(order_by[0]).alias(time_col), F.struct(*order_by).alias("event")
    )
    combined = event_times.unionByName(
        df.select(*keys, time_col), allowMissingColumns=True
    )
    timestamps = combined.groupBy(*keys, time_col).agg(
        F.min(event).alias("event"), F.bool_or(event.isNull()).alias("is_asked")
    )
    timestamps = timestamps.withColumn("second", to_seconds(timestamp))

    later_window = Window.partitionBy(*keys).orderBy(F.desc("second"))
    later_window = later_window.rowsBetween(Window.unboundedPreceding, -1)
    per_second = timestamps.groupBy(*keys, "second").agg(F.min(event).alias("event"))
    per_second = per_second.select(
        *keys, "second", F.min(event).over(later_window).alias("later")
    )

    same_second_window = Window.partitionBy(*keys, "second").orderBy(timestamp.desc())
    next_event = F.coalesce(F.min(event).over(same_second_window), "later")
    matched = timestamps.join(per_second, [*keys, "second"]).withColumn(
        "event", next_event
    )
    next_events = matched.filter("is_asked").select(*keys, time_col, "event.*")
    return df.join(lookup_table(next_events), [*keys, time_col]).select(
        *df.columns, *order_by
    )
