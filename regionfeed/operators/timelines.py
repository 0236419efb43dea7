"""Group deliveries into flat or nested per-region timelines.

A nested timeline is an array in a single row, so it only suits groups that a consumer can load
at once, such as one day for one region. The ranking and pagination functions have no such limit.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.messages import message_struct, with_sort_keys
from regionfeed.functions.times import MAX_TIME_SENTINEL, time_sort_key
from regionfeed.operators.ordering import collect_in_order, rank_within_groups
from regionfeed.operators.relational import with_column_evaluated_once, join_null_safe
from regionfeed.schema import MESSAGE_FIELDS, REGION_PAIR


def pack_message(df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS) -> DataFrame:
    """Replace the message columns with a single ``message`` struct."""
    return df.withColumn("message", message_struct(fields)).drop(*fields)


def collect_by_region(
    deliveries: DataFrame, keys: Sequence[str] = REGION_PAIR
) -> DataFrame:
    """Collect each key's messages into a ``messages`` array, keeping duplicates.

    Arrays are sorted lexicographically by the message fields. Timestamps are not parsed; use
    :func:`sort_timeline` for chronological order.
    """
    packed_df = pack_message(deliveries.select(*keys, *MESSAGE_FIELDS))
    return collect_in_order(packed_df, keys, ["message"], "message", name="messages")


def sort_by_region(
    timelines: DataFrame, keys: Sequence[str] = REGION_PAIR
) -> DataFrame:
    """Sort rows by ``keys`` in ascending code point order, with nulls first."""
    return timelines.orderBy(*keys)


def with_region_number(
    timelines: DataFrame, deliveries: DataFrame, within: str
) -> DataFrame:
    """Add ``region_no``, the rank of each row's region pair within its ``within`` group.

    Ranks are computed on the distinct keys of ``deliveries`` to keep the message arrays out of
    the window operation.
    """
    keys = [within, *REGION_PAIR]
    window = Window.partitionBy(within).orderBy(*REGION_PAIR)
    region_numbers_df = (
        deliveries.select(*keys)
        .distinct()
        .withColumn("region_no", F.row_number().over(window))
    )
    return join_null_safe(timelines, region_numbers_df, keys)


def sort_timeline(
    timelines: DataFrame,
    on_bad_time: Literal["fail", "last"] = "fail",
    time_pattern: str | None = None,
    column: str = "messages",
) -> DataFrame:
    """Sort each array by ascending creation time and count invalid timestamps in ``n_invalid``.

    A null or invalid timestamp fails the job. With ``on_bad_time="last"``, the message instead
    sorts to the end of its array, ahead of any null elements. The other fields break ties.
    """
    if on_bad_time not in ("fail", "last"):
        raise ValueError(f"on_bad_time must be 'fail' or 'last', not {on_bad_time!r}")
    ranked_df = with_column_evaluated_once(
        timelines, "_ranked", F.sort_array(with_sort_keys(column, time_pattern))
    )
    entries = F.col("_ranked")
    sorted_messages = F.transform(entries, lambda entry: entry["message"])
    n_invalid = F.array_size(
        F.filter(entries, lambda entry: entry["rank"] == MAX_TIME_SENTINEL)
    )
    if on_bad_time == "fail":
        last_entry = F.try_element_at(entries, F.lit(-1))
        last_time = F.coalesce(last_entry["message"]["crt_dt"], F.lit("null"))
        error_message = F.concat(
            F.lit("A message has an invalid creation time: "), last_time
        )
        all_times_valid = F.coalesce(
            last_entry["rank"] < MAX_TIME_SENTINEL, F.lit(True)
        )
        ranked_df = ranked_df.filter(
            F.assert_true(all_times_valid, error_message).isNull()
        )
    output_cols = {
        column: sorted_messages,
        "n_invalid": F.coalesce(n_invalid, F.lit(0)),
    }
    return ranked_df.withColumns(output_cols).drop("_ranked")


def with_timeline_position(
    deliveries: DataFrame,
    keys: Sequence[str] = REGION_PAIR,
    tie_breakers: Sequence[str] = MESSAGE_FIELDS,
) -> DataFrame:
    """Add each delivery's timeline position ``pos`` and the timeline length ``n_messages``.

    Each key's timeline is ordered oldest first with invalid timestamps last, then by
    ``tie_breakers``.
    """
    keyed_df = deliveries.withColumn("_rank", time_sort_key("crt_dt"))
    ranked_df = rank_within_groups(keyed_df, keys, ["_rank", *tie_breakers])
    return ranked_df.drop("_rank").withColumnRenamed("n_rows", "n_messages")


def paginate_timelines(
    deliveries: DataFrame, page_size: int, keys: Sequence[str] = REGION_PAIR
) -> DataFrame:
    """Build nested timelines in pages of ``page_size`` messages to keep row size bounded."""
    page_no = (F.floor((F.col("pos") - 1) / page_size) + 1).alias("page_no")
    n_pages = F.ceil(F.col("n_messages") / page_size).alias("n_pages")
    entry = F.struct("pos", message_struct().alias("message"))
    grouped_by_page = with_timeline_position(deliveries, keys).groupBy(
        *keys, page_no, n_pages
    )
    return grouped_by_page.agg(
        F.sort_array(F.collect_list(entry))["message"].alias("messages")
    )


def paginate_region_trees(
    chunks: DataFrame, page_size: int, within: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`build_region_tree` to chunks, in pages of ``page_size`` messages per province.

    Messages are ordered across pages by district, then by time. Null elements and districts with
    no messages are dropped.
    """
    province_keys = [*within, "primary_region"]
    exploded_df = chunks.select(
        *province_keys, "secondary_region", F.explode("messages").alias("message")
    )
    keyed_df = exploded_df.dropna(subset="message").withColumn(
        "rank", time_sort_key("message.crt_dt")
    )
    ranked_df = rank_within_groups(
        keyed_df, province_keys, ["secondary_region", "rank", "message"]
    )
    page_no = (F.floor((F.col("pos") - 1) / page_size) + 1).alias("page_no")
    sorted_messages = F.sort_array(F.collect_list(F.struct("pos", "message")))[
        "message"
    ]
    paged_df = ranked_df.groupBy(*province_keys, page_no, "secondary_region").agg(
        sorted_messages.alias("messages")
    )
    return build_region_tree(paged_df, within=[*within, "page_no"])


def merge_chunks(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's message arrays into one chronological array, dropping null elements."""
    exploded_df = chunks.select(*keys, F.explode_outer("messages").alias("message"))
    keyed_df = exploded_df.withColumn("rank", time_sort_key("message.crt_dt"))
    return collect_in_order(
        keyed_df, keys, ["rank", "message"], "message", name="messages"
    )


def build_region_tree(timelines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Nest timelines under their primary region as ``children``, sorted by secondary region.

    ``within`` lists additional grouping keys, such as the date. ``n_messages`` is the total
    length of the children's message arrays.
    """
    child = F.struct("secondary_region", "messages")
    return timelines.groupBy(*within, "primary_region").agg(
        F.sort_array(F.collect_list(child)).alias("children"),
        F.coalesce(F.sum(F.array_size("messages")), F.lit(0)).alias("n_messages"),
    )


def count_deliveries(timelines: DataFrame) -> DataFrame:
    """Return one row with ``total``, the sum of all message array lengths (0 if there are none)."""
    return timelines.agg(
        F.coalesce(F.sum(F.array_size("messages")), F.lit(0)).alias("total")
    )
