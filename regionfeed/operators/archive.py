"""Decode and validate the snapshot files published by earlier runs.

A *file* is the set of lines for one feed, date and run. A line is *readable* if both JSON layers
decode to objects and the inner object has a ``data`` list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import format_address
from regionfeed.functions.text import hash_columns
from regionfeed.operators.encoding import decode_timeline
from regionfeed.operators.relational import (
    with_column_evaluated_once,
    get_latest_by_key,
)
from regionfeed.schema import (
    CATALOG_KEY,
    FILE_KEY,
    MESSAGE_FIELDS,
    RECIPIENTS_COLUMN,
    REGION_PAIR,
)

LINE_KEY = (*FILE_KEY, "line_no")


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.dropDuplicates(list(LINE_KEY))


def decode_lines(
    lines_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add ``readable``, the region pair and ``messages``; keep ``raw_line`` only if unreadable."""
    decoded_df = with_column_evaluated_once(
        lines_df, "_timeline", decode_timeline("raw_line", fields)
    )
    timeline = F.col("_timeline")
    is_readable = timeline["messages"].isNotNull()
    return decoded_df.withColumns(
        {
            "raw_line": F.when(~is_readable, F.col("raw_line")),
            "readable": is_readable,
            **{name: F.when(is_readable, timeline[name]) for name in REGION_PAIR},
            "messages": F.filter(
                timeline["messages"], lambda message: message.isNotNull()
            ),
        }
    ).drop("_timeline")


def filter_unreadable_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(~F.col("readable")).select(*LINE_KEY, "raw_line")


def explode_messages(decoded_df: DataFrame) -> DataFrame:
    """Return one row per message, with its 1-based ``pos`` and the line's other columns."""
    line_columns = [
        name
        for name in decoded_df.columns
        if name not in ("raw_line", "readable", "messages")
    ]
    exploded_df = decoded_df.select(
        *line_columns, F.posexplode_outer("messages").alias("pos", "message")
    )
    return exploded_df.filter(F.col("pos").isNotNull()).select(
        *line_columns,
        (F.col("pos") + 1).alias("pos"),
        *(F.col("message")[name].alias(name) for name in MESSAGE_FIELDS),
    )


def get_file_versions(lines_df: DataFrame) -> DataFrame:
    """Return the run IDs of the first and final file published for each feed and date."""
    return lines_df.groupBy(*CATALOG_KEY).agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("final_run_id")
    )


def get_latest_files(lines_df: DataFrame) -> DataFrame:
    """Return the key of the latest file for each feed and date."""
    return lines_df.groupBy(*CATALOG_KEY).agg(F.max("run_id").alias("run_id"))


def check_file_integrity(decoded_df: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_unreadable``, ``n_missing`` line numbers and ``intact`` per file.

    A file is intact if its lines are all readable and numbered from 1 without gaps.
    """
    line_no = F.col("line_no").cast("long")
    lines_df = decoded_df.select(*LINE_KEY, "readable").distinct()
    stats_df = lines_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        (F.greatest(F.max(line_no), F.lit(0)) - F.count_if(line_no >= 1)).alias(
            "n_missing"
        ),
        F.min(line_no).alias("first_line"),
    )
    is_complete = (F.col("first_line") == 1) & (F.col("n_missing") == 0)
    return stats_df.withColumn(
        "intact", is_complete & (F.col("n_unreadable") == 0)
    ).drop("first_line")


def reconstruct_alerts(listings_df: DataFrame) -> DataFrame:
    """Merge listings into one alert per serial number, or per message content if ``sn`` is null.

    ``listings_df`` holds messages from any set of files, each with its file's ``final_run_id``.
    An alert takes the message of its latest listing, the union of all recipients, and its earliest
    snapshot date as ``start_date``. It is ``overwritten`` if it appears in no final file. Only
    aggregations are used and recipients are bounded by the number of regions, so a frequently
    listed alert does not cause task skew.
    """
    region_pair = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in REGION_PAIR)
    )
    order_columns = ["snapshot_date", "feed_id", "run_id", "line_no", "pos"]
    content_hash = F.when(F.col("sn").isNull(), hash_columns(*MESSAGE_FIELDS))
    alerts_df = get_latest_by_key(
        listings_df.select(
            "*", content_hash.alias("content"), region_pair.alias("pair")
        ).drop(*REGION_PAIR),
        ["sn", "content"],
        order_columns,
        also=[
            F.sort_array(F.collect_set("pair")).alias("pairs"),
            F.min("snapshot_date").alias("start_date"),
            F.bool_and(F.col("run_id") != F.col("final_run_id")).alias("overwritten"),
        ],
    )
    addresses = F.transform(
        "pairs", lambda pair: format_address(*(pair[name] for name in REGION_PAIR))
    )
    recipients = F.array_join(addresses, ",").alias(RECIPIENTS_COLUMN)
    return alerts_df.select(*MESSAGE_FIELDS, recipients, "start_date", "overwritten")
