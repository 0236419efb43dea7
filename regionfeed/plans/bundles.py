"""Bundle each date's current snapshot files and index the bundle by byte range.

A service can look up a region in the index and fetch only its byte ranges instead of the full day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.operators.archive import (
    decode_lines,
    deduplicate_lines,
    get_latest_files,
    filter_unreadable_lines,
)
from regionfeed.operators.dates import on_dates
from regionfeed.operators.ordering import (
    ROW_ID,
    sort_with_row_ids,
    with_exclusive_prefix_sum,
)
from regionfeed.operators.regions import filter_by_region
from regionfeed.operators.relational import collect_distinct_values, lookup_table
from regionfeed.schema import BUNDLE_INDEX_SCHEMA, FILE_KEY
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.indexed_files import DATE, file_path, replace_files, stored_index
from regionfeed.sinks.swap import finish_swaps
from regionfeed.sinks.table import Table
from regionfeed.sources.byte_ranges import read_ranges
from regionfeed.storage import Storage


def bundle_archive(
    lines: DataFrame, storage: Storage, dates: Sequence[str] | None = None
) -> list[str]:
    """Overwrite the bundles for ``dates`` (default: all archived dates) and return those dates.

    A bundle contains the readable lines of each feed's latest file, unmodified, newline-terminated
    and sorted by feed and line number. Unreadable lines are written to the ``quarantine`` table.
    For a large date, sorting, offset calculation and writing are spread across multiple tasks.
    """
    lines = on_dates(lines, dates, DATE)
    with scratch_scope(storage.spark):
        latest_files_df = lookup_table(get_latest_files(lines))
        dates = (
            collect_distinct_values(latest_files_df, DATE)
            if dates is None
            else sorted(set(dates))
        )
        latest_lines_df = deduplicate_lines(lines.join(latest_files_df, list(FILE_KEY)))
        decoded_df = decode_lines(
            latest_lines_df.withColumn("text", F.col("raw_line")), fields=()
        )
        size_cols = {
            "n_messages": F.array_size("messages").cast("long"),
            "byte_length": F.octet_length("text").cast("long"),
        }
        decoded_df = materialize(decoded_df.withColumns(size_cols).drop("messages"))
        quarantine = Table(storage.child("quarantine"), partition_by=DATE)
        quarantine.replace_partitions(filter_unreadable_lines(decoded_df), dates)

        sorted_df = sort_with_row_ids(
            decoded_df.filter("readable"), [DATE, "feed_id", "line_no"]
        )
        index_df = with_exclusive_prefix_sum(
            sorted_df, DATE, F.col("byte_length") + 1, "byte_offset"
        )
        text_df = sorted_df.sortWithinPartitions(DATE, ROW_ID)
        replace_files(
            text_df,
            index_df.select(*BUNDLE_INDEX_SCHEMA.names),
            storage,
            dates,
            after_each="\n",
        )
    return dates


def read_bundle_index(
    storage: Storage, dates: Sequence[str] | None = None
) -> DataFrame:
    """Return one index entry per bundled line for ``dates`` (default: all)."""
    finish_swaps(storage)
    dates = storage.list("data") if dates is None else dates
    index_df, unindexed_dates = stored_index(storage, dates, BUNDLE_INDEX_SCHEMA)
    if unindexed_dates:
        raise ValueError(
            f"These bundles do not match their index: {', '.join(sorted(unindexed_dates))}"
        )
    return index_df


def fetch_lines(storage: Storage, entries: DataFrame) -> DataFrame:
    """Add ``raw_line`` to each index entry, using range reads that skip all other lines."""
    content_df = read_ranges(
        entries.withColumn("path", file_path()), storage, max_gap=len("\n")
    )
    return content_df.withColumn("raw_line", F.col("content").cast("string")).drop(
        "path", "content"
    )


def fetch_region(
    storage: Storage, date: str, primary: str | None, secondary: str | None
) -> DataFrame:
    """Fetch the lines from all feeds for the given region pair and date."""
    return fetch_lines(
        storage,
        filter_by_region(read_bundle_index(storage, [date]), primary, secondary),
    )
