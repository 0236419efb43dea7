"""Convert feed responses into JSON trees of chronological messages by province and district."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.times import time_sort_key
from regionfeed.operators.dates import on_dates
from regionfeed.operators.encoding import KEEP_NULLS, encode_message
from regionfeed.operators.pages import (
    decode_pages,
    failed_pages,
    find_fetch_stops,
    get_latest_fetches,
    select_included_pages,
    summarize_pages,
    extract_page_records,
)
from regionfeed.operators.regions import explode_regions, with_path_region_pair
from regionfeed.operators.relational import collect_distinct_values, lookup_table
from regionfeed.schema import (
    BLOCK_INDEX_SCHEMA,
    MESSAGE_FIELDS,
    PAGE_SIZE,
    REGION_PAIR,
    Dialect,
)
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.indexed_files import DATE, file_path, stored_index
from regionfeed.sinks.placement import Framing
from regionfeed.sinks.stretches import write_sorted
from regionfeed.sinks.table import Table
from regionfeed.sources.byte_ranges import read_ranges
from regionfeed.storage import Storage

_FEED_ORDER = ("feed_id", "page_no", "pos")


def run_region_trees(
    pages: DataFrame,
    storage: Storage,
    dates: Sequence[str] | None = None,
    page_size: int = PAGE_SIZE,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write ``data/<date>/file.json`` as JSON Lines, with one document per province.

    Uses each feed's latest fetch up to its first unreadable page, and derives region keys from
    recipients with the path rule. Messages with equal timestamps keep their feed order. Failed
    pages are recorded in the ``failed_pages`` table.

    Files are written in segments, so a province's daily volume is not limited by row size. The
    returned DataFrame is lazy and has one row per document, with ``n_deliveries`` and
    ``date_total``.
    """
    pages = on_dates(pages, dates)
    with scratch_scope(storage.spark):
        summaries_df = materialize(
            summarize_pages(decode_pages(pages, fields=()), page_size)
        )
        Table(storage.child("failed_pages")).replace(failed_pages(summaries_df))

        latest_fetches_df = lookup_table(
            get_latest_fetches(find_fetch_stops(summaries_df))
        )
        records_df = materialize(
            extract_page_records(select_included_pages(pages, latest_fetches_df))
        )
        exploded_df = explode_regions(records_df, separator=dialect.separator)
        deliveries_df = with_path_region_pair(exploded_df, dialect.all_label).select(
            F.col("start_date").alias(DATE),
            *REGION_PAIR,
            time_sort_key("crt_dt", dialect.time_pattern).alias("rank"),
            *_FEED_ORDER,
            *MESSAGE_FIELDS,
        )
        output_dates = collect_distinct_values(latest_fetches_df, "start_date")
        write_sorted(
            deliveries_df,
            _FEED_ORDER,
            encode_message(KEEP_NULLS),
            _tree_framing(),
            storage,
            output_dates,
        )
    return read_region_trees(storage, output_dates)


def read_region_trees(storage: Storage, dates: Sequence[str]) -> DataFrame:
    """Read each stored document for ``dates`` into ``tree_json``, using its indexed byte range."""
    index_df, unindexed_dates = stored_index(storage, dates, BLOCK_INDEX_SCHEMA)
    if unindexed_dates:
        raise ValueError(
            f"These trees do not match their index: {', '.join(sorted(unindexed_dates))}"
        )
    n_deliveries = F.col("messages_before") + F.col("n_messages")
    ranges_df = index_df.dropna(subset="line_length").select(
        F.col(DATE).alias("start_date"),
        "primary_region",
        file_path().alias("path"),
        F.col("line_offset").alias("byte_offset"),
        F.col("line_length").alias("byte_length"),
        n_deliveries.alias("n_deliveries"),
        F.sum(n_deliveries).over(Window.partitionBy(DATE)).alias("date_total"),
    )
    tree_json = F.col("content").cast("string").alias("tree_json")
    return read_ranges(ranges_df, storage).select(
        "start_date", "primary_region", tree_json, "n_deliveries", "date_total"
    )


def _tree_framing() -> Framing:
    """Return the JSON framing that wraps messages as ``{primary: {secondary: [messages]}}``."""

    def encode_json_key(region_col: str) -> Column:
        json_array = F.to_json(F.array(region_col))
        return F.concat(
            F.substr(json_array, F.lit(2), F.length(json_array) - 2), F.lit(":")
        )

    list_prefix = F.concat(encode_json_key("secondary_region"), F.lit("["))
    return Framing(
        ["primary_region"],
        opens_line=F.concat(
            F.lit("{"), encode_json_key("primary_region"), F.lit("{"), list_prefix
        ),
        opens_list=F.concat(F.lit("],"), list_prefix),
        closes_line="]}}",
    )
