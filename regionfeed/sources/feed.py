"""Fetch paginated JSON feeds on the executors into a DataFrame of raw responses."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from regionfeed.operators.dates import date_rows
from regionfeed.operators.pages import (
    decode_pages,
    explode_records,
    find_fetch_stops,
    select_included_pages,
    raise_for_failed_fetches,
    stop_reason,
)
from regionfeed.operators.relational import lookup_table
from regionfeed.schema import API_PAGES_SCHEMA, FETCH_KEY, PAGE_KEY, PAGE_SIZE
from regionfeed.scratch import materialize
from regionfeed.sources.feed_client import FeedClient

_LOG = logging.getLogger(__name__)
_PAGES_PER_BATCH = 256
_PAGE_RANGE_SCHEMA = StructType().add("first", IntegerType()).add("last", IntegerType())
_SCANNED_PAGE_SCHEMA = (
    StructType(list(API_PAGES_SCHEMA.fields))
    .add("url", StringType())
    .add("pages_listed", IntegerType())
    .add("further_ranges", ArrayType(_PAGE_RANGE_SCHEMA))
)


def scan_paged_api(
    spark: SparkSession,
    url: str,
    service_key: str,
    start_dates: Sequence[str],
    page_size: int = PAGE_SIZE,
    feed_id: int = 0,
    **client_settings,
) -> DataFrame:
    """Fetch one feed's listings for ``start_dates``, passing settings to :class:`FeedClient`."""
    listings = build_listings(spark, url, start_dates, feed_id)
    return scan_listings(
        listings, FeedClient(service_key, page_size, **client_settings)
    )


def build_listings(
    spark: SparkSession, url: str, start_dates: Sequence[str], feed_id: int = 0
) -> DataFrame:
    """Build the input to :func:`scan_listings` for one feed, with one row per start date."""
    dates = date_rows(spark, start_dates, "start_date")
    return dates.withColumns({"feed_id": F.lit(feed_id), "url": F.lit(url)})


def scan_listings(
    listings: DataFrame, client: FeedClient, fetch_id: int | None = None
) -> DataFrame:
    """Paginate through each listing ``(feed_id, url, start_date)`` up to its total count.

    First pages are fetched in parallel, then the remaining pages are distributed across tasks so
    that a long listing does not cause skew. Raw responses, including failures, are materialized:
    the feed changes over time, so downstream actions must not trigger a refetch.
    """
    return _scan_pages(listings, client, materialize, fetch_id).select(
        *API_PAGES_SCHEMA.names
    )


def read_listings(listings: DataFrame, client: FeedClient) -> DataFrame:
    """Return the records of all listings with their page key, ``pos`` and ``total_count``.

    Pages are decoded before being materialized, so the result is reused both to find where each
    fetch stops and to extract its records. A failed page raises ``FailedFetchError``. For partial
    results, call :func:`scan_listings` and ``truncate_fetches`` with ``on_error="partial"``.
    """
    pages = _scan_pages(
        listings, client, lambda raw: materialize(decode_pages(raw).drop("payload"))
    )
    reason = stop_reason(client.page_size).alias("stop_reason")
    stops = lookup_table(
        find_fetch_stops(pages.select(*PAGE_KEY, reason, "total_count"))
    )
    raise_for_failed_fetches(stops)
    included_pages = select_included_pages(pages, stops.select(*FETCH_KEY, "last_page"))
    return explode_records(included_pages, keep=[*PAGE_KEY, "total_count"])


def _scan_pages(
    listings: DataFrame,
    client: FeedClient,
    materialize_fn: Callable[[DataFrame], DataFrame],
    fetch_id: int | None = None,
) -> DataFrame:
    """Fetch all pages of the listings and return them as stored by ``materialize_fn``."""
    fetch_id = new_fetch_id() if fetch_id is None else fetch_id
    listing_cols = [F.col("feed_id").cast("long"), "url", "start_date"]
    first_page_range = [F.lit(1).alias("first"), F.lit(1).alias("last")]
    first_pages = materialize_fn(
        _fetch_page_ranges(
            listings.select(*listing_cols, *first_page_range).distinct(),
            client,
            fetch_id,
        )
    )
    remaining_ranges = first_pages.select(*listing_cols, F.inline("further_ranges"))

    pages = first_pages.unionByName(
        materialize_fn(_fetch_page_ranges(remaining_ranges, client, fetch_id))
    )
    n_failed = pages.where(F.col("pages_listed") == 0).count()
    if n_failed:
        _LOG.warning(
            "%d pages of fetch %d failed or lacked a body or total count",
            n_failed,
            fetch_id,
        )
    return pages


def new_fetch_id() -> int:
    """Return a time-ordered fetch ID: microseconds since the Unix epoch."""
    return time.time_ns() // 1000


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _fetch_page_ranges(
    ranges: DataFrame, client: FeedClient, fetch_id: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(_SCANNED_PAGE_SCHEMA)

    def fetch_range(page_range: dict) -> Iterator[dict]:
        url = page_range["url"]
        start_date = page_range["start_date"]
        for page in client.read(
            url, start_date, page_range["first"], page_range["last"]
        ):
            remaining_ranges = (
                client.page_ranges(2, page.pages_listed) if page.page_no == 1 else []
            )
            yield {
                **page_range,
                **page._asdict(),
                "fetch_id": fetch_id,
                "further_ranges": remaining_ranges,
            }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (page_range for batch in batches for page_range in batch.to_pylist())
        return to_batches(chain.from_iterable(map(fetch_range, requests)), arrow_schema)

    repartitioned = ranges.repartition(client.max_connections)
    sorted_ranges = repartitioned.sortWithinPartitions("url", "start_date", "first")
    return sorted_ranges.mapInArrow(fetch_partition, _SCANNED_PAGE_SCHEMA)
