"""Streaming jobs that track fetches whose pages may span multiple micro-batches.

Each batch's pages are appended to a log, and the affected feeds and dates are recomputed from
that log. Duplicates are counted once on read, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionfeed.analytics.feeds import compute_feed_freshness
from regionfeed.operators.dates import on_dates
from regionfeed.operators.pages import (
    COMPLETE,
    decode_pages,
    explode_records,
    find_fetch_stops,
    get_latest_fetches,
    select_included_pages,
    stop_reason,
)
from regionfeed.operators.relational import (
    collect_distinct_values,
    lookup_table,
    empty_dataframe,
)
from regionfeed.plans.daily import publish_records
from regionfeed.schema import (
    ALERT_FIELDS,
    FEED_STATUS_SCHEMA,
    FETCH_KEY,
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
)
from regionfeed.scratch import materialize
from regionfeed.sinks.snapshot_store import SnapshotStore, new_run_id
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage
from regionfeed.streaming.runtime import Schedule, start_foreach_batch


def freshness_table(storage: Storage) -> Table:
    return _month_partitioned_table(storage.child("status"))


def track_freshness(
    pages: DataFrame, storage: Storage, config: Schedule, page_size: int = PAGE_SIZE
) -> StreamingQuery:
    """Maintain :func:`freshness_table`, which records the feeds and dates that need a refetch."""
    status_table = freshness_table(storage)

    def upsert_batch(batch: DataFrame) -> None:
        listings = lookup_table(batch.select(*LISTING_KEY).distinct())
        affected_pages = _append_to_page_log(batch, storage).join(
            listings, list(LISTING_KEY), "semi"
        )
        status_table.upsert(
            compute_feed_freshness(materialize(find_fetch_stops(affected_pages))),
            LISTING_KEY,
        )

    classified_pages = _classify_pages(pages, page_size, with_records=False)
    status_table.create_if_missing(FEED_STATUS_SCHEMA)
    return start_foreach_batch(classified_pages, upsert_batch, config, "freshness")


def refresh_snapshots(
    pages: DataFrame, store: SnapshotStore, config: Schedule, page_size: int = PAGE_SIZE
) -> StreamingQuery:
    """Republish a date's snapshot whenever one of its feeds completes a newer fetch.

    The new fetch supersedes the feed's earlier ones, so withdrawn messages are removed. Incomplete
    fetches are not published. The ``published_fetches`` table is written last and records which
    fetches the snapshot files contain.
    """
    published_table = _month_partitioned_table(store.storage.child("published_fetches"))

    def refresh_batch(batch: DataFrame) -> None:
        # Only valid pages can be part of a complete fetch, so the rest can be treated as missing.
        valid_pages = batch.filter(
            F.coalesce("stop_reason", F.lit(COMPLETE)) == COMPLETE
        )
        logged_pages = _append_to_page_log(valid_pages, store.storage)
        complete_fetches = find_fetch_stops(logged_pages).filter(
            F.col("stop_reason") == COMPLETE
        )
        latest_fetches = lookup_table(get_latest_fetches(complete_fetches))
        unpublished = latest_fetches.join(
            published_table.read(schema=latest_fetches.schema), list(FETCH_KEY), "anti"
        )
        dates = collect_distinct_values(unpublished, "start_date")
        if not dates:
            return
        fetches_to_publish = on_dates(latest_fetches, dates)
        # A literal lower bound is pushed down to Parquet, which skips files from superseded polls.
        is_recent = (
            F.col("fetch_id") >= fetches_to_publish.agg(F.min("fetch_id")).first()[0]
        )
        recent_pages = (
            on_dates(logged_pages, dates).filter(is_recent).select(*PAGE_KEY, "records")
        )
        publish_records(
            explode_records(select_included_pages(recent_pages, fetches_to_publish)),
            dates,
            store,
            new_run_id(),
        )
        published_table.upsert(fetches_to_publish, LISTING_KEY)

    classified_pages = _classify_pages(pages, page_size, with_records=True)
    return start_foreach_batch(
        classified_pages, refresh_batch, config, "refresh", read_once=True
    )


def _month_partitioned_table(storage: Storage) -> Table:
    return Table(
        storage, partition_by="month", partition_value=F.substring("start_date", 1, 6)
    )


def _classify_pages(pages: DataFrame, page_size: int, with_records: bool) -> DataFrame:
    decoded = decode_pages(pages, ALERT_FIELDS if with_records else ())
    status_cols = [
        *PAGE_KEY,
        stop_reason(page_size).alias("stop_reason"),
        "total_count",
    ]
    return decoded.select(*status_cols, *(["records"] if with_records else []))


def _append_to_page_log(batch: DataFrame, storage: Storage) -> DataFrame:
    """Append a batch to the page log and return all logged pages for the batch's dates."""
    log_path = storage.path("page_log")
    observation = Observation()
    rebalanced = batch.hint("rebalance", F.col("start_date"))
    observed = rebalanced.observe(
        observation, F.collect_set("start_date").alias("dates")
    )
    storage.writer(observed).partitionBy("start_date").mode("append").parquet(log_path)
    partition_paths = [
        f"{log_path}/start_date={date}" for date in observation.get["dates"]
    ]
    if not partition_paths:
        return empty_dataframe(storage.spark, batch.schema)
    return (
        storage.reader()
        .option("basePath", log_path)
        .schema(batch.schema)
        .parquet(*partition_paths)
    )
