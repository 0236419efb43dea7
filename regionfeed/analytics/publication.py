"""Latency from alert creation to the first catalog refresh that publishes the alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.times import MINUTE, parse_time, to_seconds
from regionfeed.operators.as_of import with_next_event
from regionfeed.operators.pages import (
    decode_pages,
    find_fetch_stops,
    is_page_included,
    stop_reason,
)
from regionfeed.operators.relational import lookup_table
from regionfeed.schema import FETCH_KEY, LISTING_KEY, PAGE_KEY, PAGE_SIZE, POLL_MINUTES
from regionfeed.scratch import in_scratch_scope, materialize

# Allow one poll interval for the next run to start and another for it to finish.
PUBLISH_SLA_SECONDS = 2 * POLL_MINUTES * MINUTE


@in_scratch_scope
def publication_lag(
    pages: DataFrame,
    updates: DataFrame,
    on_time_seconds: int = PUBLISH_SLA_SECONDS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the creation, first fetch and publication times per feed, date and serial number.

    ``seen_at`` is the earliest end time of a fetch that contains the alert with a valid timestamp.
    ``published_at`` is the first link write for its feed and date at or after ``seen_at``.
    ``outcome`` is on_time, late, or unpublished if there is no such write. Writes are joined to
    fetches rather than to alerts, and message text is not shuffled.
    """
    decoded = decode_pages(pages, ["sn", "crt_dt"])
    reason = stop_reason(page_size).alias("stop_reason")
    pages = materialize(
        decoded.select(*PAGE_KEY, "fetched_at", reason, "total_count", "records")
    )
    included_pages = pages.join(
        lookup_table(_summarize_fetches(pages, updates)), list(FETCH_KEY)
    ).filter(is_page_included())
    records = included_pages.select("*", F.inline("records")).withColumn(
        "created_at", parse_time("crt_dt")
    )
    first_seen = F.min(
        F.struct("seen_at", "fetch_id", "created_at", "published_at", "run_id")
    )
    grouped_alerts = records.dropna(subset=["sn", "created_at"]).groupBy(
        *LISTING_KEY, "sn"
    )

    lag = to_seconds("first.published_at") - to_seconds("first.created_at")
    outcome = F.when(lag > on_time_seconds, "late").when(lag.isNotNull(), "on_time")
    output_fields = ("fetch_id", "created_at", "seen_at", "published_at", "run_id")
    return grouped_alerts.agg(first_seen.alias("first")).select(
        *LISTING_KEY,
        "sn",
        *(f"first.{name}" for name in output_fields),
        lag.alias("lag_seconds"),
        outcome.otherwise("unpublished").alias("outcome"),
    )


def _summarize_fetches(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each fetch's ``last_page``, its end time ``seen_at``, and the next link write."""
    stops = lookup_table(
        find_fetch_stops(pages).select(*FETCH_KEY, "stop_page", "last_page")
    )
    is_requested = F.col("page_no").between(1, F.col("stop_page"))
    requested_pages = pages.join(stops, list(FETCH_KEY)).filter(is_requested)
    fetch_end_times = requested_pages.groupBy(*FETCH_KEY, "last_page").agg(
        F.max("fetched_at").alias("seen_at")
    )
    column_mapping = {"snapshot_date": "start_date", "updated_at": "published_at"}
    writes = updates.dropna(subset=["link", "updated_at"]).withColumnsRenamed(
        column_mapping
    )
    order_cols = ["published_at", "run_id"]
    return with_next_event(
        materialize(fetch_end_times), "seen_at", writes, order_cols, LISTING_KEY
    )
