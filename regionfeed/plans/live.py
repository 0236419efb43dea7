"""Production daily job that fetches live feeds and publishes snapshots and their links."""

from pyspark.sql import DataFrame

from regionfeed.plans.daily import run_guarded_daily
from regionfeed.scratch import scratch_scope
from regionfeed.sinks.snapshot_store import SnapshotStore, new_run_id
from regionfeed.sources.feed import scan_listings
from regionfeed.sources.feed_client import FeedClient


def run_live(
    listings: DataFrame,
    client: FeedClient,
    store: SnapshotStore,
    run_id: int | None = None,
) -> DataFrame:
    """Fetch the listings ``(feed_id, url, start_date)`` and publish a snapshot for each date.

    If no feed returns a complete response for a date, its previous snapshot is kept. Credentials
    are scoped to the component that uses them: ``client`` holds the service key, and ``store``
    holds the object store and key-value store credentials.

    Returns the run summary, with one row per date.
    """
    run_id = new_run_id() if run_id is None else run_id
    with scratch_scope(store.spark):
        pages = scan_listings(listings, client, fetch_id=run_id)
        return run_guarded_daily(
            pages, store, run_id=run_id, page_size=client.page_size
        )
