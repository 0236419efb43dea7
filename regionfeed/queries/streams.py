"""Run each streaming job over all available input and return the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from regionfeed.queries.workspace import (
    available_now_schedule,
    new_snapshot_store,
    new_storage,
)
from regionfeed.schema import NOTIFICATIONS_SCHEMA
from regionfeed.sinks.table import Table
from regionfeed.sources.tables import load_table, stream_table
from regionfeed.streaming import boards, catalog, fetches, landing, snapshots
from regionfeed.streaming.runtime import process_available_and_stop, read_committed_rows


def refresh_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each daily snapshot with every newer complete poll and return the line index."""
    store = new_snapshot_store(spark)
    process_available_and_stop(
        fetches.refresh_snapshots(
            stream_table(spark, data_dir, "api_pages"),
            store,
            available_now_schedule(spark),
        )
    )
    return store.read_line_index()


def maintain_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot messages after merging duplicates, revisions and late-arriving rows."""
    store = new_snapshot_store(spark)
    process_available_and_stop(
        *snapshots.start_snapshot_streams(
            stream_table(spark, data_dir, "alerts"),
            store,
            available_now_schedule(spark),
        )
    )
    return store.read_messages().drop("link", "line_no")


def stream_land_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from overlapping polls and return them deduplicated."""
    storage = new_storage(spark)
    process_available_and_stop(
        landing.land_new_alerts(
            stream_table(spark, data_dir, "api_pages"),
            storage,
            available_now_schedule(spark),
        )
    )
    return landing.read_alerts(storage)


def stream_region_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per province in ten-minute windows."""
    counts_table = boards.window_count_table(new_storage(spark))
    process_available_and_stop(
        boards.maintain_window_counts(
            stream_table(spark, data_dir, "alerts"),
            counts_table,
            available_now_schedule(spark),
        )
    )
    return counts_table.read()


def stream_latest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each region."""
    latest_table = Table(new_storage(spark))
    process_available_and_stop(
        boards.maintain_latest_per_region(
            stream_table(spark, data_dir, "alerts"),
            latest_table,
            available_now_schedule(spark),
        )
    )
    return latest_table.read()


def stream_urgent_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each urgent alert into one notification per covered district."""
    storage = new_storage(spark)
    districts = load_table(spark, data_dir, "districts")
    process_available_and_stop(
        boards.fan_out_urgent(
            stream_table(spark, data_dir, "alerts"),
            districts,
            storage,
            available_now_schedule(spark),
        )
    )
    return read_committed_rows(storage, boards.OUTBOX, NOTIFICATIONS_SCHEMA)


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness per feed and date, flagging those whose latest fetch is incomplete."""
    storage = new_storage(spark)
    process_available_and_stop(
        fetches.track_freshness(
            stream_table(spark, data_dir, "api_pages"),
            storage,
            available_now_schedule(spark),
        )
    )
    return fetches.freshness_table(storage).read()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of link updates into the catalog and return the result."""
    table = catalog.catalog_table(new_storage(spark))
    seed = load_table(spark, data_dir, "link_catalog")
    process_available_and_stop(
        catalog.maintain_catalog(
            stream_table(spark, data_dir, "link_updates"),
            table,
            available_now_schedule(spark),
            seed,
        )
    )
    return table.read()
