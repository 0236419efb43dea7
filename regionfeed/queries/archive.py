"""Queries over the archive of published snapshot files and the link catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionfeed.analytics.archive import audit_files, find_dropped_messages
from regionfeed.analytics.catalog import audit_links, build_link_history
from regionfeed.plans.archive import (
    apply_link_updates,
    compact_by_month,
    look_up_latest_messages,
    read_archive,
    reconcile_catalog,
    restore_alerts,
)
from regionfeed.plans.bundles import bundle_archive, read_bundle_index, fetch_lines
from regionfeed.plans.retention import expire_files
from regionfeed.queries.workspace import BASE_URL, new_storage
from regionfeed.schema import FEED_LINKS_SCHEMA
from regionfeed.sinks.key_value import FolderWriter, read_folder_items, sync_catalog
from regionfeed.sources.tables import load_table


def read_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published files into a flat table of deliveries."""
    return read_archive(
        load_table(spark, data_dir, "snapshot_lines"), new_storage(spark)
    )


def archive_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alert records using only the published files."""
    return restore_alerts(
        load_table(spark, data_dir, "snapshot_lines"), new_storage(spark)
    )


def snapshot_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each published file."""
    return audit_files(load_table(spark, data_dir, "snapshot_lines"))


def snapshot_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were dropped when a later run overwrote a daily file."""
    return find_dropped_messages(load_table(spark, data_dir, "snapshot_lines"))


def compact_archive_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the final daily files into monthly region timelines."""
    return compact_by_month(
        load_table(spark, data_dir, "snapshot_lines"), new_storage(spark)
    )


def snapshot_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's byte range in its daily bundle and the SHA-256 hash of its content."""
    storage = new_storage(spark)
    bundle_archive(load_table(spark, data_dir, "snapshot_lines"), storage)
    lines = fetch_lines(storage, read_bundle_index(storage))
    return lines.withColumn("line_sha256", F.sha2("raw_line", 256)).drop("raw_line")


def snapshot_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published file has expired, or why it is retained."""
    catalog = load_table(spark, data_dir, "link_catalog")
    return expire_files(
        load_table(spark, data_dir, "snapshot_lines"), catalog, new_storage(spark)
    )


def catalog_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest message per region and day by resolving catalog links as a client would."""
    catalog = load_table(spark, data_dir, "link_catalog")
    lines = load_table(spark, data_dir, "snapshot_lines")
    return look_up_latest_messages(catalog, lines, new_storage(spark))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the link update log into the stored catalog and return the result."""
    catalog = load_table(spark, data_dir, "link_catalog")
    updates = load_table(spark, data_dir, "link_updates")
    return apply_link_updates(catalog, updates, new_storage(spark))


def catalog_external_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest links to a directory-backed key-value store and return its items."""
    store_uri = new_storage(spark).uri()
    updates = load_table(spark, data_dir, "link_updates")
    n_cores = spark.sparkContext.defaultParallelism
    sync_catalog(updates, partial(FolderWriter, store_uri), max_writers=n_cores)
    return read_folder_items(spark, store_uri, FEED_LINKS_SCHEMA)


def catalog_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to point each catalog entry at its latest intact file."""
    catalog = load_table(spark, data_dir, "link_catalog")
    lines = load_table(spark, data_dir, "snapshot_lines")
    return reconcile_catalog(catalog, lines, new_storage(spark), BASE_URL)


def catalog_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalog for missing dates and invalid links."""
    return audit_links(load_table(spark, data_dir, "link_catalog"))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of catalog links and the period in which each was served."""
    return build_link_history(load_table(spark, data_dir, "link_updates"))
