"""Queries over the feed response log: record extraction and fetch monitoring."""

from pyspark.sql import DataFrame, SparkSession

from regionfeed.analytics import feeds
from regionfeed.analytics.publication import publication_lag
from regionfeed.operators.pages import (
    truncate_fetches,
    deduplicate_pages,
    extract_page_records,
)
from regionfeed.schema import API_PAGES_SCHEMA
from regionfeed.sources.tables import load_table


def unpack_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alert records from every valid page."""
    return extract_page_records(
        deduplicate_pages(load_table(spark, data_dir, "api_pages"))
    )


def pages_before_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's pages up to its stop condition, with the stop reason and completeness."""
    retained_pages = truncate_fetches(
        load_table(spark, data_dir, "api_pages"), on_error="partial"
    )
    return retained_pages.select(*API_PAGES_SCHEMA.names, "stop_reason", "is_complete")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each fetch stopped, and whether it is complete."""
    return feeds.judge_fetches(load_table(spark, data_dir, "api_pages"))


def fetch_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each complete fetch's distinct record count against its reported total."""
    return feeds.audit_fetch_counts(load_table(spark, data_dir, "api_pages"))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request volume and failure counts by type."""
    return feeds.compute_daily_health(load_table(spark, data_dir, "api_pages"))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed's ten-minute polling schedule."""
    return feeds.find_missed_polls(load_table(spark, data_dir, "api_pages"))


def poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages added, updated or removed in each complete poll."""
    return feeds.changes_between_polls(load_table(spark, data_dir, "api_pages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in feed payloads to detect schema drift."""
    return feeds.detect_schema_drift(load_table(spark, data_dir, "api_pages"))


def alert_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from creation to catalog refresh for each fetched alert."""
    pages = load_table(spark, data_dir, "api_pages")
    return publication_lag(pages, load_table(spark, data_dir, "link_updates"))
