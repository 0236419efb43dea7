"""Reports on the current alerts: activity, sequences, districts and approximate aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regionfeed.analytics import activity, districts, sequences, sketches
from regionfeed.queries.workspace import new_storage
from regionfeed.sinks.table import Table
from regionfeed.sources.tables import load_table

EVACUATION_TERMS = ("대피", "shelter")


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "alerts")


def _load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "districts")


def latest_alerts_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent alerts for each region."""
    return activity.get_latest_alerts_per_region(_load_alerts(spark, data_dir))


def keyword_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = EVACUATION_TERMS
) -> DataFrame:
    """Find alerts matching ``terms`` (evacuation terms by default), with their time and regions."""
    return activity.search_messages(_load_alerts(spark, data_dir), terms)


def nationwide_hourly_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nationwide alert activity by hour."""
    return activity.compute_hourly_summary(_load_alerts(spark, data_dir))


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly counts by category and level for districts, provinces and the nation."""
    return activity.compute_monthly_rollup(_load_alerts(spark, data_dir))


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a province's alert volume spikes above its recent baseline."""
    return activity.find_bursts(_load_alerts(spark, data_dir))


def peak_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most alerts for each region."""
    return activity.compute_peak_load(_load_alerts(spark, data_dir))


def region_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts by region and category, splitting on gaps longer than one hour."""
    return sequences.find_episodes(_load_alerts(spark, data_dir))


def level_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find increases in emergency level within the same region and disaster category."""
    return sequences.find_escalations(_load_alerts(spark, data_dir))


def repeat_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that duplicate a text sent to the same region within the previous hour."""
    return sequences.find_repeat_sends(_load_alerts(spark, data_dir))


def category_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which disaster categories follow one another within six hours in the same region."""
    return sequences.category_follow_ups(_load_alerts(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each alert to an incident cluster, which may span multiple regions."""
    return sequences.find_incidents(_load_alerts(spark, data_dir))


def district_inbox_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts received per district and day."""
    return districts.count_daily_district_alerts(
        _load_alerts(spark, data_dir), _load_districts(spark, data_dir)
    )


def alert_population_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of districts and the population reached by each alert."""
    return districts.compute_population_reach(
        _load_alerts(spark, data_dir), _load_districts(spark, data_dir)
    )


def district_quiet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's latest alert and longest gap without alerts."""
    return districts.quiet_spells(
        _load_alerts(spark, data_dir), _load_districts(spark, data_dir)
    )


def co_alerted_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of districts co-occurs in an alert."""
    return districts.co_alerted(
        _load_alerts(spark, data_dir), _load_districts(spark, data_dir)
    )


def co_alert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts that are frequently alerted together into zones."""
    return districts.co_alert_zones(
        _load_alerts(spark, data_dir), _load_districts(spark, data_dir)
    )


def approx_region_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and province, then estimate weekly and overall counts from them."""
    daily_sketches = Table(new_storage(spark)).replace(
        sketches.build_daily_region_sketches(_load_alerts(spark, data_dir))
    )
    return sketches.estimate_region_counts(daily_sketches)


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from creation to first ingestion, per level."""
    return sketches.compute_ingestion_latency(_load_alerts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with a frequency of at least 1% in each category's message texts."""
    return sketches.find_frequent_terms(_load_alerts(spark, data_dir))
