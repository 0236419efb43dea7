"""Queries that transform alerts into deliveries, timelines and their JSON representations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionfeed.operators.alerts import filter_since_date
from regionfeed.operators.encoding import rows_to_json, tree_to_json
from regionfeed.operators.regions import (
    explode_deliveries,
    explode_regions,
    with_token_region_pair,
    with_path_region_pair,
)
from regionfeed.operators.timelines import (
    collect_by_region,
    count_deliveries,
    merge_chunks,
    with_region_number,
    with_timeline_position,
    sort_by_region,
    paginate_timelines,
    paginate_region_trees,
    build_region_tree,
    sort_timeline,
)
from regionfeed.schema import ALERT_FIELDS, LANDING_ORDER, MESSAGE_FIELDS, REGION_PAIR
from regionfeed.sources.tables import load_table

_DELIVERY_COLUMNS = ("record_id", "piece_no", "regions", *REGION_PAIR, *MESSAGE_FIELDS)


def alerts_since_date(
    spark: SparkSession, data_dir: str, start_date: str = "20250915"
) -> DataFrame:
    """Return rows created on or after ``start_date``, pruning creation-day partitions if any."""
    recent_alerts = filter_since_date(load_table(spark, data_dir, "alerts"), start_date)
    return recent_alerts.select("record_id", *ALERT_FIELDS, "created_at")


def region_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed alerts into one row per recipient, with region keys from the token rule."""
    exploded = explode_regions(
        load_table(spark, data_dir, "alerts"), position="piece_no"
    )
    return with_token_region_pair(exploded).select(*_DELIVERY_COLUMNS)


def region_path_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed alerts into one row per recipient, with region keys from the path rule."""
    exploded = explode_regions(
        load_table(spark, data_dir, "alerts"), position="piece_no"
    )
    return with_path_region_pair(exploded).select(*_DELIVERY_COLUMNS)


def region_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's full alert history, with each alert's chronological position."""
    deliveries = explode_deliveries(
        load_table(spark, data_dir, "alerts").select(*ALERT_FIELDS)
    )
    return with_timeline_position(deliveries).select(
        *REGION_PAIR, "pos", "n_messages", *MESSAGE_FIELDS
    )


def region_timeline_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each region's full timeline into nested pages of bounded size, oldest first."""
    return paginate_timelines(
        explode_deliveries(load_table(spark, data_dir, "alerts").select(*ALERT_FIELDS)),
        page_size,
    )


def collect_region_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect messages into one array per run date and region, numbering each date's regions."""
    deliveries = explode_deliveries(load_table(spark, data_dir, "alerts"))
    keys = ["start_date", *REGION_PAIR]
    timelines = with_region_number(
        collect_by_region(deliveries, keys), deliveries, within="start_date"
    )
    return timelines.select(*keys, "region_no", "messages")


def daily_region_timelines(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Build each run date's snapshot content as nested pages, sorted in snapshot line order."""
    keys = ["start_date", *REGION_PAIR]
    deliveries = explode_deliveries(
        load_table(spark, data_dir, "alerts").drop(*LANDING_ORDER)
    )
    return sort_by_region(
        paginate_timelines(deliveries, page_size, keys), [*keys, "page_no"]
    )


def sort_stored_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the messages in each timeline chunk chronologically, with invalid timestamps last."""
    return sort_timeline(
        load_table(spark, data_dir, "timeline_chunks"), on_bad_time="last"
    )


def region_tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge timeline chunks into a nested table: province, district, time-ordered messages."""
    timelines = merge_chunks(
        load_table(spark, data_dir, "timeline_chunks"), ["start_date", *REGION_PAIR]
    )
    return build_region_tree(timelines, within=["start_date"])


def region_tree_documents(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Serialize chunks as paginated JSON documents per date and province, keyed by region."""
    chunks = load_table(spark, data_dir, "timeline_chunks")
    return tree_to_json(paginate_region_trees(chunks, page_size, within=["start_date"]))


def delivery_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries across all timeline chunks."""
    # One nested field is enough to get the array size, so column pruning skips the message text.
    chunks = load_table(spark, data_dir, "timeline_chunks")
    return count_deliveries(
        chunks.select(F.col("messages.emrg_step_nm").alias("messages"))
    )


def timeline_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each chunk as JSON and as the double-encoded line that snapshot readers expect."""
    return rows_to_json(load_table(spark, data_dir, "timeline_chunks")).select(
        "chunk_id", "json_data", "wrapped_line"
    )
