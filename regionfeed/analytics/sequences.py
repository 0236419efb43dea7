"""Sequence analysis of alerts by region: episodes, escalations, repeat sends and incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.messages import level_name, level_rank
from regionfeed.functions.regions import distinct_addresses, split_address
from regionfeed.functions.text import collapse_blanks, hash_columns, nfc
from regionfeed.functions.times import HOUR, floor_to_period, from_seconds
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.components import connected_components
from regionfeed.operators.ordering import rank_within_groups
from regionfeed.operators.regions import explode_distinct_addresses
from regionfeed.operators.relational import lookup_table
from regionfeed.schema import RECIPIENTS_COLUMN
from regionfeed.scratch import in_scratch_scope, materialize

_SERIES_KEYS = ["address", "dst_se_nm"]
# A cell is one time bucket of one series. All alerts in a cell are close enough in time to be linked.
_CELL_KEYS = [*_SERIES_KEYS, "period"]
_ANCHOR_CELL_KEYS = ["anchor", "dst_se_nm", "period"]


def find_episodes(landed_df: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Sessionize alerts by region and category, starting a new episode after a gap over ``max_gap_seconds``.

    No such gap can occur within a time bucket of ``max_gap_seconds``, so alerts are pre-aggregated
    by bucket and only the buckets are sorted.
    """
    deliveries_df = explode_distinct_addresses(
        get_current_alerts(landed_df, RECIPIENTS_COLUMN, "dst_se_nm", "emrg_step_nm")
    )
    sort_key = F.struct("seconds", "sn")
    periods_df = deliveries_df.groupBy(
        *_SERIES_KEYS, floor_to_period("seconds", max_gap_seconds).alias("period")
    ).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("n_alerts"),
        F.max(level_rank()).alias("level"),
    )
    sessionized_df = _assign_episode_ids(
        periods_df,
        F.col("first.seconds"),
        F.col("last.seconds"),
        F.col("period"),
        max_gap_seconds,
    )
    episodes_df = sessionized_df.groupBy(*_SERIES_KEYS, "episode").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_alerts").alias("n_alerts"),
        F.max("level").alias("level"),
    )
    return episodes_df.select(
        *split_address("address"),
        "dst_se_nm",
        from_seconds("first.seconds").alias("started_at"),
        from_seconds("last.seconds").alias("ended_at"),
        F.col("first.sn").alias("first_sn"),
        F.col("last.sn").alias("last_sn"),
        "n_alerts",
        level_name("level").alias("top_level"),
    )


@in_scratch_scope
def find_escalations(landed_df: DataFrame, within_seconds: int = 6 * HOUR) -> DataFrame:
    """Return alerts with a higher level than the previous alert for the same region and category."""
    ranked_df = landed_df.withColumn("level", level_rank())
    alerts_df = get_current_alerts(ranked_df, RECIPIENTS_COLUMN, "dst_se_nm", "level")
    deliveries_df = explode_distinct_addresses(
        alerts_df.dropna(subset=["dst_se_nm", "level"])
    )
    transitions_df = _filter_with_recent_predecessor(
        deliveries_df, _SERIES_KEYS, within_seconds, carry=["level"]
    )
    return transitions_df.filter(F.col("level") > F.col("previous.level")).select(
        *split_address("address"),
        "dst_se_nm",
        "sn",
        from_seconds("seconds").alias("created_at"),
        F.col("previous.sn").alias("previous_sn"),
        level_name("previous.level").alias("from_level"),
        level_name("level").alias("to_level"),
        "gap_seconds",
    )


@in_scratch_scope
def find_repeat_sends(landed_df: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Return alerts that resend a region's recently received text under a new serial number.

    Full texts are compared by hash, after NFC normalization and collapsing whitespace.
    """
    normalized_df = landed_df.withColumn("text", collapse_blanks(nfc("msg_cn")))
    hashed_df = normalized_df.withColumn(
        "text", F.when(F.col("text") != "", hash_columns("text"))
    )
    deliveries_df = explode_distinct_addresses(
        get_current_alerts(hashed_df, RECIPIENTS_COLUMN, "text").filter(
            F.col("text").isNotNull()
        )
    )
    return _filter_with_recent_predecessor(
        deliveries_df, ["address", "text"], within_seconds
    ).select(
        *split_address("address"),
        "sn",
        from_seconds("seconds").alias("created_at"),
        F.col("previous.sn").alias("previous_sn"),
        "gap_seconds",
    )


@in_scratch_scope
def category_follow_ups(
    landed_df: DataFrame, within_seconds: int = 6 * HOUR
) -> DataFrame:
    """For each category pair, compute the share of the first's deliveries soon followed by the second.

    Time is bucketed into periods of ``within_seconds`` to avoid a pairwise self-join of alerts. A
    category follows a delivery if and only if its last alert in the same period is later, or its
    first alert in the next period is at most ``within_seconds`` later.
    """
    alerts_df = get_current_alerts(landed_df, RECIPIENTS_COLUMN, "dst_se_nm").filter(
        F.col("dst_se_nm").isNotNull()
    )
    per_second_df = materialize(
        explode_distinct_addresses(alerts_df).groupBy(*_SERIES_KEYS, "seconds").count()
    )
    bucketed_df = per_second_df.withColumn(
        "period", floor_to_period("seconds", within_seconds)
    )

    period = F.col("period")
    exploded_df = bucketed_df.select(
        "*", F.explode(F.array(period, period - within_seconds)).alias("viewed_from")
    )
    is_same_period = F.col("viewed_from") == period
    follow_ups_df = exploded_df.groupBy(
        "address",
        F.col("viewed_from").alias("period"),
        F.col("dst_se_nm").alias("next_category"),
    ).agg(
        F.max(F.when(is_same_period, F.col("seconds"))).alias("last_in_period"),
        F.min(F.when(~is_same_period, F.col("seconds"))).alias("first_in_next"),
    )

    first_category_df = bucketed_df.withColumnRenamed("dst_se_nm", "first_category")
    is_followed = (F.col("last_in_period") > F.col("seconds")) | (
        F.col("first_in_next") <= F.col("seconds") + within_seconds
    )
    followed_df = (
        first_category_df.join(follow_ups_df, ["address", "period"])
        .filter(is_followed & (F.col("first_category") != F.col("next_category")))
        .groupBy("first_category", "next_category")
        .agg(F.sum("count").alias("n_followed"))
    )
    totals_df = first_category_df.groupBy("first_category").agg(
        F.sum("count").alias("n_first")
    )
    return followed_df.join(totals_df, "first_category").withColumn(
        "follow_share", F.col("n_followed") / F.col("n_first")
    )


@in_scratch_scope
def find_incidents(landed_df: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Group alerts into incidents: connected components of linked alerts in the same category.

    Two alerts are linked if they share a region pair and are at most ``within_seconds`` apart.
    All alerts in a region's episode are connected, so the graph uses episodes as nodes. A
    multi-region alert adds edges from its first region's episode to those of its other regions.
    Graph size therefore depends on the regions and time span, not on the number of alerts.
    """
    alerts_df = get_current_alerts(
        landed_df, RECIPIENTS_COLUMN, "dst_se_nm"
    ).withColumns(
        {
            "period": floor_to_period("seconds", within_seconds),
            "addresses": distinct_addresses(),
        }
    )
    alerts_df = materialize(alerts_df.drop(RECIPIENTS_COLUMN)).withColumn(
        "anchor", F.get("addresses", 0)
    )
    cells_df = _label_incidents(_aggregate_cell_links(alerts_df), within_seconds)
    incidents_df = cells_df.groupBy("incident").agg(
        F.min("sn").alias("incident_id"),
        F.sum("n").alias("n_alerts"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    cell_incidents_df = cells_df.select(*_ANCHOR_CELL_KEYS, "incident").join(
        incidents_df, "incident"
    )
    # An alert without a category or recipients matches no cell and becomes a single-alert incident.
    return alerts_df.join(
        lookup_table(cell_incidents_df), _ANCHOR_CELL_KEYS, "left"
    ).select(
        "sn",
        F.coalesce("incident_id", "sn").alias("incident_id"),
        F.coalesce("n_alerts", F.lit(1)).alias("n_alerts"),
        from_seconds(F.coalesce("first", "seconds")).alias("started_at"),
        from_seconds(F.coalesce("last", "seconds")).alias("ended_at"),
    )


def _aggregate_cell_links(alerts_df: DataFrame) -> DataFrame:
    """Aggregate alerts by cell and ``anchor``, the first region in an alert's recipient list."""
    categorized_df = alerts_df.filter(F.col("dst_se_nm").isNotNull())
    deliveries_df = categorized_df.select("*", F.explode("addresses").alias("address"))
    links_df = deliveries_df.groupBy("anchor", *_CELL_KEYS).agg(
        F.count("*").alias("n"),
        F.min("sn").alias("sn"),
        F.min("seconds").alias("first"),
        F.max("seconds").alias("last"),
    )
    return materialize(links_df)


def _label_incidents(links_df: DataFrame, within_seconds: int) -> DataFrame:
    """Return the anchor cells, each labeled with its connected component ID as ``incident``."""
    periods_df = links_df.groupBy(*_CELL_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    period_id = F.monotonically_increasing_id()
    sessionized_df = _assign_episode_ids(
        periods_df, F.col("first"), F.col("last"), period_id, within_seconds
    )
    episodes_df = materialize(sessionized_df.select(*_CELL_KEYS, "episode"))
    anchor_episodes_df = episodes_df.withColumnsRenamed(
        {"address": "anchor", "episode": "node"}
    )

    is_anchor = F.col("anchor") == F.col("address")
    edges_df = (
        links_df.filter(~is_anchor)
        .join(episodes_df, _CELL_KEYS)
        .join(anchor_episodes_df, _ANCHOR_CELL_KEYS)
    )
    components_df = connected_components(
        materialize(edges_df.select("node", "episode").distinct())
    )
    return materialize(
        links_df.filter(is_anchor)
        .join(anchor_episodes_df, _ANCHOR_CELL_KEYS)
        .join(components_df, "node", "left")
        .withColumn("incident", F.coalesce("component", "node"))
    )


def _assign_episode_ids(
    periods_df: DataFrame,
    start_time: Column,
    end_time: Column,
    period_id: Column,
    max_gap_seconds: int,
) -> DataFrame:
    """Add an ``episode`` column holding the ``period_id`` of the first period in each episode."""
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("period")
    continues_episode = F.coalesce(
        start_time - F.lag(end_time).over(window) <= max_gap_seconds, F.lit(False)
    )
    flagged_df = periods_df.withColumn("opens", ~continues_episode).withColumn(
        "name", period_id
    )
    episode_id = F.last(F.when(F.col("opens"), F.col("name")), ignorenulls=True)
    return flagged_df.withColumn("episode", episode_id.over(window))


def _filter_with_recent_predecessor(
    deliveries_df: DataFrame,
    keys: Sequence[str],
    within_seconds: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose ``previous`` row with the same key is at most ``within_seconds`` older."""
    order_cols = ["seconds", "sn"]
    ranked_df = rank_within_groups(
        materialize(deliveries_df), keys, order_cols, carry=[*order_cols, *carry]
    )
    gaps_df = ranked_df.withColumn(
        "gap_seconds", F.col("seconds") - F.col("previous.seconds")
    )
    return gaps_df.filter(F.col("gap_seconds") <= within_seconds)
