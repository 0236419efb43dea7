"""Maintain live tables and emit notifications from the stream of landed alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionfeed.functions.messages import is_urgent
from regionfeed.functions.regions import split_address
from regionfeed.functions.times import (
    MINUTE,
    floor_to_period,
    from_seconds,
    month_key,
    parse_seconds,
    parse_time,
)
from regionfeed.operators.coverage import build_district_coverage
from regionfeed.operators.regions import (
    explode_distinct_addresses,
    explode_distinct_primary_regions,
)
from regionfeed.operators.relational import (
    broadcast_if_small,
    with_column_evaluated_once,
    get_latest_by_key,
)
from regionfeed.schema import LANDING_ORDER, RECIPIENTS_COLUMN, REGION_PAIR
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage
from regionfeed.streaming.runtime import (
    Schedule,
    start_append_stream,
    deduplicate_stream,
    start_upsert_stream,
)

OUTBOX = "outbox"


def maintain_latest_per_region(
    alerts: DataFrame, table: Table, config: Schedule
) -> StreamingQuery:
    """Upsert the most recently created message for each region pair into ``table``.

    Ties are broken by serial number, then landing order. A late-arriving older message never
    overwrites a newer one.
    """
    output_cols = ["created_at", "sn", "msg_cn", "emrg_step_nm", "dst_se_nm"]
    timestamped = with_column_evaluated_once(
        alerts, "created_at", parse_time("crt_dt")
    ).dropna(subset="created_at")
    candidates = explode_distinct_addresses(timestamped).select(
        "address", *output_cols, *LANDING_ORDER
    )
    latest = get_latest_by_key(
        candidates, ["address"], ["created_at", "sn", *LANDING_ORDER]
    )
    updates = latest.select(*split_address("address"), *output_cols)
    return start_upsert_stream(updates, table, REGION_PAIR, config, "board")


def window_count_table(storage: Storage) -> Table:
    return Table(
        storage, partition_by="month", partition_value=month_key("window_start")
    )


def maintain_window_counts(
    alerts: DataFrame, table: Table, config: Schedule, window_minutes: int = 10
) -> StreamingQuery:
    """Count distinct total and urgent alerts per province and tumbling window of creation time.

    Revisions do not retract earlier counts, so an alert counts in every window that one of its
    versions falls in.
    """
    keys = ["window_start", "primary_region"]
    window_start = from_seconds(
        floor_to_period(parse_seconds("crt_dt"), window_minutes * MINUTE)
    )
    alerts_with_sn = alerts.filter(F.col("sn").isNotNull())
    windowed = with_column_evaluated_once(
        alerts_with_sn, "window_start", window_start
    ).dropna(subset="window_start")
    # Urgent rows contribute to both counts; all other rows only to n_alerts.
    urgency_flags = F.when(is_urgent(), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    exploded = explode_distinct_primary_regions(windowed).select(
        *keys, "sn", F.explode(urgency_flags).alias("as_urgent")
    )
    counts = (
        deduplicate_stream(exploded)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("as_urgent")).alias("n_alerts"),
            F.count_if("as_urgent").alias("n_urgent"),
        )
    )
    return start_upsert_stream(counts, table, keys, config, "window_counts")


def fan_out_urgent(
    alerts: DataFrame, districts: DataFrame, storage: Storage, config: Schedule
) -> StreamingQuery:
    """Append one notification per urgent alert and covered district to ``outbox``.

    A revision can add districts but never retracts a notification.
    """
    urgent_alerts = alerts.filter(F.col("sn").isNotNull() & is_urgent()).select(
        "sn", RECIPIENTS_COLUMN
    )
    coverage = broadcast_if_small(
        build_district_coverage(districts).select(
            "address", "district_id", *REGION_PAIR
        )
    )
    notifications = (
        explode_distinct_addresses(urgent_alerts)
        .join(coverage, "address")
        .drop("address")
    )
    return start_append_stream(
        deduplicate_stream(notifications, ["sn", "district_id"]),
        storage,
        config,
        OUTBOX,
    )
