"""Incrementally update daily snapshots and their links from the stream of landed alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionfeed.functions.messages import alert_dedup_key
from regionfeed.functions.times import date_key, parse_time
from regionfeed.operators.dates import on_dates
from regionfeed.operators.regions import explode_deliveries
from regionfeed.operators.relational import (
    collect_distinct_values,
    lookup_table,
    get_latest_by_key,
)
from regionfeed.schema import ALERT_FIELDS, LANDING_ORDER
from regionfeed.scratch import materialize
from regionfeed.sinks.indexed_files import DATE
from regionfeed.sinks.snapshot_store import SnapshotStore, new_run_id
from regionfeed.sinks.table import Table
from regionfeed.streaming.runtime import (
    Schedule,
    start_append_stream,
    start_foreach_batch,
)

QUARANTINE = "quarantine"


def get_alert_table(store: SnapshotStore) -> Table:
    """Return the table of current alerts with valid timestamps, partitioned by creation date."""
    return Table(store.storage.child("alerts"), partition_by=DATE)


def start_snapshot_streams(
    landed_df: DataFrame, store: SnapshotStore, config: Schedule
) -> list[StreamingQuery]:
    """Write the latest version of each alert under its creation date, however late it arrives.

    The streaming state holds no message text, only each alert's latest landing order and the
    dates it has appeared under. A micro-batch therefore reads and republishes only the affected
    dates, including any date that a revision moved an alert out of. Within a date, it sorts only
    the affected hours of the affected regions and copies the other alerts without a shuffle.
    Rows with an invalid timestamp are appended to ``quarantine``. No other job may publish the
    dates that this stream maintains.
    """
    dated_df = landed_df.withColumn(
        DATE, date_key(parse_time("crt_dt", store.dialect.time_pattern))
    )
    versions_df = dated_df.select(
        alert_dedup_key().alias("identity"), DATE, *LANDING_ORDER, *ALERT_FIELDS
    )
    # Union the alert rows with their aggregated state so that each micro-batch can join the two.
    versions_and_state_df = versions_df.unionByName(
        aggregate_alert_state(versions_df), allowMissingColumns=True
    )
    invalid_df = dated_df.filter(F.col(DATE).isNull()).drop(DATE)

    def process_batch(batch_df: DataFrame) -> None:
        _apply_changes(materialize(_get_latest_versions(batch_df)), store)

    return [
        start_foreach_batch(versions_and_state_df, process_batch, config, "snapshots"),
        start_append_stream(invalid_df, store.storage, config, QUARANTINE),
    ]


def aggregate_alert_state(versions_df: DataFrame) -> DataFrame:
    """Aggregate each alert's state: latest landing order (``newest``) and dates seen (``days``)."""
    return versions_df.groupBy("identity").agg(
        F.max(F.struct(*LANDING_ORDER)).alias("newest"),
        F.collect_set(DATE).alias("days"),
    )


def _get_latest_versions(batch_df: DataFrame) -> DataFrame:
    """Return the batch rows that are their alert's latest version so far, with its ``days``."""
    is_state_row = F.col("newest").isNotNull()
    latest_df = get_latest_by_key(
        batch_df.filter(~is_state_row).drop("newest", "days"),
        ["identity"],
        LANDING_ORDER,
    )
    joined_df = latest_df.join(
        batch_df.filter(is_state_row).select("identity", "newest", "days"), "identity"
    )
    # No row is newer than the state, so >= acts as ==, which would add a join key and a shuffle.
    return joined_df.filter(F.struct(*LANDING_ORDER) >= F.col("newest")).drop("newest")


def _apply_changes(changes_df: DataFrame, store: SnapshotStore) -> None:
    """Publish snapshots, then update the alert table last so a replay computes the same diff."""
    table = get_alert_table(store)
    run_id = new_run_id()
    started_at = store.now()
    current_df = changes_df.filter(F.col(DATE).isNotNull()).select(
        "identity", DATE, *ALERT_FIELDS
    )
    existing_dates = set(collect_distinct_values(changes_df, F.explode("days"))) & set(
        table.partitions()
    )
    new_dates = sorted(set(collect_distinct_values(current_df, DATE)) - existing_dates)
    if new_dates:
        store.publish(
            explode_deliveries(current_df, store.dialect), new_dates, run_id, started_at
        )

    retained_df = current_df.limit(0)
    changed_dates = []
    if existing_dates:
        stored_df = table.read(existing_dates)
        changed_keys_df = lookup_table(changes_df.select("identity"))
        replaced_df = stored_df.join(changed_keys_df, "identity", "semi")
        # Symmetric difference: a row in only the old or the new version marks its date as changed.
        grouped_versions = replaced_df.union(
            on_dates(current_df, sorted(existing_dates), DATE)
        ).groupBy(*current_df.columns)
        diff_df = materialize(grouped_versions.count().filter(F.col("count") == 1))
        changed_dates = collect_distinct_values(diff_df, DATE)
        retained_df = on_dates(stored_df, changed_dates, DATE).join(
            changed_keys_df, "identity", "anti"
        )
        if changed_dates:
            deliveries_df = explode_deliveries(
                retained_df.union(current_df), store.dialect
            )
            changed_deliveries_df = explode_deliveries(diff_df, store.dialect)
            store.publish(
                deliveries_df, changed_dates, run_id, started_at, changed_deliveries_df
            )

    if affected_dates := new_dates + changed_dates:
        upserts_df = on_dates(current_df, affected_dates, DATE).hint(
            "rebalance", F.col(DATE)
        )
        table.replace_partitions(
            retained_df.union(upserts_df), affected_dates, regroup=False
        )
