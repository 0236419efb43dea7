"""Batch jobs for the archive of published snapshot files and its catalog."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.analytics.archive import dangling_entries, get_latest_published_messages
from regionfeed.operators.archive import (
    decode_lines,
    deduplicate_lines,
    explode_messages,
    get_file_versions,
    get_latest_files,
    check_file_integrity,
    reconstruct_alerts,
    filter_unreadable_lines,
)
from regionfeed.operators.catalog import reconcile_entries, upsert_catalog
from regionfeed.operators.relational import collect_distinct_values, lookup_table
from regionfeed.operators.timelines import with_timeline_position
from regionfeed.schema import (
    CATALOG_KEY,
    FEED_LINKS_SCHEMA,
    FEED_TIME_ZONE,
    FILE_KEY,
    MESSAGE_FIELDS,
    REGION_PAIR,
)
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage


def read_archive(lines: DataFrame, storage: Storage) -> DataFrame:
    """Flatten every version of every file into the ``deliveries`` table and return it.

    Unreadable lines are written to the ``quarantine`` table with their file and line number.
    """
    with scratch_scope(storage.spark):
        decoded_df = _decode_archive(lines, storage)
        return Table(storage.child("deliveries")).replace(explode_messages(decoded_df))


def restore_alerts(lines: DataFrame, storage: Storage) -> DataFrame:
    """Rebuild the date-partitioned ``alerts`` table from all file versions and return it.

    This also recovers records that later runs overwrote. Unreadable lines are written to the
    ``quarantine`` table. The job is idempotent and does not modify the archive.
    """
    with scratch_scope(storage.spark):
        latest_runs_df = lookup_table(get_file_versions(lines).drop("first_run_id"))
        deliveries_df = explode_messages(_decode_archive(lines, storage))
        alerts_df = reconstruct_alerts(
            deliveries_df.join(latest_runs_df, list(CATALOG_KEY))
        )
        return Table(storage.child("alerts"), partition_by="start_date").replace(
            alerts_df
        )


def _decode_archive(lines: DataFrame, storage: Storage) -> DataFrame:
    decoded_df = materialize(decode_lines(deduplicate_lines(lines)))
    Table(storage.child("quarantine")).replace(filter_unreadable_lines(decoded_df))
    return decoded_df


def reconcile_catalog(
    catalog: DataFrame,
    lines: DataFrame,
    storage: Storage,
    base_url: str,
    now: datetime | None = None,
) -> DataFrame:
    """Repair ``catalog`` so that each entry points to the latest intact file for its feed and date.

    As the final step, the repaired entries atomically replace the ``catalog`` table; the input may
    be that table's current version. Corrupt files are recorded in ``damaged_files``. ``now``
    defaults to the current time in the feed's time zone.

    Returns the ``actions`` table, which records the action taken for each key.
    """
    now = now or datetime.now(ZoneInfo(FEED_TIME_ZONE)).replace(tzinfo=None)
    refreshed_at = F.lit(now.isoformat()).cast("timestamp_ntz")
    with scratch_scope(storage.spark):
        files_df = materialize(check_file_integrity(decode_lines(lines, fields=())))
        Table(storage.child("damaged_files")).replace(
            files_df.filter(~F.col("intact")).drop("intact")
        )
        actions_df = Table(storage.child("actions")).replace(
            reconcile_entries(catalog, files_df, base_url, refreshed_at)
        )
    Table(storage.child("catalog")).replace(
        actions_df.filter("is_entry").select(*FEED_LINKS_SCHEMA.names)
    )
    return actions_df.drop("updated_at", "is_entry")


def compact_by_month(lines: DataFrame, storage: Storage) -> DataFrame:
    """Compact the latest daily files into the ``timelines`` table, by month and region.

    Messages are deduplicated across files, with ``first_date`` set to their earliest snapshot
    date. Only the month partitions present in ``lines`` are overwritten, and unreadable lines are
    recorded in ``skipped_lines``. Returns the full table.
    """
    month = F.substring("snapshot_date", 1, 6).alias("snapshot_month")
    timeline_keys = ["snapshot_month", *REGION_PAIR]
    table = Table(storage.child("timelines"), partition_by="snapshot_month")
    with scratch_scope(storage.spark):
        latest_files_df = lookup_table(get_latest_files(lines))
        decoded_df = materialize(
            decode_lines(deduplicate_lines(lines.join(latest_files_df, list(FILE_KEY))))
        )
        Table(storage.child("skipped_lines")).replace(
            filter_unreadable_lines(decoded_df)
        )

        grouped_by_message = explode_messages(decoded_df).groupBy(
            month, *REGION_PAIR, *MESSAGE_FIELDS
        )
        messages_df = materialize(
            grouped_by_message.agg(F.min("snapshot_date").alias("first_date"))
        )
        ranked_df = with_timeline_position(messages_df, timeline_keys)
        compacted_df = ranked_df.select(
            *timeline_keys, "pos", *MESSAGE_FIELDS, "first_date"
        )
        table.replace_partitions(
            compacted_df, collect_distinct_values(latest_files_df, month)
        )
    return table.read()


def look_up_latest_messages(
    catalog: DataFrame, lines: DataFrame, storage: Storage
) -> DataFrame:
    """Return each region's latest message per day from the files referenced by the catalog.

    Entries that reference a missing file are written to the ``dangling_entries`` table.
    """
    Table(storage.child("dangling_entries")).replace(dangling_entries(catalog, lines))
    return get_latest_published_messages(catalog, lines)


def apply_link_updates(
    catalog: DataFrame, updates: DataFrame, storage: Storage
) -> DataFrame:
    """Upsert ``updates`` into ``catalog``, then overwrite and return the table at ``storage``.

    ``catalog`` may be that table's current version.
    """
    return Table(storage).replace(upsert_catalog(catalog, updates))
