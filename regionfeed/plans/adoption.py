"""Backfill metadata for externally published snapshot files without rewriting them.

These files are readable as is, but every read requires a full scan. The backfill scans each file
once, stores an index so that a region can be fetched with one range request, and registers the
file in the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.operators.dates import on_dates
from regionfeed.operators.encoding import LineFormat
from regionfeed.operators.relational import collect_distinct_values
from regionfeed.schema import BLOCK_INDEX_SCHEMA
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.indexed_files import (
    DATE,
    dates_with_file,
    store_scanned_index,
    stored_index,
)
from regionfeed.sinks.snapshot_store import SnapshotStore, new_run_id
from regionfeed.sources.reindexing import index_by_scanning


def backfill_snapshot_metadata(
    store: SnapshotStore, dates: Sequence[str] | None = None, run_id: int | None = None
) -> DataFrame:
    """Create any missing indexes and catalog entries for the files of ``dates`` (default: all).

    Existing metadata is left unchanged, so a rerun scans only new and modified files. Lines may be
    in any order, so the first catch-up of a backfilled date requires a full sort. An unreadable or
    truncated line, or a date with no file, fails the run before anything is stored.

    Returns the catalog entries for the dates, with each file's ``n_lines`` and ``n_messages``.
    """
    storage, started_at = store.storage, store.now()
    dates = dates_with_file(storage) if dates is None else dates
    _, unindexed_dates = stored_index(storage, dates, BLOCK_INDEX_SCHEMA)
    if unindexed_dates:
        with scratch_scope(store.spark):
            scanned_index_df = materialize(
                index_by_scanning(storage, unindexed_dates, LineFormat(store.wrap))
            )
            _raise_for_truncated_lines(scanned_index_df)
            store_scanned_index(scanned_index_df, storage, unindexed_dates)
    if unregistered_dates := set(dates).difference(
        collect_distinct_values(store.catalog(), DATE)
    ):
        store.announce(
            sorted(unregistered_dates),
            new_run_id() if run_id is None else run_id,
            started_at,
        )

    index_df, _ = stored_index(storage, dates, BLOCK_INDEX_SCHEMA)
    counts_df = index_df.groupBy(DATE).agg(
        F.count("line_length").alias("n_lines"), F.sum("n_messages").alias("n_messages")
    )
    entries_df = on_dates(store.catalog(), dates, DATE)
    return entries_df.join(counts_df, DATE, "left").fillna(0, ["n_lines", "n_messages"])


def _raise_for_truncated_lines(index_df: DataFrame) -> None:
    """Raise ``ValueError`` if any indexed file contains a truncated line.

    A line truncated right after a message is still readable, but lacks its closing delimiters.
    """
    files_df = index_df.groupBy(DATE).agg(
        (F.count("line_length") != F.max("line_no")).alias("is_cut")
    )
    if truncated_dates := collect_distinct_values(files_df.filter("is_cut"), DATE):
        raise ValueError(
            f"A line is cut short in the snapshot of {', '.join(truncated_dates)}"
        )
