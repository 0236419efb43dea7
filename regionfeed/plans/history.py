"""Maintain a unified history of alert records from all collectors, partitioned by creation day."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.operators.alerts import CREATED_DAY, with_created_day
from regionfeed.operators.dates import date_of
from regionfeed.operators.pages import decode_pages, deduplicate_pages, explode_records
from regionfeed.operators.records import parse_record_lines
from regionfeed.schema import (
    ALERT_FIELDS,
    ALERT_HISTORY_SCHEMA,
    API_PAGES_SCHEMA,
    RECORD_LINES_SCHEMA,
)
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.snapshot_store import new_run_id
from regionfeed.sinks.table import NULL_PARTITION, Table
from regionfeed.storage import Storage

SOURCES = ("alerts", "api_pages", "record_lines")


def load_history(
    storage: Storage,
    alerts: DataFrame | None = None,
    api_pages: DataFrame | None = None,
    record_lines: DataFrame | None = None,
    run_id: int | None = None,
) -> None:
    """Merge records from the given sources into the history table at ``storage``.

    Records are deduplicated on all six alert fields, and ``sources`` lists where each was seen.
    Every revision is therefore retained, and loads are idempotent and order-independent. Only the
    affected creation-day partitions are rewritten, in a single atomic commit. Failed pages and
    malformed lines are written to the run's ``failed_pages`` and ``malformed_lines`` reports.
    """
    run_id = new_run_id() if run_id is None else run_id
    with scratch_scope(storage.spark):
        records_by_source = {}
        if alerts is not None:
            records_by_source["alerts"] = alerts
        if api_pages is not None:
            failed_pages_table = history_report_table(storage, run_id, "failed_pages")
            records_by_source["api_pages"] = _extract_api_records(
                api_pages, failed_pages_table
            )
        if record_lines is not None:
            malformed_lines_table = history_report_table(
                storage, run_id, "malformed_lines"
            )
            records_by_source["record_lines"] = _extract_line_records(
                record_lines, malformed_lines_table
            )
        tagged_dfs = [
            with_created_day(df.select(*ALERT_FIELDS)).withColumn(
                "sources", F.lit([source])
            )
            for source, df in records_by_source.items()
        ]
        if tagged_dfs:
            _records_table(storage).merge(
                reduce(DataFrame.union, tagged_dfs), _merge_distinct_records
            )


def read_history(storage: Storage, start_date: str | None = None) -> DataFrame:
    """Read all records, or only those created on or after ``start_date`` (``yyyyMMdd``).

    With ``start_date``, earlier partitions and the invalid-timestamp partition are pruned before
    file listing.
    """
    table, partitions = _records_table(storage), None
    if start_date is not None:
        start_day = date_of(start_date).isoformat()
        partitions = {day for day in table.partitions() if day >= start_day} - {
            NULL_PARTITION
        }
    return table.read(partitions, ALERT_HISTORY_SCHEMA)


def history_report_table(storage: Storage, run_id: int, name: str) -> Table:
    return Table(storage.child(f"reports/{run_id}/{name}"))


def _records_table(storage: Storage) -> Table:
    return Table(storage.child("records"), partition_by=CREATED_DAY)


def _extract_api_records(pages: DataFrame, quarantine: Table) -> DataFrame:
    is_failed = F.col("fault").isNotNull()
    decoded_df = decode_pages(pages).withColumn(
        "payload", F.when(is_failed, F.col("payload"))
    )
    decoded_df = materialize(
        decoded_df.select(*API_PAGES_SCHEMA.names, "fault", "records")
    )
    quarantine.replace(deduplicate_pages(decoded_df.filter(is_failed).drop("records")))
    return explode_records(decoded_df, keep=())


def _extract_line_records(lines: DataFrame, quarantine: Table) -> DataFrame:
    is_malformed = F.col("outcome") == "malformed"
    parsed_df = parse_record_lines(lines).withColumn(
        "raw_line", F.when(is_malformed, F.col("raw_line"))
    )
    parsed_df = materialize(parsed_df)
    quarantine.replace(
        parsed_df.filter(is_malformed).select(*RECORD_LINES_SCHEMA.names)
    )
    return parsed_df.filter(F.col("outcome").isin("object", "array"))


def _merge_distinct_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate stored and incoming records, combining their ``sources``.

    Aggregating one boolean flag per source keeps this a hash aggregate, which removes duplicates
    map-side before the shuffle.
    """
    source_cols = (
        F.when(F.bool_or(F.array_contains("sources", source)), source)
        for source in SOURCES
    )
    grouped_by_record = stored.union(incoming).groupBy(*ALERT_FIELDS, CREATED_DAY)
    return grouped_by_record.agg(
        F.array_compact(F.array(*source_cols)).alias("sources")
    )
