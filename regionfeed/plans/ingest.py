"""Ingestion jobs that load records, validate them and merge them into existing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.operators.alerts import CREATED_DAY, with_created_day
from regionfeed.operators.merges import FETCH_ORDER, upsert_alerts, upsert_entries
from regionfeed.operators.pages import extract_page_records
from regionfeed.operators.records import (
    LOADED,
    with_validation_results,
    parse_record_lines,
    parse_typed_lines,
)
from regionfeed.operators.relational import collect_distinct_values, get_latest_by_key
from regionfeed.operators.timelines import with_timeline_position
from regionfeed.schema import (
    ALERT_FIELDS,
    PAGE_KEY,
    REGION_PAIR,
    TIMELINE_ENTRIES_SCHEMA,
)
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.table import Table
from regionfeed.sources.records import read_record_lines
from regionfeed.storage import Storage


def load_lines(source: DataFrame | str, storage: Storage) -> DataFrame:
    """Load JSON lines into the ``alerts`` table, routing malformed lines to ``quarantine``.

    ``source`` is a DataFrame of lines or a directory of JSON Lines files. Returns the outcome and
    alert fields of every line.
    """
    parsed_df = parse_record_lines(_read_source_lines(source, storage))
    is_loaded = F.col("outcome").isin("object", "array")
    record = F.struct("line_id", *ALERT_FIELDS)
    return _write_parsed_lines(parsed_df, is_loaded, record, storage, "alerts").select(
        "line_id",
        "outcome",
        *(F.col("record")[name].alias(name) for name in ALERT_FIELDS)
    )


def load_typed_lines(
    source: DataFrame | str, schema: StructType, storage: Storage
) -> DataFrame:
    """Load JSON lines into the ``records`` table using ``schema``.

    ``source`` is a DataFrame of lines or a directory of JSON Lines files. Non-blank lines that do
    not match the schema are written to ``quarantine``. Returns each line's outcome and fields.
    """
    parsed_df = parse_typed_lines(_read_source_lines(source, storage), schema)
    lines_df = _write_parsed_lines(
        parsed_df, F.col("outcome") == LOADED, F.col("record"), storage, "records"
    )
    return lines_df.select("line_id", "outcome", "record.*")


def _read_source_lines(source: DataFrame | str, storage: Storage) -> DataFrame:
    return (
        read_record_lines(storage.spark, source) if isinstance(source, str) else source
    )


def _write_parsed_lines(
    parsed_df: DataFrame,
    is_loaded: Column,
    record: Column,
    storage: Storage,
    table_name: str,
) -> DataFrame:
    """Write the ``lines`` table, then derive ``table_name`` and ``quarantine`` from it.

    Staging the results in ``lines`` ensures that the input is parsed only once.
    """
    is_rejected = ~is_loaded & (F.col("outcome") != "blank")
    lines_df = Table(storage.child("lines")).replace(
        parsed_df.select(
            "line_id",
            "file_name",
            F.when(is_rejected, F.col("raw_line")).alias("raw_line"),
            "outcome",
            F.when(is_loaded, record).alias("record"),
        )
    )
    Table(storage.child(table_name)).replace(
        lines_df.filter(is_loaded).select("record.*")
    )
    Table(storage.child("quarantine")).replace(
        lines_df.filter(is_rejected).drop("record")
    )
    return lines_df


def write_by_created_day(landed: DataFrame, storage: Storage) -> None:
    """Write the landed rows to a new Parquet table partitioned by ``created_day``.

    Rows with invalid timestamps get their own partition. This layout lets ``filter_since_date``
    prune the partitions it does not need.
    """
    rebalanced_df = with_created_day(landed).hint("rebalance", F.col(CREATED_DAY))
    storage.writer(rebalanced_df).partitionBy(CREATED_DAY).parquet(storage.root)


def validate_records(landed: DataFrame, storage: Storage) -> DataFrame:
    """Write each distinct landed record and its validation results to ``clean`` or ``quarantine``.

    Returns the union of both tables.
    """
    validated_df = with_validation_results(landed.distinct())
    clean_df = Table(storage.child("clean")).replace(validated_df.filter("accepted"))
    rejected_df = Table(storage.child("quarantine")).replace(
        validated_df.filter(~F.col("accepted"))
    )
    return clean_df.unionByName(rejected_df)


def merge_pages_into_store(
    store: DataFrame, pages: DataFrame, storage: Storage
) -> DataFrame:
    """Upsert records from all valid pages into ``store`` and write the result to ``alerts``.

    ``store`` may be the current version of the ``alerts`` table. Records without a serial number
    cannot be matched and are written to the ``unnumbered`` table. Returns the updated store with
    each alert's ``action``.
    """
    records_df = extract_page_records(pages, keep=[*PAGE_KEY, "fetched_at"])
    has_serial_number = F.col("sn").isNotNull()
    # Successive polls return duplicates, so keep only the latest record per serial number.
    # Records without one are keyed by page and position so that they are all retained.
    fallback_key = F.when(~has_serial_number, F.struct(*PAGE_KEY, "pos"))
    with scratch_scope(storage.spark):
        latest_df = materialize(
            get_latest_by_key(
                records_df.withColumn("place", fallback_key),
                ["sn", "place"],
                FETCH_ORDER,
            ).drop("place")
        )
        Table(storage.child("unnumbered")).replace(latest_df.filter(~has_serial_number))
        return Table(storage.child("alerts")).replace(
            upsert_alerts(store, latest_df.filter(has_serial_number))
        )


def merge_into_timelines(
    landed: DataFrame, storage: Storage, entries: DataFrame | None = None
) -> DataFrame:
    """Upsert landed alerts into the timelines table at ``storage`` and return the table.

    ``pos`` is each entry's chronological position within its date and region. Only the affected
    date partitions are read and rewritten. If given, ``entries`` (such as the output of
    ``chunks_to_entries``) is used as the merge target instead of the table's existing entries.
    """
    table = Table(storage, partition_by="start_date")
    timeline_keys = ["start_date", *REGION_PAIR]
    if entries is None:
        entries = table.read(
            collect_distinct_values(landed, "start_date"), TIMELINE_ENTRIES_SCHEMA
        )
    with scratch_scope(storage.spark):
        merged_df = materialize(upsert_entries(entries, landed))
        table.replace_partitions(
            with_timeline_position(merged_df, timeline_keys, ["sn"]).to(
                TIMELINE_ENTRIES_SCHEMA
            )
        )
    return table.read()
