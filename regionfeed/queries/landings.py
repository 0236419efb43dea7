"""Queries that load, validate and merge landed records and report on their ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regionfeed.analytics import landings, recipients, senders
from regionfeed.operators.merges import chunks_to_entries, to_alert_store
from regionfeed.plans import history, ingest
from regionfeed.queries.workspace import new_storage
from regionfeed.sources.tables import load_table

SOURCED_RECORD_DDL = """
    SN string NOT NULL, CRT_DT string, MSG_CN string, SRC_CD int, LANG_CD array<string>
"""


def load_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines with the alert schema, quarantining malformed lines."""
    return ingest.load_lines(
        load_table(spark, data_dir, "record_lines"), new_storage(spark)
    )


def load_records_with_schema(
    spark: SparkSession, data_dir: str, fields: str = SOURCED_RECORD_DDL
) -> DataFrame:
    """Parse landed JSON lines with the DDL schema ``fields``, quarantining nonconforming lines."""
    lines = load_table(spark, data_dir, "record_lines")
    return ingest.load_typed_lines(
        lines, StructType.fromDDL(fields), new_storage(spark)
    )


def validate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's validation issues and whether it is accepted for publishing."""
    validated = ingest.validate_records(
        load_table(spark, data_dir, "alerts"), new_storage(spark)
    )
    return validated.select("record_id", "sn", "problems", "accepted")


def alert_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched records into the alert store and return the result."""
    store = to_alert_store(load_table(spark, data_dir, "alerts"))
    return ingest.merge_pages_into_store(
        store, load_table(spark, data_dir, "api_pages"), new_storage(spark)
    )


def alert_history_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct records from all sources, partitioned by creation day, and read them back."""
    storage = new_storage(spark)
    sources = {name: load_table(spark, data_dir, name) for name in history.SOURCES}
    history.load_history(storage, **sources)
    return history.read_history(storage)


def merge_alerts_into_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving and revised alerts into the stored timelines."""
    entries = chunks_to_entries(load_table(spark, data_dir, "timeline_chunks"))
    alerts = load_table(spark, data_dir, "alerts")
    return ingest.merge_into_timelines(alerts, new_storage(spark), entries)


def alert_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each alert."""
    return landings.build_revision_history(load_table(spark, data_dir, "alerts"))


def serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of serial numbers that are missing from the landed records."""
    return landings.find_serial_gaps(load_table(spark, data_dir, "alerts"))


def alerts_missed_by_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the late-arriving alerts that a current-day-only refresh would miss."""
    return landings.count_late_arrivals(load_table(spark, data_dir, "alerts"))


def region_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipient strings that the token and path rules map to different regions."""
    return recipients.find_rule_mismatches(load_table(spark, data_dir, "alerts"))


def unknown_region_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region pairs missing from the districts table, each with its closest known name."""
    return recipients.repair_unknown_regions(
        load_table(spark, data_dir, "alerts"), load_table(spark, data_dir, "districts")
    )


def alert_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each alert's sending authority and the districts reached outside its jurisdiction."""
    return senders.identify_senders(
        load_table(spark, data_dir, "alerts"), load_table(spark, data_dir, "districts")
    )
