"""Idempotent upserts of new and revised alerts into stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import split_address
from regionfeed.operators.alerts import get_latest_records
from regionfeed.operators.regions import explode_distinct_addresses
from regionfeed.operators.relational import (
    fields_differ,
    get_latest_by_key,
    outer_join_latest,
)
from regionfeed.schema import ALERT_FIELDS, LANDING_ORDER, MESSAGE_FIELDS, REGION_PAIR

FETCH_ORDER = ("fetched_at", "fetch_id", "page_no", "pos")
ENTRY_KEY = ("start_date", *REGION_PAIR, "sn")
_ALERT_VALUE_FIELDS = ALERT_FIELDS[1:]
_MESSAGE_VALUE_FIELDS = MESSAGE_FIELDS[1:]


def to_alert_store(landed: DataFrame) -> DataFrame:
    """Build an alert store: the latest landed record per serial number, with its ``seen_at``."""
    latest = get_latest_records(landed, *_ALERT_VALUE_FIELDS, LANDING_ORDER[0])
    return latest.withColumnRenamed(LANDING_ORDER[0], "seen_at")


def upsert_alerts(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched records, which must have a serial number, into an alert store.

    The latest record per serial number is compared with the store. ``action`` is ``inserted`` if
    it has no match, ``updated`` if it is newer and differs, and ``kept`` otherwise.
    """
    latest = get_latest_by_key(
        fetched.select(*ALERT_FIELDS, *FETCH_ORDER), ["sn"], FETCH_ORDER
    )
    # Both sides are unique on the join key, and a side just aggregated by it is not reshuffled.
    joined = store.select(
        "sn", F.struct(*_ALERT_VALUE_FIELDS, "seen_at").alias("stored")
    ).join(
        latest.select(
            "sn", F.struct(*_ALERT_VALUE_FIELDS, "fetched_at").alias("incoming")
        ),
        "sn",
        "full",
    )
    stored = F.col("stored")
    incoming = F.col("incoming")
    is_newer = incoming["fetched_at"] > stored["seen_at"]
    action = (
        F.when(stored.isNull(), "inserted")
        .when(
            is_newer & fields_differ("stored", "incoming", _ALERT_VALUE_FIELDS),
            "updated",
        )
        .otherwise("kept")
    )
    is_unchanged = F.col("action") == "kept"
    return joined.withColumn("action", action).select(
        "sn",
        *(
            F.when(is_unchanged, stored[name]).otherwise(incoming[name]).alias(name)
            for name in _ALERT_VALUE_FIELDS
        ),
        F.when(is_unchanged, stored["seen_at"])
        .otherwise(incoming["fetched_at"])
        .alias("seen_at"),
        "action",
    )


def chunks_to_entries(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per message, dropping messages without a serial number.

    ``pos`` orders the messages by chunk and then by position within the chunk.
    """
    exploded = chunks.select("*", F.posexplode("messages").alias("place", "message"))
    entries = exploded.select(
        "start_date",
        *REGION_PAIR,
        F.struct("chunk_id", "place").alias("pos"),
        "message.*",
    )
    return entries.filter(F.col("sn").isNotNull())


def upsert_entries(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed alerts into timeline entries, keyed by date, region pair and serial number.

    Stored entries are deduplicated by keeping the highest ``pos``. Incoming fields overwrite
    stored ones and nothing is deleted; ``action`` is ``added``, ``revised`` or ``kept``.
    """
    alert_addresses = explode_distinct_addresses(
        get_latest_records(landed, "start_date", *_ALERT_VALUE_FIELDS)
    )
    joined = outer_join_latest(
        entries.select(*ENTRY_KEY, "pos", *_MESSAGE_VALUE_FIELDS),
        alert_addresses.select(
            "start_date", *split_address("address"), *MESSAGE_FIELDS
        ),
        ENTRY_KEY,
        stored_order=["pos"],
    )
    stored = F.col("stored")
    incoming = F.col("incoming")
    action = (
        F.when(stored.isNull(), "added")
        .when(
            incoming.isNotNull()
            & fields_differ("stored", "incoming", _MESSAGE_VALUE_FIELDS),
            "revised",
        )
        .otherwise("kept")
    )
    merged = F.coalesce(incoming, stored.dropFields("pos"))
    return joined.select(
        *ENTRY_KEY,
        *(merged[name].alias(name) for name in _MESSAGE_VALUE_FIELDS),
        action.alias("action"),
    )
