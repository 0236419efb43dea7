"""Derive alerts from landed records, which may contain duplicates and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.messages import alert_dedup_key
from regionfeed.functions.times import parse_seconds, parse_time
from regionfeed.operators.dates import date_of
from regionfeed.operators.relational import (
    with_column_evaluated_once,
    get_latest_by_key,
)
from regionfeed.schema import ALERT_FIELDS, LANDING_ORDER

CREATED_DAY = "created_day"


def with_created_day(alerts_df: DataFrame) -> DataFrame:
    """Add ``created_day``, the partition column for stored alerts; null for invalid timestamps."""
    return alerts_df.withColumn(CREATED_DAY, parse_time("crt_dt").cast("date"))


def filter_since_date(alerts_df: DataFrame, start_date: str) -> DataFrame:
    """Keep rows created on or after ``start_date`` (``yyyyMMdd``) and add a parsed ``created_at``.

    Rows with an invalid timestamp are dropped. If the table is partitioned by ``created_day``,
    the null partition and all earlier partitions are pruned.
    """
    parsed_date = date_of(start_date)
    lower_bound = F.lit(parsed_date.isoformat()).cast("date")
    if (CREATED_DAY, "date") in alerts_df.dtypes:
        alerts_df = alerts_df.filter(F.col(CREATED_DAY) >= lower_bound)
    # Missing zero padding only makes a timestamp sort later, so this bound is safe for data skipping.
    recent_df = alerts_df.filter(
        F.col("crt_dt") >= parsed_date.isoformat().replace("-", "/")
    )
    parsed_df = with_column_evaluated_once(
        recent_df, "created_at", parse_time("crt_dt")
    )
    return parsed_df.filter(F.col("created_at") >= lower_bound.cast("timestamp_ntz"))


def deduplicate_landings(landed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``record_id`` and ``columns``, one per landed record."""
    return landed_df.select("record_id", *columns).distinct()


def get_latest_records(landed_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``sn`` and ``columns`` from the latest record for each non-null serial number."""
    required_columns = dict.fromkeys(["sn", *columns, *LANDING_ORDER])
    keyed_df = landed_df.filter(F.col("sn").isNotNull()).select(*required_columns)
    return get_latest_by_key(keyed_df, ["sn"], LANDING_ORDER).select("sn", *columns)


def get_current_alerts(
    landed_df: DataFrame, *columns: str, first_landing: bool = False
) -> DataFrame:
    """Return the latest record for each serial number, if its creation time is valid.

    The output has ``sn``, the creation time as epoch ``seconds``, and ``columns``; other payload
    columns are pruned before the shuffle. ``first_landing`` adds ``first_landed_at``, the earliest
    landing time across all versions.
    """
    parsed_df = landed_df.filter(F.col("sn").isNotNull()).select(
        "sn", *LANDING_ORDER, parse_seconds("crt_dt").alias("seconds"), *columns
    )
    extra_aggs = [F.min("landed_at").alias("first_landed_at")] if first_landing else []
    latest_df = get_latest_by_key(parsed_df, ["sn"], LANDING_ORDER, extra_aggs)
    return latest_df.filter(F.col("seconds").isNotNull()).drop(*LANDING_ORDER)


def deduplicate_per_run_date(landed_df: DataFrame) -> DataFrame:
    """Keep the latest record per ``start_date`` and ``sn``, matching on content if ``sn`` is null."""
    keyed_df = landed_df.select(
        "start_date", alert_dedup_key().alias("identity"), *LANDING_ORDER, *ALERT_FIELDS
    )
    deduplicated_df = get_latest_by_key(
        keyed_df, ["start_date", "identity"], LANDING_ORDER
    )
    return deduplicated_df.select("start_date", *ALERT_FIELDS)
