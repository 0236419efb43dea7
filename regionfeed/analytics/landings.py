"""Ingestion reports: alert revisions, late arrivals and missing serial numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.messages import is_urgent
from regionfeed.functions.times import seconds_to_date
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.gaps import find_adjacent_values
from regionfeed.operators.ordering import find_skewed_groups, rank_within_groups
from regionfeed.schema import ALERT_FIELDS, LANDING_ORDER


def build_revision_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of alerts, with each version's validity and changed fields.

    A landed record that differs from the previous one starts a new version, even if it reverts to
    earlier content.
    """
    content_cols = ALERT_FIELDS[1:]
    keyed_records = landed.filter(F.col("sn").isNotNull()).select(
        *ALERT_FIELDS, *LANDING_ORDER
    )
    skewed_groups = find_skewed_groups(keyed_records, ["sn"])
    landings = rank_within_groups(
        keyed_records.distinct(),
        ["sn"],
        LANDING_ORDER,
        carry=content_cols,
        hot=skewed_groups,
    )

    previous = F.col("previous")
    changed_fields = [
        F.when(previous.isNotNull() & ~F.col(name).eqNullSafe(previous[name]), name)
        for name in content_cols
    ]
    version_starts = landings.select(
        *ALERT_FIELDS,
        "landed_at",
        F.col("pos").alias("landing_no"),
        F.col("n_rows").alias("n_all_landings"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
    ).filter((F.col("landing_no") == 1) | (F.size("changed_fields") > 0))

    versions = rank_within_groups(
        version_starts,
        ["sn"],
        ["landing_no"],
        carry=["landing_no", "landed_at"],
        hot=skewed_groups,
    )
    next_start = F.coalesce("following.landing_no", F.col("n_all_landings") + 1)
    return versions.select(
        *ALERT_FIELDS,
        F.col("pos").cast("int").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.col("following.landed_at").alias("valid_to"),
        (next_start - F.col("landing_no")).alias("n_landings"),
        "changed_fields",
    )


def find_serial_gaps(landed: DataFrame) -> DataFrame:
    """Find ranges of missing serial numbers between the lowest and highest that landed."""
    serial_numbers = landed.filter(F.col("sn").rlike(r"\A[0-9]{1,18}\z")).select(
        F.col("sn").try_cast("long").alias("number")
    )
    gaps = find_adjacent_values(serial_numbers, [], "number", range(10**18)).select(
        (F.col("lower") + 1).alias("first_missing"),
        (F.col("higher") - 1).alias("last_missing"),
        (F.col("higher") - F.col("lower") - 1).alias("n_missing"),
    )
    return gaps.filter(F.col("n_missing") > 0)


def count_late_arrivals(landed: DataFrame) -> DataFrame:
    """Count alerts per creation day that first landed on a later day, missing same-day refreshes."""
    alerts = get_current_alerts(landed, "emrg_step_nm", first_landing=True)
    created_day = seconds_to_date("seconds")
    days_late = F.datediff(F.col("first_landed_at").cast("date"), created_day)
    is_late = days_late > 0
    return alerts.groupBy(created_day.alias("created_day")).agg(
        F.count("*").alias("n_alerts"),
        F.count_if(is_late).alias("n_missed"),
        F.count_if(is_late & is_urgent()).alias("n_missed_urgent"),
        (F.count_if(is_late) / F.count("*")).alias("missed_share"),
        F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
    )
