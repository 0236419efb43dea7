"""Reports on alert activity by region and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.messages import is_urgent, level_rank
from regionfeed.functions.regions import (
    distinct_addresses,
    distinct_primaries,
    split_address,
)
from regionfeed.functions.text import count_occurrences, nfc
from regionfeed.functions.times import (
    DAY,
    HOUR,
    floor_to_period,
    from_seconds,
    month_key,
)
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.regions import (
    explode_distinct_addresses,
    explode_distinct_primary_regions,
)
from regionfeed.schema import RECIPIENTS_COLUMN


def get_latest_alerts_per_region(landed: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent alerts per region pair; ``recency`` 1 is the latest.

    Spark also applies the limit map-side, so a skewed region shuffles only each task's top rows.
    """
    detail_cols = ["msg_cn", "emrg_step_nm", "dst_se_nm"]
    recency_window = Window.partitionBy("address").orderBy(
        F.desc("seconds"), F.desc("sn")
    )
    ranked = explode_distinct_addresses(
        get_current_alerts(landed, RECIPIENTS_COLUMN, *detail_cols)
    ).withColumn("recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("recency") <= count).select(
        *split_address("address"),
        "recency",
        "sn",
        from_seconds("seconds").alias("created_at"),
        *detail_cols,
    )


def search_messages(landed: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return alerts whose text contains any of ``terms``, with their creation time and regions.

    Matching ignores ASCII case and treats composed and decomposed Hangul as equal.
    """
    normalized = landed.withColumn("text", nfc("msg_cn"))
    hit_counts = F.array(*(count_occurrences("text", term) for term in terms))
    # Search before selecting the latest version, so the shuffle carries counts instead of text.
    alerts = get_current_alerts(
        normalized.withColumn("hits", hit_counts), "hits", RECIPIENTS_COLUMN
    )
    matched_terms = F.array_compact(
        F.array(*(F.when(F.col("hits")[i] > 0, term) for i, term in enumerate(terms)))
    )
    return alerts.filter(F.array_max("hits") > 0).select(
        "sn",
        from_seconds("seconds").alias("created_at"),
        matched_terms.alias("matched_terms"),
        F.aggregate("hits", F.lit(0), lambda acc, x: acc + x).alias("n_hits"),
        F.sort_array(F.coalesce(distinct_primaries(), F.array())).alias(
            "primary_regions"
        ),
    )


def compute_hourly_summary(landed: DataFrame) -> DataFrame:
    """Compute nationwide alert, urgent alert and province counts and the top category per hour."""
    alerts = get_current_alerts(
        landed, RECIPIENTS_COLUMN, "emrg_step_nm", "dst_se_nm"
    ).select(
        floor_to_period("seconds", HOUR).alias("hour"),
        is_urgent().alias("urgent"),
        "dst_se_nm",
        F.posexplode_outer(distinct_primaries()).alias("place", "primary_region"),
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    by_category = ["hour", "dst_se_nm"]
    by_region = ["hour", "primary_region"]
    grouped = alerts.groupingSets(
        [by_category, by_region], "hour", "dst_se_nm", "primary_region"
    )
    counts = grouped.agg(
        F.count_if(is_first).alias("n"),
        F.count_if(is_first & F.col("urgent")).alias("n_urgent"),
        (F.grouping("dst_se_nm") == 0).alias("is_category"),
    )
    category_sort_key = F.when(
        F.col("dst_se_nm").isNotNull(), F.struct(-F.col("n"), "dst_se_nm")
    )
    hourly = counts.groupBy("hour").agg(
        F.sum(F.when(F.col("is_category"), F.col("n"))).alias("n_alerts"),
        F.sum(F.when(F.col("is_category"), F.col("n_urgent"))).alias("n_urgent"),
        F.count("primary_region").alias("n_primary_regions"),
        F.min(category_sort_key)["dst_se_nm"].alias("top_category"),
    )
    day_window = Window.partitionBy(floor_to_period("hour", DAY)).orderBy("hour")
    return hourly.select(
        from_seconds("hour").alias("hour_start"),
        *hourly.columns[1:],
        F.sum("n_alerts").over(day_window).alias("day_running_total"),
    )


def compute_monthly_rollup(landed: DataFrame) -> DataFrame:
    """Count alerts by month, category and level for each region pair, province and the nation.

    An alert counts once in each row, so a province's total can be below the sum of its districts.
    """
    alerts = get_current_alerts(landed, RECIPIENTS_COLUMN, "emrg_step_nm", "dst_se_nm")
    # Addresses contain a space and province names do not; null represents the national level.
    areas = F.concat(
        distinct_addresses(), distinct_primaries(), F.array(F.lit(None).cast("string"))
    )
    area_alerts = alerts.select(
        month_key(from_seconds("seconds")).alias("created_month"),
        "dst_se_nm",
        level_rank().alias("level"),
        F.explode(areas).alias("area"),
    )
    level, area = F.col("level"), F.col("area")
    counts = area_alerts.groupBy("created_month", "dst_se_nm", "area").agg(
        F.count("*").alias("n_alerts"),
        F.count_if(level == 1).alias("n_low"),
        F.count_if(level == 2).alias("n_medium"),
        F.count_if(level == 3).alias("n_high"),
        F.count_if(level.isNull()).alias("n_other"),
    )
    primary, secondary = split_address(area)
    is_pair = area.contains(" ")
    area_level = (
        F.when(area.isNull(), "nation").when(is_pair, "secondary").otherwise("primary")
    )
    return counts.select(
        "created_month",
        "dst_se_nm",
        area_level.alias("area_level"),
        primary,
        F.when(is_pair, secondary).alias("secondary_region"),
        *counts.columns[3:],
    )


def find_bursts(
    landed: DataFrame, lookback_hours: int = 168, min_alerts: int = 5, factor: int = 3
) -> DataFrame:
    """Find hours in which a province's alert count is at least ``factor`` times its baseline.

    ``baseline`` is the mean count of the non-empty hours in the preceding ``lookback_hours``. The
    window runs over hourly counts, so its size depends on the time span and not on the volume.
    """
    province_alerts = explode_distinct_primary_regions(
        get_current_alerts(landed, RECIPIENTS_COLUMN)
    )
    hourly = province_alerts.groupBy(
        "primary_region", floor_to_period("seconds", HOUR).alias("hour")
    ).agg(F.count("*").alias("n_alerts"))
    province_window = Window.partitionBy("primary_region").orderBy("hour")
    lookback_window = province_window.rangeBetween(-lookback_hours * HOUR, -1)
    with_baseline = hourly.withColumns(
        {
            "total": F.sum("n_alerts").over(lookback_window),
            "n_hours": F.count("*").over(lookback_window),
        }
    )
    n_alerts = F.col("n_alerts")
    total = F.col("total")
    n_hours = F.col("n_hours")
    return with_baseline.filter(
        (n_alerts >= min_alerts) & (n_alerts * n_hours >= factor * total)
    ).select(
        "primary_region",
        from_seconds("hour").alias("hour_start"),
        "n_alerts",
        (total / n_hours).alias("baseline"),
        (n_alerts / (total / n_hours)).alias("ratio"),
    )


def compute_peak_load(landed: DataFrame, span_seconds: int = HOUR) -> DataFrame:
    """Find each region pair's busiest sliding window of ``span_seconds``; ties go to the earliest.

    Alerts are pre-aggregated per second. Each window partition then covers one day of a region
    plus the start of the next, so its size is bounded regardless of volume.
    """
    bucket_seconds = max(DAY, span_seconds)
    address_alerts = explode_distinct_addresses(
        get_current_alerts(landed, RECIPIENTS_COLUMN)
    )
    per_second = address_alerts.groupBy("address", "seconds").count()
    day_buckets = F.array_distinct(
        F.array(
            floor_to_period("seconds", bucket_seconds),
            floor_to_period(F.col("seconds") - span_seconds, bucket_seconds),
        )
    )
    by_day = per_second.select("*", F.explode(day_buckets).alias("day"))

    # Subtracting two running totals takes linear time; a sliding frame would re-sum every span.
    day_window = Window.partitionBy("address", "day").orderBy("seconds")
    total_through_end = F.sum("count").over(
        day_window.rangeBetween(Window.unboundedPreceding, span_seconds - 1)
    )
    total_before_start = F.sum("count").over(day_window) - F.col("count")
    spans = by_day.withColumn("load", total_through_end - total_before_start).filter(
        F.col("day") == floor_to_period("seconds", bucket_seconds)
    )

    peaks = spans.groupBy("address").agg(
        F.min(F.struct((-F.col("load")).alias("minus_load"), "seconds")).alias("peak"),
        F.sum("count").alias("n_alerts"),
    )
    return peaks.select(
        *split_address("address"),
        from_seconds("peak.seconds").alias("peak_start"),
        (-F.col("peak.minus_load")).alias("peak_alerts"),
        "n_alerts",
    )
