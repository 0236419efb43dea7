"""Approximate aggregations using sketches: fixed-size summaries built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.text import nfc, split_terms
from regionfeed.functions.times import date_key, parse_date_key, to_seconds
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.regions import explode_distinct_primary_regions

# 2**14 one-byte registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a per-term count error below 0.04% of the total term count.
_MAX_TRACKED_TERMS = 10_000
_TERM_COUNT_ERROR = 0.001


def build_daily_region_sketches(landed_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of serial numbers per ``start_date`` and province."""
    deliveries_df = explode_distinct_primary_regions(
        landed_df.filter(F.col("sn").isNotNull())
    )
    # Hash the serial number first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sn"), _HLL_PRECISION)
    return deliveries_df.groupBy("start_date", "primary_region").agg(
        sketch.alias("sketch")
    )


def estimate_region_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct alerts per province for each week (keyed by its Monday) and for ``all`` time."""
    day = parse_date_key("start_date")
    periods = F.array(date_key(F.date_sub(day, F.weekday(day))), F.lit("all"))
    return (
        sketches_df.select(
            "primary_region", "sketch", F.explode(periods).alias("period")
        )
        .groupBy("primary_region", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_alerts"))
    )


def compute_ingestion_latency(landed_df: DataFrame) -> DataFrame:
    """Compute latency percentiles per level, in seconds from alert creation to first ingestion."""
    percentiles = [50, 90, 99]
    latency = to_seconds("first_landed_at") - F.col("seconds")
    stats_df = (
        get_current_alerts(landed_df, "emrg_step_nm", first_landing=True)
        .groupBy("emrg_step_nm")
        .agg(
            F.count("*").alias("n_alerts"),
            F.percentile_approx(
                latency,
                [percentile / 100 for percentile in percentiles],
                _QUANTILE_ACCURACY,
            ).alias("quantiles"),
            F.max(latency).alias("max_seconds"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(percentiles)
    ]
    return stats_df.select("emrg_step_nm", "n_alerts", *quantile_cols, "max_seconds")


def find_frequent_terms(landed_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of all words in each category's texts.

    There are no false negatives, and false positives are at most 0.2 percentage points below
    ``min_share``. Rare terms are never shuffled.
    """
    threshold = min_share - _TERM_COUNT_ERROR
    if threshold < _TERM_COUNT_ERROR:
        raise ValueError(f"min_share must be at least {2 * _TERM_COUNT_ERROR}")
    texts_df = get_current_alerts(landed_df, "dst_se_nm", "msg_cn").select(
        "dst_se_nm", nfc("msg_cn").alias("text")
    )
    terms_df = texts_df.select(
        "dst_se_nm", F.explode(split_terms("text")).alias("term")
    )
    top_terms = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(math.ceil(1 / threshold)),
        F.lit(_MAX_TRACKED_TERMS),
    )
    categories_df = terms_df.groupBy("dst_se_nm").agg(
        top_terms.alias("leaders"), F.count("*").alias("n_terms")
    )
    term_counts_df = categories_df.select(
        "dst_se_nm", F.inline("leaders").alias("term", "approx_count"), "n_terms"
    )
    return term_counts_df.filter(F.col("approx_count") >= threshold * F.col("n_terms"))
