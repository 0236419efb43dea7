"""District-level and population reports that join alerts to the district directory."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.messages import is_urgent
from regionfeed.functions.regions import primary_of
from regionfeed.functions.times import VALID_SECONDS, seconds_to_date, from_seconds
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.components import connected_components
from regionfeed.operators.coverage import (
    build_district_coverage,
    explode_areas,
    explode_named_districts,
)
from regionfeed.operators.gaps import find_adjacent_values
from regionfeed.operators.relational import broadcast_if_small
from regionfeed.schema import RECIPIENTS_COLUMN
from regionfeed.scratch import in_scratch_scope, materialize


def count_daily_district_alerts(landed: DataFrame, districts: DataFrame) -> DataFrame:
    """Count daily alerts per district, both direct and inherited from its province or the nation.

    Alerts are pre-aggregated per address and day, so only the counts fan out to every district,
    rather than each nationwide alert.
    """
    areas = explode_areas(get_current_alerts(landed, RECIPIENTS_COLUMN, "emrg_step_nm"))
    is_outermost = F.col("is_outermost")
    counts = areas.groupBy(
        "address", seconds_to_date("seconds").alias("created_day")
    ).agg(
        F.count("*").alias("n_named"),
        F.count_if(is_outermost).alias("n_outermost"),
        F.count_if(is_outermost & is_urgent()).alias("n_urgent"),
    )
    coverage = build_district_coverage(districts).select(
        "address", "district_id", "is_own"
    )
    n_alerts = F.sum("n_outermost")
    n_direct = F.sum(F.when(F.col("is_own"), F.col("n_named")).otherwise(0))
    return (
        counts.join(broadcast_if_small(coverage), "address")
        .groupBy("district_id", "created_day")
        .agg(
            n_alerts.alias("n_alerts"),
            n_direct.alias("n_direct"),
            (n_alerts - n_direct).alias("n_inherited"),
            F.sum("n_urgent").alias("n_urgent"),
        )
    )


def compute_population_reach(landed: DataFrame, districts: DataFrame) -> DataFrame:
    """Count the districts, provinces and people each alert reached, and its unmatched addresses."""
    area_sizes = (
        build_district_coverage(districts)
        .groupBy("address")
        .agg(
            F.count("*").alias("districts"),
            F.count_distinct("primary_region").alias("provinces"),
            F.sum("population").alias("people"),
        )
    )
    alert_areas = explode_areas(get_current_alerts(landed, RECIPIENTS_COLUMN))
    areas = alert_areas.join(broadcast_if_small(area_sizes), "address", "left")

    def when_outermost(column: str) -> Column:
        return F.when(F.col("is_outermost"), F.col(column))

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    per_province = areas.groupBy("sn", primary_of("address")).agg(
        F.sum(when_outermost("districts")).alias("districts"),
        F.max(when_outermost("provinces")).alias("provinces"),
        F.sum(when_outermost("people")).alias("people"),
        F.count_if(F.col("address").isNotNull() & F.col("districts").isNull()).alias(
            "unmatched"
        ),
    )
    return per_province.groupBy("sn").agg(
        sum_or_zero("districts").cast("int").alias("n_districts"),
        sum_or_zero("provinces").cast("int").alias("n_primary_regions"),
        sum_or_zero("people").alias("people"),
        sum_or_zero("unmatched").cast("int").alias("n_unmatched"),
    )


@in_scratch_scope
def quiet_spells(landed: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each district's last direct alert time and its longest gap between direct alerts."""
    direct_alerts = explode_named_districts(
        get_current_alerts(landed, RECIPIENTS_COLUMN), districts
    )
    per_second = materialize(direct_alerts.groupBy("district_id", "seconds").count())
    totals = per_second.groupBy("district_id").agg(
        F.sum("count").alias("n_alerts"), F.max("seconds").alias("last")
    )
    gaps = find_adjacent_values(per_second, ["district_id"], "seconds", VALID_SECONDS)
    gap_length = F.col("higher") - F.col("lower")
    longest_gaps = gaps.groupBy("district_id").agg(
        F.max(gap_length).alias("length"),
        F.min_by("lower", F.struct(-gap_length, "lower")).alias("start"),
    )
    # If a district has multiple alerts but no gap, they were all sent in the same second.
    has_multiple_alerts = F.col("n_alerts") > 1
    gap_seconds = F.when(has_multiple_alerts, F.coalesce("length", F.lit(0)))
    gap_start = F.when(has_multiple_alerts, F.coalesce("start", "last"))
    return (
        districts.join(totals, "district_id", "left")
        .join(longest_gaps, "district_id", "left")
        .select(
            "district_id",
            F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"),
            from_seconds("last").alias("last_alert_at"),
            gap_seconds.alias("longest_gap_seconds"),
            from_seconds(gap_start).alias("gap_started_at"),
        )
    )


@in_scratch_scope
def co_alerted(landed: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute shared and individual direct alert counts and Jaccard similarity per district pair.

    To avoid exploding each alert into district pairs, alerts are counted per distinct recipient
    list, and each task multiplies its sparse list-by-district matrix by its transpose. This is
    done one row at a time, so task memory does not grow with the size of the directory.
    """
    pair_cols = ["district_a", "district_b"]
    recipient_lists = (
        get_current_alerts(landed, RECIPIENTS_COLUMN).groupBy(RECIPIENTS_COLUMN).count()
    )
    district_sets = (
        explode_named_districts(
            recipient_lists.withColumn("list", F.col(RECIPIENTS_COLUMN)), districts
        )
        .groupBy("list", "count")
        .agg(F.collect_set("district_id").alias("districts"))
        .drop("list")
    )
    partial_counts = district_sets.mapInArrow(
        _compute_co_occurrences, "district_a long, district_b long, n long"
    )
    counts = materialize(
        partial_counts.groupBy(*pair_cols).agg(F.sum("n").alias("n_both"))
    )

    district_totals = counts.filter(F.col("district_a") == F.col("district_b"))
    return (
        counts.filter(F.col("district_a") < F.col("district_b"))
        .join(
            district_totals.select("district_a", F.col("n_both").alias("n_a")),
            "district_a",
        )
        .join(
            district_totals.select("district_b", F.col("n_both").alias("n_b")),
            "district_b",
        )
        .select(
            *pair_cols,
            "n_both",
            "n_a",
            "n_b",
            (F.col("n_both") / _union_count()).alias("overlap")
        )
    )


@in_scratch_scope
def co_alert_zones(
    landed: DataFrame, districts: DataFrame, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group districts into zones: connected components of pairs with at least ``min_overlap``.

    ``zone_id`` is the zone's smallest ``district_id``; an isolated district forms its own zone.
    """
    meets_threshold = (
        F.col("n_both") * min_overlap.denominator
        >= _union_count() * min_overlap.numerator
    )
    edges = (
        co_alerted(landed, districts)
        .filter(meets_threshold)
        .select("district_a", "district_b")
    )
    components = connected_components(edges).toDF("district_id", "zone_id")
    zones = districts.join(components, "district_id", "left").select(
        "district_id", F.coalesce("zone_id", "district_id").alias("zone_id")
    )
    zone_sizes = zones.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return zones.join(zone_sizes, "zone_id").select(
        "district_id", "zone_id", "zone_size"
    )


def _union_count() -> Column:
    return F.col("n_a") + F.col("n_b") - F.col("n_both")


def _compute_co_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle and diagonal of each batch's weighted co-occurrence matrix."""
    for batch in batches:
        district_sets = batch["districts"]
        flat_ids = district_sets.flatten().to_numpy()
        weights = batch["count"].to_numpy()
        sort_order = np.argsort(flat_ids)
        district_ids, offsets = np.unique(flat_ids[sort_order], return_index=True)
        set_indices_by_district = np.split(
            pc.list_parent_indices(district_sets).to_numpy()[sort_order], offsets[1:]
        )
        for district_id, set_indices in zip(district_ids, set_indices_by_district):
            matching_sets = district_sets.take(set_indices)
            neighbor_ids, col_indices = np.unique(
                matching_sets.flatten().to_numpy(), return_inverse=True
            )
            pair_counts = np.zeros(len(neighbor_ids), np.int64)
            np.add.at(
                pair_counts,
                col_indices,
                np.repeat(weights[set_indices], matching_sets.value_lengths()),
            )
            pairs = {
                "district_a": np.full(len(neighbor_ids), district_id),
                "district_b": neighbor_ids,
            }
            yield pa.record_batch({**pairs, "n": pair_counts}).filter(
                neighbor_ids >= district_id
            )
