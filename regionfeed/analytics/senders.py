"""Resolve each alert's sending authority and count the districts reached outside its jurisdiction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import distinct_primaries
from regionfeed.functions.text import nfc
from regionfeed.operators.alerts import get_latest_records
from regionfeed.operators.coverage import build_district_coverage, explode_areas
from regionfeed.operators.relational import (
    broadcast_if_small,
    with_column_evaluated_once,
    join_null_safe,
)
from regionfeed.schema import RECIPIENTS_COLUMN

# A district office's sender name is the district name followed by this syllable.
OFFICE_SUFFIX = "청"
_FIRST_BRACKETED_PATTERN = r"\A[^\[]*+\[([^\]]*+)\]"
_AUTHORITY_KEYS = ("primary_region", "district_id")


def identify_senders(landed_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Extract ``sender`` from each alert's first bracketed text and resolve it to an authority.

    An authority is a province (null ``district_id``) or a district office. If several share a name,
    only those in a province targeted by the alert are considered. ``outcome`` is no_sender, unknown,
    ambiguous or resolved. Only resolved alerts have an authority and ``n_outside``, the number of
    covered districts outside its jurisdiction. District counts are pre-aggregated by area, so a
    nationwide alert is not exploded into one row per district.
    """
    sender = nfc(
        F.get(F.regexp_extract_all("msg_cn", F.lit(_FIRST_BRACKETED_PATTERN)), 0)
    )
    alerts_df = get_latest_records(
        landed_df.withColumn("sender", sender), "sender", RECIPIENTS_COLUMN
    )
    alerts_df = with_column_evaluated_once(alerts_df, "provinces", distinct_primaries())
    lookup_df = _build_sender_lookup(districts_df)
    candidates_df = lookup_df.groupBy("sender").agg(
        F.collect_set("authority").alias("named")
    )

    candidates = F.col("named")
    matches = F.col("likely")
    targeted = F.filter(
        candidates, lambda x: F.array_contains("provinces", x["primary_region"])
    )
    matched_df = alerts_df.join(
        broadcast_if_small(candidates_df), "sender", "left"
    ).withColumn(
        "likely", F.when(F.size(candidates) > 1, targeted).otherwise(candidates)
    )
    outcome = (
        F.when(F.col("sender").isNull(), "no_sender")
        .when(candidates.isNull(), "unknown")
        .when(F.size(matches) == 1, "resolved")
        .otherwise("ambiguous")
    )
    authority_cols = (
        F.when(F.size(matches) == 1, matches[0][name]).alias(name)
        for name in _AUTHORITY_KEYS
    )
    classified_df = matched_df.select(
        "sn", "sender", outcome.alias("outcome"), *authority_cols, RECIPIENTS_COLUMN
    )

    area_sizes_df = (
        build_district_coverage(districts_df)
        .groupBy("address")
        .agg(F.count("*").alias("n_covered"))
    )
    inside_df = (
        build_district_coverage(lookup_df)
        .select("address", "authority.*")
        .groupBy("address", *_AUTHORITY_KEYS)
    )
    inside_df = broadcast_if_small(inside_df.agg(F.count("*").alias("n_own")))
    areas_df = explode_areas(classified_df).join(
        broadcast_if_small(area_sizes_df), "address", "left"
    )
    areas_df = join_null_safe(
        areas_df, inside_df, ["address", *_AUTHORITY_KEYS], "left"
    )
    outside_per_area = F.when(
        F.col("is_outermost"), F.col("n_covered") - F.coalesce("n_own", F.lit(0))
    )
    n_outside = F.when(
        F.col("outcome") == "resolved", F.coalesce(F.sum(outside_per_area), F.lit(0))
    )
    return areas_df.groupBy("sn", "sender", "outcome", *_AUTHORITY_KEYS).agg(
        n_outside.alias("n_outside")
    )


def _build_sender_lookup(districts_df: DataFrame) -> DataFrame:
    """Return two rows per district, with the ``sender`` and ``authority`` of its province and its office."""

    def build_sender_struct(name: Column, district_id: Column) -> Column:
        authority = F.struct(
            "primary_region", district_id.cast("long").alias("district_id")
        )
        return F.struct(name.alias("sender"), authority.alias("authority"))

    province = build_sender_struct(F.col("primary_region"), F.lit(None))
    office = build_sender_struct(
        F.concat("secondary_region", F.lit(OFFICE_SUFFIX)), F.col("district_id")
    )
    return districts_df.select("*", F.inline(F.array(province, office)))
