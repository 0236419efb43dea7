"""Recipient list quality reports. Each landed record counts once, regardless of its timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import (
    format_address,
    parse_path_pair,
    split_recipients,
    strip_whitespace,
    parse_token_pair,
)
from regionfeed.functions.text import nfc
from regionfeed.operators.alerts import deduplicate_landings
from regionfeed.operators.regions import explode_deliveries
from regionfeed.operators.relational import broadcast_if_small
from regionfeed.schema import ALL_REGIONS, RECIPIENTS_COLUMN, REGION_PAIR
from regionfeed.scratch import in_scratch_scope, materialize


def find_rule_mismatches(landed: DataFrame) -> DataFrame:
    """Find recipient strings that the token rule and path rule parse to different region pairs."""
    # Explode all recipients to count deliveries, followed by the distinct ones to count records.
    recipients = split_recipients()
    all_then_distinct = F.posexplode(
        F.concat(recipients, F.array_distinct(recipients))
    ).alias("place", "piece")
    exploded = (
        _count_recipient_lists(landed)
        .withColumn("n_pieces", F.size(recipients))
        .select("*", all_then_distinct)
    )
    is_delivery = F.col("place") < F.col("n_pieces")
    counts = exploded.groupBy("piece").agg(
        F.sum(F.when(is_delivery, F.col("count"))).alias("n_deliveries"),
        F.sum(F.when(~is_delivery, F.col("count"))).alias("n_records"),
    )
    key_names = ["token_primary", "token_secondary", "path_primary", "path_secondary"]
    keys = [*parse_token_pair("piece"), *parse_path_pair(strip_whitespace("piece"))]
    parsed = counts.select(
        "piece",
        *(key.alias(name) for key, name in zip(keys, key_names)),
        "n_deliveries",
        "n_records",
    )
    return parsed.filter(
        (F.col("token_primary") != F.col("path_primary"))
        | (F.col("token_secondary") != F.col("path_secondary"))
    )


@in_scratch_scope
def repair_unknown_regions(
    landed: DataFrame, districts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find delivered region pairs missing from the directory and suggest the closest known pair.

    Uses symmetric deletion: two names within ``max_distance`` edits become equal when up to that
    many characters are deleted from each. An equi-join on the deletion variants therefore finds
    every candidate, and Levenshtein distance is computed only for those candidates.
    """
    known_regions = materialize(
        _get_known_region_pairs(districts).withColumn(
            "known_name", nfc(format_address(*REGION_PAIR))
        )
    )
    max_name_length = known_regions.agg(F.max(F.length("known_name"))).first()[0]
    suggestions = known_regions.toDF(
        "suggested_primary", "suggested_secondary", "known_name"
    )
    known_variants = _explode_deletion_variants(
        suggestions, F.col("known_name"), max_distance
    )

    delivery_counts = (
        explode_deliveries(_count_recipient_lists(landed))
        .groupBy(*REGION_PAIR)
        .agg(F.sum("count").alias("n_deliveries"))
    )
    unknown_regions = delivery_counts.join(
        known_regions, list(REGION_PAIR), "anti"
    ).withColumn("name", nfc(format_address(*REGION_PAIR)))
    matchable_name = F.when(
        F.length("name") <= max_name_length + max_distance, F.col("name")
    )
    candidates = _explode_deletion_variants(
        unknown_regions, matchable_name, max_distance
    ).join(broadcast_if_small(known_variants), "form", "left")

    distance = F.levenshtein("name", "known_name")
    suggestion = F.struct(
        distance.alias("distance"), "suggested_primary", "suggested_secondary"
    )
    best_matches = candidates.groupBy(*REGION_PAIR, "n_deliveries").agg(
        F.min(F.when(distance <= max_distance, suggestion)).alias("nearest")
    )
    return best_matches.select(
        *REGION_PAIR,
        "n_deliveries",
        "nearest.suggested_primary",
        "nearest.suggested_secondary",
        "nearest.distance",
    )


def _count_recipient_lists(landed: DataFrame) -> DataFrame:
    """Count landed records per distinct recipient list, so that each list is split only once."""
    return (
        deduplicate_landings(landed, RECIPIENTS_COLUMN)
        .groupBy(RECIPIENTS_COLUMN)
        .count()
    )


def _get_known_region_pairs(districts: DataFrame) -> DataFrame:
    all_regions = F.lit(ALL_REGIONS)
    nationwide = districts.sparkSession.range(1).select(all_regions, all_regions)
    return (
        districts.select(*REGION_PAIR)
        .union(districts.select("primary_region", all_regions))
        .union(nationwide)
        .distinct()
    )


def _explode_deletion_variants(
    df: DataFrame, name: Column, max_deletions: int
) -> DataFrame:
    """Emit one row per variant (``form``) of ``name`` with up to ``max_deletions`` deletions."""

    def generate_single_deletions(text: Column) -> Column:
        # The position past the end deletes nothing, which retains the original string.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda pos: F.overlay(text, F.lit(""), pos, F.lit(1))
        )

    variants = F.array(name)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return df.select("*", F.explode_outer(variants).alias("form"))
