"""Match addresses against the district lookup table.

An address covers the district it names. The wildcard ``<province> 전체`` covers all districts
in the province, and ``전체 전체`` covers all districts nationwide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import format_address, distinct_addresses, primary_of
from regionfeed.operators.regions import explode_distinct_addresses
from regionfeed.operators.relational import (
    broadcast_if_small,
    with_column_evaluated_once,
)
from regionfeed.schema import ALL_REGIONS, RECIPIENTS_COLUMN, REGION_PAIR

NATIONWIDE_ADDRESS = f"{ALL_REGIONS} {ALL_REGIONS}"


def province_address(primary: Column | str) -> Column:
    return format_address(primary, F.lit(ALL_REGIONS))


def explode_named_districts(alerts: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per alert and explicitly named ``district_id``; 전체 is not expanded."""
    district_lookup = districts.select(
        "district_id", format_address(*REGION_PAIR).alias("address")
    )
    return (
        explode_distinct_addresses(alerts)
        .join(broadcast_if_small(district_lookup), "address")
        .drop("address")
    )


def build_district_coverage(districts: DataFrame) -> DataFrame:
    """Return one row per district and covering ``address``; ``is_own`` flags the exact match."""
    own_address = format_address(*REGION_PAIR)
    covering = F.array_distinct(
        F.array(
            own_address, province_address("primary_region"), F.lit(NATIONWIDE_ADDRESS)
        )
    )
    exploded = districts.select("*", F.explode(covering).alias("address"))
    return exploded.withColumn("is_own", F.col("address") == own_address)


def explode_areas(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and distinct ``address``, with a null address if it has none.

    ``is_outermost`` is false if the alert also targets an area that contains this one. Outermost
    areas never overlap, so their district counts can be summed without exploding to districts.
    """
    with_addresses = with_column_evaluated_once(
        alerts, "_addresses", distinct_addresses()
    ).drop(RECIPIENTS_COLUMN)
    wildcards = F.filter(
        "_addresses", lambda address: address.endswith(f" {ALL_REGIONS}")
    )
    exploded = with_column_evaluated_once(with_addresses, "_wide", wildcards).select(
        "*", F.explode_outer("_addresses").alias("address")
    )
    address = F.col("address")

    def is_covered_by(area: Column) -> Column:
        return (address != area) & F.array_contains("_wide", area)

    covered_by_province = (address != NATIONWIDE_ADDRESS) & is_covered_by(
        province_address(primary_of(address))
    )
    is_outermost = ~(covered_by_province | is_covered_by(F.lit(NATIONWIDE_ADDRESS)))
    return exploded.withColumn("is_outermost", is_outermost).drop("_addresses", "_wide")
