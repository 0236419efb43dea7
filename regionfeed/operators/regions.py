"""Explode alerts by the regions in their recipient lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.regions import (
    distinct_addresses,
    distinct_primaries,
    parse_path_pair,
    split_recipients,
    strip_whitespace,
    parse_token_pair,
)
from regionfeed.schema import ALL_REGIONS, RECIPIENTS_COLUMN, REGION_PAIR, Dialect


def explode_regions(
    alerts: DataFrame,
    source: str = RECIPIENTS_COLUMN,
    separator: str = ",",
    position: str | None = None,
) -> DataFrame:
    """Explode the recipient list into a ``regions`` column; a null list yields no rows.

    The ``source`` column is dropped and all others are kept. ``position`` names an optional
    column for each recipient's 1-based index.
    """
    recipients = split_recipients(source, separator)
    if position is None:
        return alerts.select("*", F.explode(recipients).alias("regions")).drop(source)
    exploded = alerts.select(
        "*", F.posexplode(recipients).alias(position, "regions")
    ).drop(source)
    return exploded.withColumn(position, F.col(position) + 1)


def with_token_region_pair(
    recipients: DataFrame, all_label: str = ALL_REGIONS
) -> DataFrame:
    """Add the region pair parsed from ``regions`` using the token rule."""
    return recipients.withColumns(
        dict(zip(REGION_PAIR, parse_token_pair("regions", all_label)))
    )


def with_path_region_pair(
    recipients: DataFrame, all_label: str = ALL_REGIONS
) -> DataFrame:
    """Strip whitespace from ``regions`` and add the region pair parsed using the path rule."""
    stripped = recipients.withColumn("regions", strip_whitespace("regions"))
    return stripped.withColumns(
        dict(zip(REGION_PAIR, parse_path_pair("regions", all_label)))
    )


def explode_deliveries(alerts: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return one row per alert and recipient with its token-rule region pair, keeping duplicates."""
    recipients = explode_regions(alerts, separator=dialect.separator)
    return with_token_region_pair(recipients, dialect.all_label).drop("regions")


def filter_by_region(
    df: DataFrame, primary: str | None, secondary: str | None
) -> DataFrame:
    """Filter to one region pair using null-safe equality."""
    matches_primary = F.col("primary_region").eqNullSafe(primary)
    return df.filter(matches_primary & F.col("secondary_region").eqNullSafe(secondary))


def explode_distinct_addresses(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and distinct token-rule region pair, as the string ``address``."""
    return alerts.select("*", F.explode(distinct_addresses()).alias("address")).drop(
        RECIPIENTS_COLUMN
    )


def explode_distinct_primary_regions(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and distinct ``primary_region``."""
    primary_region = F.explode(distinct_primaries()).alias("primary_region")
    return alerts.select("*", primary_region).drop(RECIPIENTS_COLUMN)
