"""SparkSession builder with the recommended configuration for regionfeed jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # API pages compress about 20x in Parquet, so even a small file warrants several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Capturing the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh compiles more than the default 100 classes, so the next would get no cache hits.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs. A per-session class loader queries the driver for every class name that the
    # compiler looks up, and prevents streams from sharing compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "regionfeed",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override ``RECOMMENDED_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
