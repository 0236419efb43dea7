"""Cluster districts by their distribution of disaster categories.

Categories are free text, so profiles have unbounded dimensionality. K-means only needs pairwise
distances, so Spark computes the profiles' Gram matrix, whose size is bounded by the number of
districts in the directory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.models.kmeans import kmeans_of_inner_products
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.coverage import explode_named_districts
from regionfeed.operators.relational import broadcast_if_small, lookup_table
from regionfeed.schema import RECIPIENTS_COLUMN
from regionfeed.scratch import in_scratch_scope, materialize
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage

_CATEGORIES_PER_STEP = 1024


@in_scratch_scope
def cluster_districts(
    landed_df: DataFrame,
    districts_df: DataFrame,
    storage: Storage,
    n_clusters: int = 5,
    n_init: int = 6,
) -> DataFrame:
    """Cluster the districts that have alerts by their share of alerts in each category.

    A cluster's ID is its smallest ``district_id``, and ``distance`` is the Euclidean distance from
    a district's shares to the centroid. Centroids are written to the ``cluster_profiles`` table.
    Fewer than ``n_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    shares_df = materialize(_compute_category_shares(landed_df, districts_df))
    profiles_df = materialize(_assign_profile_ids(shares_df))
    weights = np.bincount(profiles_df.select("profile").toArrow()[0].to_numpy())
    gram_matrix = _compute_gram_matrix(shares_df, profiles_df, len(weights))
    labels = kmeans_of_inner_products(gram_matrix, weights, n_clusters, n_init)
    assignments = pa.table({"profile": np.arange(len(labels)), "cluster": labels})
    assigned_df = profiles_df.join(
        storage.spark.createDataFrame(assignments), "profile"
    )

    cluster_window = Window.partitionBy("cluster")
    members_df = materialize(
        assigned_df.select(
            "district_id",
            "n_alerts",
            F.min("district_id").over(cluster_window).alias("cluster_id"),
            F.count("*").over(cluster_window).alias("n_members"),
        )
    )
    clustered_df = shares_df.join(members_df.drop("n_alerts"), "district_id")
    by_category = clustered_df.groupBy("cluster_id", "dst_se_nm")
    centroids_df = Table(storage.child("cluster_profiles")).replace(
        by_category.agg(F.sum(F.col("share") / F.col("n_members")).alias("mean_share"))
    )
    joined_df = members_df.join(centroids_df, "cluster_id").join(
        shares_df.drop("n_alerts"), ["district_id", "dst_se_nm"], "left"
    )
    difference = F.coalesce("share", F.lit(0.0)) - F.col("mean_share")
    return joined_df.groupBy("district_id", "n_alerts", "cluster_id").agg(
        F.sqrt(F.sum(difference * difference)).alias("distance")
    )


def _compute_category_shares(
    landed_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Return the ``share`` per district and observed category, with the district's ``n_alerts``."""
    alerts_df = get_current_alerts(landed_df, RECIPIENTS_COLUMN, "dst_se_nm").filter(
        F.col("dst_se_nm").isNotNull()
    )
    counts_df = (
        explode_named_districts(alerts_df, districts_df)
        .groupBy("district_id", "dst_se_nm")
        .count()
    )
    counts_df = materialize(counts_df)
    totals_df = lookup_table(
        counts_df.groupBy("district_id").agg(F.sum("count").alias("n_alerts"))
    )
    share = F.col("count") / F.col("n_alerts")
    return (
        counts_df.join(totals_df, "district_id")
        .withColumn("share", share)
        .drop("count")
    )


def _assign_profile_ids(shares_df: DataFrame) -> DataFrame:
    """Return each district's ``profile`` ID and ``first``, the smallest district ID sharing it."""
    profile_hash = F.bit_xor(F.xxhash64("dst_se_nm", "share")).alias("content")
    hashed_df = shares_df.groupBy("district_id", "n_alerts").agg(profile_hash)
    keyed_df = hashed_df.withColumn(
        "first", F.min("district_id").over(Window.partitionBy("content"))
    )
    return keyed_df.withColumn(
        "profile", F.dense_rank().over(Window.orderBy("first")) - 1
    )


def _compute_gram_matrix(
    shares_df: DataFrame, profiles_df: DataFrame, n_profiles: int
) -> np.ndarray:
    """Compute the profiles' pairwise inner products. Each task sums over its own categories."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_profiles, n_profiles))
        for batch in batches:
            for start in range(0, len(batch), _CATEGORIES_PER_STEP):
                chunk = batch["held"][start : start + _CATEGORIES_PER_STEP]
                profile_ids, shares = chunk.flatten().flatten()
                dense = np.zeros((len(chunk), n_profiles))
                dense[pc.list_parent_indices(chunk), profile_ids] = shares
                gram += dense.T @ dense
        yield pa.record_batch(
            {"cell": np.flatnonzero(gram), "product": gram[gram != 0]}
        )

    distinct_df = profiles_df.filter("district_id = first").select(
        "district_id", "profile"
    )
    by_category = shares_df.join(
        broadcast_if_small(distinct_df), "district_id"
    ).groupBy("dst_se_nm")
    vectors_df = by_category.agg(
        F.collect_list(F.struct("profile", "share")).alias("held")
    )
    partial_df = vectors_df.select("held").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    flat_indices, sums = partial_df.groupBy("cell").sum("product").toArrow().columns
    return np.bincount(flat_indices, sums, n_profiles * n_profiles).reshape(
        n_profiles, n_profiles
    )
