"""PCA whitening of embeddings into uncorrelated, unit-variance components, largest first.

Spark aggregates the mean and then the centred covariance of all vectors. The covariance matrix,
whose size depends only on the dimension, is eigendecomposed using polar decompositions. The
projection is then broadcast, so the vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.spectral import leading_eigenpairs

# Components below this fraction of the largest variance are treated as rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sums and population covariance of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` as columns, their ``variances`` and the training ``moments``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null or non-finite elements."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & is_finite, F.lit(False))


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors in two passes. Raise if their lengths differ."""
    vectors_df = df.filter(is_valid_vector(F.col(column))).select(
        F.col(column).cast("array<double>")
    )
    entries_df = vectors_df.select(F.posexplode(column).alias("place", "entry"))
    totals = (
        entries_df.groupBy("place")
        .agg(F.count("*"), F.sum("entry"))
        .toArrow()
        .sort_by("place")
    )
    counts = totals[1].to_numpy()
    sums = totals[2].to_numpy()
    if not len(sums):
        return Moments(0, sums, np.zeros((0, 0)))
    if counts[0] != counts[-1]:
        raise ValueError(
            f"{counts[0] - counts[-1]} vectors have fewer than {len(sums)} entries"
        )
    mean, dim = sums / counts[0], len(sums)

    def compute_scatter_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = batch[0].flatten().to_numpy().reshape(-1, dim) - mean
            scatter += centred.T @ centred
        nonzero_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": nonzero_indices, "product": scatter.flat[nonzero_indices]}
        )

    scatter_df = (
        vectors_df.mapInArrow(compute_scatter_matrix, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_indices, products = scatter_df.toArrow().columns
    upper = np.zeros((dim, dim))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy() / counts[0]
    return Moments(int(counts[0]), sums, upper + np.triu(upper, 1).T)


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of the valid vectors.

    Rows are not deduplicated. Zero-variance components cannot be scaled and are dropped, so input
    with few distinct vectors yields fewer components, and empty input yields none. Components
    with equal variance form an arbitrary orthonormal basis.
    """
    moments = compute_moments(df, column)
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    return WhiteningModel(moments, variances[has_variance], components[:, has_variance])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto the components, at unit variance.

    All rows are preserved, and an existing ``whitened`` column is overwritten. The result is null
    if the vector is invalid or its length differs from the fitted dimension.
    """
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, projection)
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_params.value
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        centred = vectors.flatten().to_numpy().reshape(not_null.sum(), len(mean)) - mean
        offsets = np.append(0, np.cumsum(not_null)) * matrix.shape[1]
        return pa.ListArray.from_arrays(
            offsets, (centred @ matrix).ravel(), mask=vectors.is_null()
        )

    vector = F.col(column)
    is_valid = is_valid_vector(vector) & (F.size(vector) == len(projection))
    whitened = F.arrow_udf(project, "array<double>")(
        F.when(is_valid, vector.cast("array<double>"))
    )
    return df.withColumn("whitened", whitened)


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
