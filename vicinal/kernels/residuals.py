"""Residual encoding of vectors relative to their cell centroids (Jégou et al., 2011).

Residuals are smaller than the original vectors, so the same number of bits gives a lower
quantization error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vicinal.kernels import codecs
from vicinal.kernels.arrays import to_list_array
from vicinal.kernels.measures import normalize_rows

RESIDUAL_TYPE = "struct<dims: int, scale: double, codes: binary, relative: boolean>"


def pack_residuals(
    vectors: np.ndarray, centroids: np.ndarray, metric: str, codec: str
) -> pa.StructArray:
    """Encode each vector as a packed residual from its centroid.

    The vector itself is encoded when its residual is no smaller, which can happen when outliers
    skew the centroid.
    """
    vectors = normalize_rows(vectors) if metric == "cosine" else vectors
    residuals = vectors - _centroids_to_vectors(centroids, vectors.shape[1])
    is_residual = np.abs(residuals).max(axis=1) < np.abs(vectors).max(axis=1)
    values = np.where(is_residual[:, None], residuals, vectors)
    # Rescale by a power of two, since very small residuals would underflow in half precision.
    factors = 2.0 ** np.frexp(np.abs(values).max(axis=1))[1]
    dims, scale, codes = codecs.pack(
        to_list_array(values / factors[:, None]), codec
    ).flatten()
    columns = [dims, scale.to_numpy() * factors, codes, is_residual]
    return pa.StructArray.from_arrays(columns, ["dims", "scale", "codes", "relative"])


def unpack_residuals(
    packed: pa.StructArray, centroids: np.ndarray, codec: str
) -> np.ndarray:
    """Reconstruct vectors from packed residuals; those packed for cosine have unit norm."""
    matrix = codecs.unpack_matrix(packed, codec)
    is_residual = np.asarray(packed.field("relative"))
    centroid_vectors = _centroids_to_vectors(centroids, matrix.shape[1])
    return np.add(matrix, centroid_vectors, out=matrix, where=is_residual[:, None])


def _centroids_to_vectors(centroids: np.ndarray, dims: int) -> np.ndarray:
    """Convert centroids to vectors. A polar centroid has an extra element: its log squared norm."""
    return (
        centroids
        if centroids.shape[1] == dims
        else centroids[:, :-1] * np.exp(centroids[:, -1:] / 2)
    )
