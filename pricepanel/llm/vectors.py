"""Helpers for quantising vector columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.llm.arrays import expand_counts


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double to avoid integer overflow."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantise_component)


def is_finite(vector: Column) -> Column:
    """Check that a vector and all its components are non-null and finite. Never returns null."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def to_matrix(vectors: pa.ListArray, width: int, dtype: type = float) -> np.ndarray:
    """Convert vectors of at most ``width`` components to a zero-padded matrix, one per row."""
    matrix = np.zeros((len(vectors), width), dtype)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix[expand_counts(lengths)] = np.asarray(vectors.flatten())
    return matrix


def to_finite_matrix(
    vectors: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the vectors, padded or truncated to ``width``, and a validity mask.

    Vectors that are null or have a null or non-finite component are invalid and become zero rows.
    """
    is_valid = np.array(vectors.is_valid())
    values = np.asarray(vectors.flatten(), float)
    row_idx, col_idx = expand_counts(vectors.value_lengths().fill_null(0).to_numpy())
    is_valid[row_idx[~np.isfinite(values)]] = False
    matrix = np.zeros((len(vectors), width))
    value_mask = is_valid[row_idx] & (col_idx < width)
    matrix[row_idx[value_mask], col_idx[value_mask]] = values[value_mask]
    return matrix, is_valid
