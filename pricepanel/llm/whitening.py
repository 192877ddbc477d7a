"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

The fit never forms the covariance matrix, since that would halve the precision of the small
eigenvalues that whitening divides by. Instead it uses tall-skinny QR (TSQR): each task reduces its
centred rows to an R factor, block by block, and the factors are merged in a tree reduction. The
final factor, whose size is dimensions squared regardless of row count, is passed to `bidiagonal`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.bidiagonal import EPSILON, Bidiagonal
from pricepanel.llm.frames import keep, materialize_and_count
from pricepanel.llm.vectors import to_finite_matrix, is_finite, to_matrix
from pricepanel.runtime import slice_batches

# An R factor of this width takes 128 MB.
MAX_DIMENSIONS = 4096

BLOCK_ROWS = 4096

# Number of R factors merged per task.
FAN_IN = 32

# Spark's maximum decimal precision.
_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors.

    ``directions`` has one unit column vector per component, with its largest-magnitude entry
    positive. ``variances`` holds the components' population variances (divisor ``n``) in descending
    order, and ``total_variance`` is the variance summed over all dimensions.
    """

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Materialize the distinct finite ``vector`` values, so that duplicates don't bias the fit."""
    return keep(_cast_to_doubles(rows).filter(is_finite(F.col("vector"))).distinct())


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, block_rows: int = BLOCK_ROWS
) -> WhiteningModel:
    """Fit the top ``n_components`` (all by default) to the ``vector`` column of ``rows``.

    Vectors that are null or contain a null or non-finite value are skipped, shorter vectors are
    zero-padded, and duplicates are not removed. Zero-variance directions can't be whitened, so
    rank-deficient input yields fewer components, and a single row or empty input yields none.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    ``block_rows`` bounds memory per task and affects the result only through rounding. A vector
    longer than ``MAX_DIMENSIONS`` raises an error.
    """
    n, mean, r_factor = _centred_qr_factor(_cast_to_doubles(rows), block_rows)
    scale = np.abs(r_factor).max(initial=0) or 1.0
    bidiagonal = Bidiagonal.of(r_factor / scale)
    eigenvalues = bidiagonal.squared_values()
    noise_floor = eigenvalues.max(initial=0) * (16 * len(mean) * EPSILON) ** 2
    top_eigenvalues = eigenvalues[eigenvalues > noise_floor][:n_components]
    directions = bidiagonal.right_vectors(top_eigenvalues)
    for direction in directions.T:
        direction *= np.sign(direction[np.abs(direction).argmax()])
    variance_scale = scale**2 / max(n, 1)
    return WhiteningModel(
        n,
        mean,
        directions,
        top_eigenvalues * variance_scale,
        float(eigenvalues.sum() * variance_scale),
    )


def whiten(rows: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: ``vector`` projected onto each component, in standard deviations.

    Returns one row per input row, without a shuffle. The result is null for null or non-finite
    vectors. Vectors are zero-padded or truncated to the model's dimensions.
    """
    width = len(model.mean)
    whitening_matrix = model.directions / np.sqrt(model.variances)
    broadcast_params = rows.sparkSession.sparkContext.broadcast(
        (model.mean, whitening_matrix)
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, weights = broadcast_params.value
        matrix, is_valid = to_finite_matrix(vectors, width)
        return _to_list_array((matrix - mean) @ weights, pa.array(~is_valid))

    return rows.withColumn("whitened", project("vector"))


def identity_error(rows: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This validates the fit on training data and measures drift on new data. Returns 0 for a model
    with no components, and 1 if no row has a finite vector.
    """
    whitened = whiten(_cast_to_doubles(rows), model).select(
        F.col("whitened").alias("vector")
    )
    n, _, r_factor = _centred_qr_factor(whitened, BLOCK_ROWS)
    covariance = r_factor.T @ r_factor / n if n else 0
    return float(np.abs(covariance - np.eye(len(model.variances))).max(initial=0))


def scaled_squared_deviation(training_df: DataFrame, n: int) -> Column:
    """Return ``n**2`` times the squared distance of ``vector`` from the training mean.

    ``n`` is the number of vectors in ``training_df``. For integer vectors the result is an integer.
    It overflows a long at around ten million rows, so it is returned as a 38-digit decimal. It is
    null if it overflows that too, if the vector isn't finite, or if a training vector contains a
    value outside the range of a long.
    """
    totals = _aggregate_block_sums(
        _cast_to_doubles(training_df), _exact_integer_sums, "decimal(28)", BLOCK_ROWS
    )
    if None in totals:
        return F.lit(None).cast(f"decimal({_DECIMAL_PRECISION})")
    sums = list(map(int, totals))
    # Writing each sum as n * quotient + remainder keeps the large factor n out of the sums over dimensions.
    quotients, remainders = (
        np.array([divmod(total, n) for total in sums], np.int64).reshape(-1, 2).T
    )
    remainder_sum_squares = sum(remainder**2 for remainder in remainders.tolist())

    @F.arrow_udf(f"decimal({_DECIMAL_PRECISION})")
    def deviation(vectors: pa.Array) -> pa.Array:
        matrix, is_valid = to_finite_matrix(vectors, len(sums))
        l1_bound = np.minimum(
            np.abs(matrix) + np.abs(quotients.astype(float)), 2.0**62
        ).sum(1)
        fits_int64 = l1_bound * np.maximum(l1_bound, n) < 2.0**62
        deltas = (matrix[fits_int64].astype(np.int64) - quotients).T
        sum_squares = np.square(deltas).sum(0).astype(object)
        dot_products = (remainders @ deltas).astype(object)
        result = np.zeros(len(matrix), object)
        result[fits_int64] = (
            n * n * sum_squares - 2 * n * dot_products + remainder_sum_squares
        )
        for i in np.flatnonzero(~fits_int64):
            result[i] = sum(
                (n * int(x) - total) ** 2 for x, total in zip(matrix[i], sums)
            )
        result[~is_valid | (result >= 10**_DECIMAL_PRECISION)] = None
        return pa.array(result.tolist(), pa.decimal128(_DECIMAL_PRECISION))

    return deviation("vector")


def _cast_to_doubles(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("vector").cast("array<double>"))


def _iter_finite_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.ListArray]:
    """Yield a partition's finite vectors in blocks. A Spark filter would check element by element."""
    for block in slice_batches(batches, block_rows):
        _, is_valid = to_finite_matrix(block["vector"], 0)
        yield block["vector"].filter(is_valid)


def _aggregate_block_sums(
    vectors: DataFrame,
    sum_fn: Callable[[np.ndarray], pa.Array],
    kind: str,
    block_rows: int,
) -> list:
    """Apply ``sum_fn`` to each block of finite vectors and total the results element-wise.

    A total is None if any of its partial sums is null. Oversized vectors are truncated to
    ``MAX_DIMENSIONS + 1`` elements, so the caller can still detect them.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_finite_blocks(batches, block_rows):
            width = min(
                block.value_lengths().to_numpy().max(initial=0), MAX_DIMENSIONS + 1
            )
            partial_sums = sum_fn(to_finite_matrix(block, width)[0])
            yield pa.record_batch(
                [np.arange(len(partial_sums)), partial_sums], ["place", "own"]
            )

    total = F.when(F.count("own") == F.count("*"), F.sum("own"))
    totals = (
        vectors.mapInArrow(sum_partition, f"place long, own {kind}")
        .groupBy("place")
        .agg(total)
    )
    return [value for _, value in sorted(totals.collect())]


def _count_and_sums(rows: np.ndarray) -> pa.Array:
    return pa.array(np.insert(rows.sum(0), 0, len(rows)))


def _exact_integer_sums(rows: np.ndarray) -> pa.Array:
    """Return exact column sums, adding the high and low 32 bits separately to avoid overflow."""
    if np.abs(rows).max(initial=0) >= 2.0**63:
        return pa.nulls(rows.shape[1], pa.decimal128(28))
    high, low = (
        half.sum(0).astype(object) for half in np.divmod(rows.astype(np.int64), 2**32)
    )
    return pa.array((high * 2**32 + low).tolist(), pa.decimal128(28))


def _centred_qr_factor(
    vectors: DataFrame, block_rows: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count, the mean, and the square R factor of the centred vectors.

    A column of ones is prepended before the QR decomposition. Its row of R absorbs the rounding
    error in the mean, which would otherwise appear as variance for vectors far from the origin.
    """
    n, *totals = _aggregate_block_sums(
        vectors, _count_and_sums, "double", block_rows
    ) or [0]
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    width = len(totals)
    approx_mean = np.array(totals) / n
    if width > MAX_DIMENSIONS:
        raise ValueError(f"a vector has more than {MAX_DIMENSIONS} dimensions")

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            to_matrix(block, width)
            for block in _iter_finite_blocks(batches, block_rows)
        )
        yield _qr_factor_batch(
            (np.insert(matrix - approx_mean, 0, 1, 1) for matrix in blocks), width + 1
        )

    r_factor = _merge(
        vectors.mapInArrow(factorize_partition, "row array<double>"),
        width + 1,
        block_rows,
    )
    return int(n), approx_mean + r_factor[0, 1:] / r_factor[0, 0], r_factor[1:, 1:]


def _merge(r_factors: DataFrame, width: int, block_rows: int) -> np.ndarray:
    """Tree-reduce the per-partition R factors into one square factor, ``FAN_IN`` at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            to_matrix(block["row"], width)
            for block in slice_batches(batches, block_rows)
        )
        yield _qr_factor_batch(blocks, width)

    n_tasks = math.inf
    while n_tasks > 1:
        # QR can reduce any set of rows, so one R factor may be split across partitions. Materialize
        # first, because a factor recomputed after a task failure may not have the same rows.
        materialized, n_rows = materialize_and_count(r_factors)
        n_tasks = math.ceil(n_rows / (FAN_IN * width))
        r_factors = materialized.repartition(n_tasks).mapInArrow(
            merge_partition, materialized.schema
        )
    rows = to_matrix(r_factors.toArrow()["row"].combine_chunks(), width)
    return np.pad(rows, [(0, width - len(rows)), (0, 0)])


def _qr_factor_batch(blocks: Iterable[np.ndarray], width: int) -> pa.RecordBatch:
    r_factor = np.zeros((0, width))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return pa.record_batch([_to_list_array(r_factor)], ["row"])


def _to_list_array(rows: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel(), mask=null_mask)
