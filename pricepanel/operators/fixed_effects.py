"""Least-squares regression with unit and date fixed effects on an unbalanced panel.

The number of units grows with the data, so unit effects are absorbed by demeaning. This leaves a
linear system with one unknown per date, whose size is bounded by the date range. Spark aggregates
its matrix over the units in one pass, and the conjugate gradient method solves it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.runtime import checkpoint, slice_batches, create_local_dataframe

# Maximum number of elements in any matrix that a task holds in memory.
MAX_CELLS_IN_MEMORY = 1 << 22

# Tolerances relative to a sum of squares; anything smaller is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-22


def fit_two_way_fixed_effects(
    df: DataFrame,
    group_col: str,
    unit_cols: Sequence[str],
    date_col: str,
    x: str,
    y: str,
    cells_at_once: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Fit ``y = unit effect + date effect + slope * x`` for each value of ``group_col``.

    ``group_col`` should have low cardinality. ``df`` must have no nulls and one row per group,
    unit and date. Returns ``n_obs``, ``n_units``, ``n_dates`` and ``slope``, which is null where
    ``x`` is collinear with the fixed effects.
    """
    units = checkpoint(
        df.groupBy(group_col, *unit_cols)
        .agg(
            F.collect_list(F.struct(F.unix_date(date_col).alias("day"), x, y)).alias(
                "points"
            ),
            F.avg(x).alias("_mean_x"),
            F.avg(y).alias("_mean_y"),
        )
        .drop(*unit_cols)
    )
    dx = F.col(x) - F.col("_mean_x")
    dy = F.col(y) - F.col("_mean_y")
    sum_terms = {
        "x": dx,
        "y": dy,
        "xx": dx * dx,
        "xy": dx * dy,
        "raw_xx": F.col(x) * F.col(x),
    }
    per_date = (
        units.select("*", F.posexplode("points"))
        .select(group_col, "_mean_x", "_mean_y", "pos", "col.*")
        .groupBy(group_col, "day")
        .agg(
            F.count("*").alias("n_obs"),
            F.count_if(F.col("pos") == 0).alias("n_units"),
            *[F.sum(term).alias(name) for name, term in sum_terms.items()],
        )
        .toArrow()
        .sort_by("day")
    )

    fits = []
    for group_value in per_date[group_col].unique().to_pylist():
        group_stats = per_date.filter(pc.field(group_col) == group_value).drop_columns(
            group_col
        )
        date_stats = {
            name: group_stats[name].to_numpy() for name in group_stats.column_names
        }
        unit_days = units.filter(F.col(group_col) == group_value).select("points.day")
        counts = (
            int(date_stats["n_obs"].sum()),
            int(date_stats["n_units"].sum()),
            len(group_stats),
        )
        fits.append(
            (
                group_value,
                *counts,
                _estimate_slope(date_stats, unit_days, cells_at_once),
            )
        )
    group_type = dict(df.dtypes)[group_col]
    schema = f"{group_col} {group_type}, n_obs bigint, n_units bigint, n_dates bigint, slope double"
    return create_local_dataframe(df.sparkSession, fits, schema)


def _estimate_slope(
    date_stats: dict[str, np.ndarray], unit_days: DataFrame, max_cells: int
) -> float | None:
    xx = date_stats["xx"].sum()
    if xx <= _ZERO_VARIANCE_TOLERANCE * date_stats["raw_xx"].sum():
        return None
    days = date_stats["day"]
    counts = date_stats["n_obs"]
    matrix = _date_cooccurrence_matrix(unit_days, days, max_cells)
    matrix *= -1
    matrix[np.diag_indices(len(days))] += counts
    date_effects = _solve_conjugate_gradient(
        matrix, date_stats["x"], counts, _CONVERGENCE_TOLERANCE * xx
    )
    residual_xx = xx - date_effects @ date_stats["x"]
    if residual_xx <= _COLLINEARITY_TOLERANCE * xx:
        return None
    return float(
        (date_stats["xy"].sum() - date_effects @ date_stats["y"]) / residual_xx
    )


def _date_cooccurrence_matrix(
    unit_days: DataFrame, days: np.ndarray, max_cells: int
) -> np.ndarray:
    """Sum ``p p' / sum(p)`` over all units, where ``p`` is the indicator vector of a unit's days.

    The matrix is computed in row blocks that fit in memory. Each task iterates over its units
    once per block.
    """
    block_size = max_cells // len(days) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            (block_start, batch.filter(pc.field("top") == block_start)["day"])
            for batch in slice_batches(batches, block_size)
            for block_start in batch["top"].unique().to_pylist()
        )
        for block_start, block_chunks in groupby(chunks, itemgetter(0)):
            row_indices = np.arange(
                block_start, min(block_start + block_size, len(days))
            )
            block_sum = np.zeros((len(row_indices), len(days)))
            for _, units in block_chunks:
                indicators = np.zeros((len(units), len(days)))
                indicators[
                    units.value_parent_indices(), days.searchsorted(units.flatten())
                ] = 1
                block_sum += (
                    indicators[:, row_indices].T / indicators.sum(1)
                ) @ indicators
            yield pa.record_batch(
                [row_indices, pa.array(list(block_sum))], ["at", "row"]
            )

    matrix_rows = (
        unit_days.withColumn(
            "top", F.expr(f"explode(sequence(0, {len(days) - 1}, {block_size}))")
        )
        .sortWithinPartitions("top")
        .mapInArrow(compute_partial_sums, "at bigint, row array<double>")
        .groupBy("at")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row"))
        .toArrow()
    )
    return np.stack(matrix_rows.sort_by("at")["row"].to_numpy())


def _solve_conjugate_gradient(
    matrix: np.ndarray, rhs: np.ndarray, diagonal: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system with ``diagonal`` as the preconditioner."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    norm_sq = residual @ direction
    for _ in range(10 * len(rhs) + 100):
        if norm_sq <= tolerance:
            return solution
        matvec = matrix @ direction
        step = norm_sq / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the date effects did not converge")
