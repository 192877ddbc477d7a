"""Cogroup two DataFrames by key into tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import cpu_bound_task_count

TILE_ROWS = 2048

# A single row count for both sides, or a (left, right) pair of row counts.
RowsPerSide = float | tuple[int, int]


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: RowsPerSide,
    most_rows: RowsPerSide = math.inf,
) -> DataFrame:
    """Return one row per tile, with each side's non-key columns in arrays ``lefts`` and ``rights``.

    Each pair of left and right rows with equal keys appears in exactly one tile. If a key has more
    than ``tile_rows`` rows on one side, they are hashed into slices of about that size. Each slice
    is paired with every slice of the other side, so a skewed key becomes many small units of work.

    Rows must be distinct within each side. ``most_rows`` is a known upper bound on the rows per key
    on either side; if that many fit in one tile, the per-key count is skipped.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(*keys, F.struct(*value_cols).alias(alias))

    union_df = pack_values(left, "l").unionByName(
        pack_values(right, "r"), allowMissingColumns=True
    )
    tile_keys = list(keys)
    if any(
        max_rows > size
        for max_rows, size in zip(_as_side_pair(most_rows), _as_side_pair(tile_rows))
    ):
        tile_keys += ["l_slice", "r_slice"]
        union_df = _slice_and_replicate(union_df, keys, *_as_side_pair(tile_rows))
        union_df = union_df.repartition(
            cpu_bound_task_count(left.sparkSession), *tile_keys
        )
    return (
        union_df.groupBy(*tile_keys)
        .agg(F.collect_list("l").alias("lefts"), F.collect_list("r").alias("rights"))
        .filter("size(lefts) > 0 AND size(rights) > 0")
        .select(*keys, "lefts", "rights")
    )


def _as_side_pair(n_rows: RowsPerSide) -> tuple[float, float]:
    return n_rows if isinstance(n_rows, tuple) else (n_rows, n_rows)


def _slice_and_replicate(
    union_df: DataFrame, keys: Sequence[str], left_rows: int, right_rows: int
) -> DataFrame:
    """Hash each row into a slice of its own side and replicate it across the other side's."""
    skewed_keys = (
        union_df.groupBy(*keys)
        .agg(
            F.ceil(F.count("l") / left_rows).alias("l_slices"),
            F.ceil(F.count("r") / right_rows).alias("r_slices"),
        )
        .filter("l_slices > 1 OR r_slices > 1")
    )
    return (
        Lookup.of(skewed_keys)
        .join(union_df, keys)
        .fillna(1, ["l_slices", "r_slices"])
        .filter("l_slices > 0 AND r_slices > 0")
        .selectExpr(
            "*", "explode(sequence(0, nvl2(l, r_slices, l_slices) - 1)) AS other_slice"
        )
        .selectExpr(
            *keys,
            "nvl2(l, pmod(xxhash64(l), l_slices), other_slice) AS l_slice",
            "nvl2(r, pmod(xxhash64(r), r_slices), other_slice) AS r_slice",
            "l",
            "r",
        )
    )
