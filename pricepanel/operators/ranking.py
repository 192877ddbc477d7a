"""Skew-tolerant ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, so a skewed group
    is never shuffled in full. ``order_by`` should leave no ties.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def first_per_group_by_id(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, id_col: str
) -> DataFrame:
    """Deduplicate like ``first_per_group``, for rows too wide to shuffle with few duplicates.

    Ranks on the key columns only, then anti-joins the duplicates on ``id_col``, which must be unique.
    """
    first_ids = first_per_group(df, group_cols, order_by).select(id_col)
    duplicate_ids = df.select(id_col).join(first_ids, id_col, "left_anti")
    return Lookup.of(duplicate_ids).join(df, [id_col], "left_anti", even=True)


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number all rows of each group from 1, in the bigint column ``output_col``.

    A window would sort a whole group in one task. This range-partitions the rows evenly instead,
    which splits skewed groups and even runs of equal rows. Each partition numbers its own rows,
    and only the per-partition counts are combined to compute the offsets.
    """
    # Groups only need to be contiguous, and comparing hashes is usually faster than strings.
    sort_key = ["_hash", *group_cols, *order_by]
    partitioned = checkpoint(
        df.withColumns(
            {"_hash": F.xxhash64(*group_cols), "_source": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_key, "_source")
        .sortWithinPartitions(*sort_key)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    range_key = [*group_cols, "_range"]
    running_count = F.sum("_n_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(F.count("*").alias("_n_rows"), F.max("_position").alias("_last"))
        .select(*range_key, (running_count - F.col("_last")).alias("_offset"))
    )
    with_offsets = Lookup.of(offsets).join(
        partitioned, range_key, "inner", nulls_match=True
    )
    return with_offsets.select(
        *df.columns, F.expr("_position + _offset").alias(output_col)
    )
