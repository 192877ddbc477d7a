"""Exact medians for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint

# True if the `_n` values ending at position `_upto` include one of the group's middle values.
_CONTAINS_MEDIAN_SQL = "_upto > (n_values - 1) div 2 AND _upto - _n <= n_values div 2"


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n_values`` and the exact ``median`` for each group with a non-null value.

    For an even count, the median is the mean of the two middle values.

    Spark's ``median`` collects a group's distinct values in one task. This counts them instead,
    range-partitions them evenly, and scans only the partitions that contain a middle value.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    partitioned = checkpoint(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    median_ranges = (
        partitioned.groupBy(*range_key)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(group_window.orderBy("_range")))
        .withColumn("n_values", F.sum("_n").over(group_window))
        .filter(_CONTAINS_MEDIAN_SQL)
        .selectExpr(*range_key, "_upto - _n AS _before", "n_values")
    )
    running_count = F.sum("_n").over(Window.partitionBy(*range_key).orderBy(value_col))
    return (
        Lookup.of(median_ranges)
        .join(partitioned, range_key, "inner", nulls_match=True, even=True)
        .withColumn("_upto", F.col("_before") + running_count)
        .filter(_CONTAINS_MEDIAN_SQL)
        .groupBy(*group_cols, "n_values")
        .agg(F.avg(value_col).alias("median"))
    )
