"""Partition fingerprints for change detection without a row-by-row comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType


def partition_fingerprints(
    df: DataFrame, partition_column: str
) -> dict[int | None, str]:
    """Compute a content fingerprint for each value of an integer partition column.

    A fingerprint is the row count and the exact sum of the rows' 64-bit hashes, so it is
    independent of row order and file layout but sensitive to duplicates. Hashes are partially
    aggregated before the shuffle.
    """
    if not isinstance(df.schema[partition_column].dataType, IntegralType):
        raise TypeError(f"{partition_column} must hold whole numbers, such as years")
    totals_df = df.groupBy(partition_column).agg(
        F.count("*"), F.sum(_row_hash(df).cast("decimal(28)"))
    )
    return {
        value: f"{n_rows}:{hash_sum}" for value, n_rows, hash_sum in totals_df.collect()
    }


def _row_hash(df: DataFrame) -> Column:
    """Hash every column together with its null flag.

    Spark's hash skips nulls, so it would otherwise miss a value moving between columns.
    """
    hash_inputs = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        is_nested = not isinstance(field.dataType, AtomicType)
        hash_inputs += [column.isNull(), F.to_json(column) if is_nested else column]
    return F.xxhash64(*hash_inputs)
