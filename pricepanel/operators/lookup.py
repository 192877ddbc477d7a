"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from pricepanel.runtime import (
    checkpoint,
    measured,
    unique_column_name,
    cpu_bound_task_count,
)

BROADCAST_BYTES = 64 << 20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000

# Salts are hash-partitioned, so each task needs several for the load to balance.
_SALTS_PER_TASK = 8

# Keys with at most this many rows are too small to cause skew.
_SMALL_TABLE_ROWS = 1000


@dataclass(frozen=True)
class Lookup:
    """A materialized table with a size estimate, reusable across any number of joins.

    Tables up to ``BROADCAST_BYTES`` are broadcast, so the other side is never shuffled. For larger
    tables, or if the session disables broadcast joins, both sides are shuffled and hot keys are
    salted to spread their rows across all tasks.
    """

    table: DataFrame
    fits_broadcast: bool
    measures: dict[str, Any]
    counts: DataFrame | None = None

    @classmethod
    def of(
        cls,
        table: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = checkpoint,
        **measures: Column,
    ) -> Lookup:
        """Materialize ``table``, computing its size and any extra ``measures`` in the same pass."""
        row_size_sql = " + ".join(
            _width(f"`{field.name}`", field.dataType) for field in table.schema
        )
        n_bytes = F.expr(f"ifnull(sum(16L + {row_size_sql}), 0)")
        table, metrics = measured(materialize, table, n_bytes=n_bytes, **measures)
        threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        fits_broadcast = metrics[
            "n_bytes"
        ] <= BROADCAST_BYTES and not threshold.startswith("-")
        return cls(table, fits_broadcast, metrics)

    @classmethod
    def per_group(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        having: str = "true",
    ) -> Lookup:
        """Build a lookup of ``aggregates`` over ``rows``, grouped by ``keys``, filtered by ``having``.

        Row counts per key are computed in the same pass, so the join needn't scan for hot keys.
        """
        groups = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"), *aggregates)
        # A hot key must be salted even if it has no match in the lookup table.
        lookup = cls.of(groups.filter(f"({having}) OR n_rows > {_SMALL_TABLE_ROWS}"))
        return replace(
            lookup,
            table=lookup.table.filter(having).drop("n_rows"),
            counts=lookup.table,
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return the lookup after a filter or projection, which must not increase its size."""
        return replace(self, table=transform(self.table))

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        where: Column | None = None,
        nulls_match: bool = False,
        even: bool = False,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Equi-join ``rows`` to the table by the ``on`` columns and an optional ``where`` condition.

        Detecting hot keys takes an extra pass over ``rows``. To avoid it, pass precomputed
        ``counts`` with the ``on`` columns and ``n_rows``. They only affect load balancing, so they
        can be approximate. A lookup built with ``per_group`` already has its own counts.
        Set ``even`` to skip salting when the keys cannot be skewed.
        """
        if self.fits_broadcast:
            return _join_on_keys(
                rows, F.broadcast(self.table), on, how, where, nulls_match
            )
        if even:
            return _join_on_keys(
                rows, disable_broadcast(self.table), on, how, where, nulls_match
            )
        salt_col = unique_column_name(rows, "_salt")
        counts = self.counts if counts is None else counts
        key_weights = (
            rows.select(*on, F.lit(1))
            if counts is None
            else counts.select(*on, "n_rows")
        )
        rows, table = _salt_skewed_keys(rows, self.table, key_weights, salt_col)
        return _join_on_keys(
            rows, table, [*on, salt_col], how, where, nulls_match
        ).drop(salt_col)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that holds payloads or data parsed from them.

    Spark estimates the size of such rows from their compressed files, which are many times smaller.
    """
    return rows.hint("merge")


def _width(value: str, kind: DataType) -> str:
    """Return SQL estimating a value's in-memory size in bytes; a literal for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return f"16 + ifnull(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(_width(f"{value}.`{field.name}`", field.dataType) for field in kind),
            ]
        )
    if isinstance(kind, MapType):
        keys_size = _width(f"map_keys({value})", ArrayType(kind.keyType))
        values_size = _width(f"map_values({value})", ArrayType(kind.valueType))
        return f"{keys_size} + {values_size}"
    if not isinstance(kind, ArrayType):
        return "16" if isinstance(kind, DecimalType) else "8"
    element_size = _width("item", kind.elementType)
    if element_size.isdigit():
        return f"24 + {element_size} * ifnull(array_size({value}), 0)"
    return f"24 + ifnull(aggregate({value}, 0, (total, item) -> total + {element_size}), 0)"


def _join_on_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    key_aliases = {key: unique_column_name(rows, f"_lookup_{key}") for key in keys}
    equality_op = "<=>" if nulls_match else "="
    keys_match = F.expr(
        " AND ".join(f"`{key}` {equality_op} `{key_aliases[key]}`" for key in keys)
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _salt_skewed_keys(
    rows: DataFrame, table: DataFrame, key_weights: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each key in proportion to its row count, and replicate its ``table`` rows per salt.

    ``key_weights`` has the key columns, which may be null, followed by a row count. The salt is
    derived from a row's partition ID. This spreads out even exact duplicates and, unlike a random
    salt, stays the same when a task is retried.
    """
    keys = key_weights.columns[:-1]
    count_col = unique_column_name(rows, "_n_rows")
    key_weights = key_weights.toDF(*keys, count_col).filter(F.col(count_col) > 0)
    counts = key_weights.groupBy(*keys).agg(F.sum(count_col).alias(count_col))
    hot_keys, metrics = measured(
        checkpoint,
        counts.orderBy(F.desc(count_col)).limit(_MAX_SALTED_KEYS),
        n_rows=F.sum(count_col),
    )
    rows_per_salt = (metrics["n_rows"] or 1) / (
        _SALTS_PER_TASK * cpu_bound_task_count(rows.sparkSession)
    )
    n_salts = F.ifnull(F.ceil(F.col(count_col) / rows_per_salt), F.lit(1))

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        return (
            _join_on_keys(df, F.broadcast(hot_keys), keys, "left")
            .withColumn(salt_col, value)
            .drop(count_col)
        )

    return (
        add_salt(rows, F.spark_partition_id() % n_salts),
        add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
