"""Shared DataFrame helpers: document keys, materialisation, skew handling and sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.runtime import measured, unique_column_name, store, cpu_bound_task_count

# ``doc_id`` alone may be null or duplicated. Rows that match on both columns get the same results.
DOC_KEY = ["doc_id", "text_hash"]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Use about one salt per task, up to this limit. Each group tracks its rows' salts in a bitset.
_MAX_SALTS = 1024


def keep(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and clean up the upstream shuffle files.

    Shuffle cleanup is a session-wide setting, and an explicitly configured value is respected.
    Otherwise it is enabled for this write only: leaving it on would delete shuffle files needed by
    results that are read later or more than once, for example through ``toLocalIterator``.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return store(rows)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)


def materialize_and_count(
    rows: DataFrame, count_col: str = "*"
) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and count them, or the non-nulls in ``count_col``, in the same pass."""
    materialized, metrics = measured(keep, rows, n=F.count(count_col))
    return materialized, metrics["n"]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for each document."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def attach(docs: DataFrame, attributes: DataFrame, how: str = "left") -> DataFrame:
    """Join the non-key columns of ``attributes``, which is unique by ``DOC_KEY``, onto ``docs``."""
    right_id, right_hash, left_hash = (
        unique_column_name(docs, name) for name in ("_id", "_their", "_own")
    )
    docs = docs.drop(*(name for name in attributes.columns if name not in DOC_KEY))
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        F.col(left_hash) == F.col(right_hash)
    )
    return (
        docs.withColumn(left_hash, F.xxhash64("text"))
        .join(
            attributes.withColumnsRenamed(
                {"doc_id": right_id, "text_hash": right_hash}
            ),
            join_condition,
            how,
        )
        .drop(right_id, right_hash, left_hash)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: Sequence[str],
    *,
    having: str = "true",
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, for the groups that satisfy ``having``.

    A window function would send all rows of a hot key to one task. Instead, aggregate map-side
    before the shuffle and join the results back using a salt hashed from the ``salt_by`` columns.
    """
    salted, salt_col, salts_used = _add_salt(rows, salt_by)
    groups = salted.groupBy(key).agg(
        salts_used, *(c.alias(name) for name, c in aggregates.items())
    )
    return _join_salted(salted, groups.filter(having), [key], salt_col, how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the join to handle skewed keys in ``rows``.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys cost no
    more than in a plain join.
    """
    salted, salt_col, salts_used = _add_salt(rows, salt_by)
    lookup_with_salts = salted.groupBy(*keys).agg(salts_used).join(lookup, list(keys))
    return _join_salted(salted, lookup_with_salts, keys, salt_col, how)


def _add_salt(rows: DataFrame, salt_by: Sequence[str]) -> tuple[DataFrame, str, Column]:
    salt_col = unique_column_name(rows, "_salt")
    n_longs = math.ceil(min(cpu_bound_task_count(rows.sparkSession), _MAX_SALTS) / 64)
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(*salt_by), F.lit(64 * n_longs)).cast("int")
    )
    bitset_exprs = (
        f"bit_or(if({salt_col} div 64 = {i}, shiftleft(1L, {salt_col}), 0))"
        for i in range(n_longs)
    )
    return salted, salt_col, F.array(*map(F.expr, bitset_exprs)).alias("_salts_used")


def _join_salted(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_col: str, how: str
) -> DataFrame:
    salts_expr = """flatten(transform(_salts_used, (bits, nth) -> if(bits = 0, array(), filter(
        sequence(64 * nth, 64 * nth + 63), salt -> bit_get(bits, salt % 64) = 1))))"""
    replicated = lookup.withColumn(salt_col, F.explode(F.expr(salts_expr))).drop(
        "_salts_used"
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value between 0 and 1 that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def sample(rows: DataFrame, n_rows: int, *hash_cols: str) -> DataFrame:
    """Sample the ``n_rows`` rows with the lowest hash. Only about twice that many are shuffled."""
    sample_key = uniform(*hash_cols)
    candidates = rows.filter(sample_key < (2 * n_rows + 100) / max(rows.count(), 1))
    return candidates.orderBy(sample_key, *hash_cols).limit(n_rows)


def compute_label_targets(labels: DataFrame, label_col: str) -> DataFrame:
    """Compute ``target`` per ``doc_id`` as the fraction of its non-null labels that are positive."""
    return (
        labels.select(
            "doc_id",
            (F.col(label_col).cast("double") > 0).cast("double").alias("target"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
    )


def sample_labelled_texts(docs: DataFrame, targets: DataFrame, n_ids: int) -> DataFrame:
    """Return the distinct (``text``, ``target``) rows for a sample of up to ``n_ids`` labelled ids.

    ``targets`` is the output of ``compute_label_targets``.
    """
    sampled = sample(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"), n_ids, "doc_id"
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return labelled.select("text", "target").distinct()
