"""Measure how a cleaning pipeline's filters overlap and what each removes under every ordering.

The number of rows a filter removes depends on the filters before it. However, a document's outcome
under any ordering is determined by its *mask*, the set of filters it fails. Texts are therefore
evaluated once and aggregated to a count per part and mask, and all orderings are computed from that
small table.

Represent a mask as cost 0 for each filter it fails and infinity otherwise, and an ordering as the
position of each filter. The min-plus product of the two matrices gives the step at which each mask
is removed in each ordering. Scatter-adding the mask counts over those steps gives all the metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.frames import keep, with_group_aggregates
from pricepanel.runtime import repartition_payloads

# A part has up to 2 ** MAX_FILTERS masks, which must fit in a single task.
MAX_FILTERS = 16

# Above this, there are too many permutations to enumerate and the caller must pass ``orders``.
MAX_PERMUTED_FILTERS = 8

_CELLS_PER_BATCH = 1 << 22

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def compute_text_statistics(
    docs: DataFrame, symbol_pattern: str = r"[#$%&*|]"
) -> DataFrame:
    """Compute the per-document statistics used by simple filters, dropping the text itself.

    Returns ``doc_id``, ``source``, ``n_words``, ``n_distinct_words``, ``n_code_points``,
    ``n_capitals`` (A-Z), ``has_symbol`` (matches ``symbol_pattern``) and ``is_copy`` (any document
    with a smaller id has the same text, compared by SHA-256). Words are case-sensitive and split on
    ASCII whitespace. Texts are never truncated, and null text is treated as empty. Null ids sort
    last, and a repeated row is not flagged as a copy of itself. Other columns are ignored.
    """
    text = F.ifnull("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tokenized = repartition_payloads(
        docs.select("doc_id", "source", "text")
    ).withColumn("words", words)
    stats = tokenized.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.length(text).cast("long").alias("n_code_points"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        text.rlike(symbol_pattern).alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    with_first_id = with_group_aggregates(
        keep(stats), "digest", ["row"], first_id=F.min("doc_id")
    )
    is_copy = F.expr("NOT doc_id <=> first_id")
    return with_first_id.withColumn("is_copy", is_copy).drop(
        "digest", "row", "first_id"
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return counts per ``part``, ``filter_order`` and ``step`` (1-based), including zero counts.

    Within a part, ``kept`` counts the rows remaining after the step and ``removed`` those dropped
    by it. ``redundant`` counts rows that fail the step's ``filter`` but were dropped earlier, and
    ``unique_fails`` those that fail only this filter. ``shapley`` is the filter's ``removed`` summed
    over all orderings; divide by the number of orderings to get its Shapley value.

    A null condition counts as a pass, a null weight as 0, and a null part forms its own group.
    Duplicate rows are each counted, empty input gives no parts, and no column name is reserved.

    Args:
        fail_conditions: maps each filter name to a condition that is true for rows that fail it.
        part: expression to group the counts by; by default there is one part, the empty string.
        losses: maps extra output columns to integer or boolean weights summed over removed rows.
        orders: permutations of the filter names, applied left to right; defaults to all of them.
    """
    names, losses = list(fail_conditions), losses or {}
    order_indices = _orders_to_indices(names, orders)
    bits = (
        F.when(failed, 1 << i).otherwise(0)
        for i, failed in enumerate(fail_conditions.values())
    )
    weights = [
        F.ifnull(F.sum(weight.cast("long")), F.lit(0)) for weight in losses.values()
    ]
    part = F.lit("") if part is None else part.cast("string")
    masks = df.groupBy(part.alias("part"), sum(bits).alias("mask")).agg(
        F.array(F.count("*"), *weights).alias("weights")
    )
    metric_cols = [*_COUNT_COLUMNS, *losses, "shapley"]

    def audit_part(group: pa.Table) -> pa.Table:
        weights = (
            group["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        metrics = compute_step_counts(group["mask"].to_numpy(), weights, order_indices)
        order, step = np.divmod(
            np.arange(order_indices.size, dtype=np.int32), len(names)
        )
        filters = pa.array(names).take(order_indices.ravel())
        filter_orders = pa.ListArray.from_arrays(
            np.arange(0, order_indices.size + 1, len(names)), filters
        )
        keys = [
            group["part"].take(order * 0),
            filter_orders.take(order),
            step + 1,
            filters,
        ]
        return pa.table(
            [*keys, *metrics], ["part", "filter_order", "step", "filter", *metric_cols]
        )

    key_schema = "part string, filter_order array<string>, step int, filter string"
    schema = ", ".join([key_schema, *(f"`{name}` long" for name in metric_cols)])
    return masks.groupBy("part").applyInArrow(audit_part, schema)


def compute_step_counts(
    masks: np.ndarray, weights: np.ndarray, order_indices: np.ndarray
) -> list[np.ndarray]:
    """Compute one part's ``audit_filters`` columns from ``kept`` onwards, by ordering then step.

    ``weights`` has one row per mask: its row count followed by its losses. ``order_indices`` has
    one row per ordering: the index of the filter applied at each step.
    """
    n_orders, n_filters = order_indices.shape
    failed = masks[:, None] >> np.arange(n_filters) & 1
    positions = order_indices.argsort(1)
    # Step `n_filters` is a sentinel for infinity and collects the masks that no filter removes.
    step_totals = np.zeros((n_orders, n_filters + 1, weights.shape[1]), np.int64)
    batch_size = _CELLS_PER_BATCH // failed.size + 1
    for start in range(0, n_orders, batch_size):
        batch = np.arange(start, min(start + batch_size, n_orders))
        steps = _min_plus_product(positions[batch], (1 - failed.T) * n_filters)
        np.add.at(step_totals, (batch[:, None], steps), weights)

    n_rows = weights[:, 0]
    removed, *losses = np.moveaxis(step_totals[:, :-1], 2, 0)
    total_fails = n_rows @ failed
    unique_fails = (n_rows * (failed.sum(1) == 1)) @ failed
    shapley = np.take_along_axis(removed, positions, 1).sum(0)
    kept = n_rows.sum() - removed.cumsum(1)
    metrics = [
        kept,
        removed,
        total_fails[order_indices] - removed,
        unique_fails[order_indices],
        *losses,
    ]
    return [metric.ravel() for metric in (*metrics, shapley[order_indices])]


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).min(1)


def _orders_to_indices(
    names: list[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    if not 1 <= len(names) <= (MAX_FILTERS if orders else MAX_PERMUTED_FILTERS):
        raise ValueError(
            f"give 1 to {MAX_PERMUTED_FILTERS} filters, or up to {MAX_FILTERS} with orders"
        )
    orders = orders or list(permutations(names))
    if any(sorted(order) != sorted(names) for order in orders):
        raise ValueError("an order must name every filter once")
    return np.array([[names.index(name) for name in order] for order in orders])
