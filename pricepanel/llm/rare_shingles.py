"""Regroup sets from oversized buckets by their rarest shingles without losing any similar pair.

This is positional prefix filtering (Xiao et al., 2008). Under a global shingle ordering, the first
shingle that two similar sets share must be in the prefix of both, since all other shared shingles
follow it. This holds for any ordering, and sorting rare shingles first keeps the groups small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import iter_text_chunks, expand_counts
from pricepanel.llm.frames import keep, with_group_aggregates
from pricepanel.llm.shingles import ShingleSimilarity

# Shingles are counted in a fixed-size table indexed by the high bits of their hashes.
_COUNTER_BITS = 22
_SLICE_BITS = 16


def group_by_rare_shingles(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Assign ``sets`` (``node``, ``text``) to groups so that every similar pair shares a group.

    Each row has a ``group``, a ``node``, its ``size``, and its ``reach``: the size of the largest
    set it can be similar to if this is their first shared shingle. The ``leader`` is the member
    with the fewest rarer shingles, and therefore the most likely to be similar to the others.
    """
    counters = _count_shingles(sets, similarity)
    numerator, denominator = similarity.ratio

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            hashed_sets = similarity.hashed_sets(batch["text"])
            sizes = np.array([len(s) for s in hashed_sets])
            hashes = np.concatenate(hashed_sets)
            row, rank = expand_counts(sizes)
            counts = counters[hashes >> 64 - _COUNTER_BITS]
            order = np.lexsort((counts, row))
            size, remaining = sizes[row], sizes[row] - rank
            idx = np.flatnonzero(
                (denominator * remaining >= numerator * size) & (counts[order] > 1)
            )
            reach = remaining[idx] * (numerator + denominator) // numerator - size[idx]
            group = hashes[order[idx]].view(np.int64)
            node = batch["node"].take(row[idx])
            yield pa.record_batch([group, node, rank[idx], size[idx], reach], columns)

    columns = ["group", "node", "place", "size", "reach"]
    members = with_group_aggregates(
        keep(
            sets.mapInArrow(
                emit_prefixes, ", ".join(f"{name} long" for name in columns)
            )
        ),
        "group",
        ["node"],
        n=F.count("*"),
        leader=F.min(F.struct("place", "node"))["node"],
        # The smaller set of a similar pair always has reach >= size.
        least_size=F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))),
        most_reach=F.max("reach"),
        having="n > 1",
    )
    candidates = members.filter("reach >= least_size AND size <= most_reach")
    return keep(candidates.select("group", "node", "size", "reach", "leader"))


def _count_shingles(sets: DataFrame, similarity: ShingleSimilarity) -> np.ndarray:
    """Return the number of shingles, across all sets, that hash to each counter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << _COUNTER_BITS, np.int32)
        for batch in iter_text_chunks(batches):
            hashes = np.concatenate(similarity.hashed_sets(batch["text"]))
            np.add.at(
                counters, (hashes >> 64 - _COUNTER_BITS).view(np.int64), np.int32(1)
            )
        yield _to_sparse_batch(counters)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_batch(_to_dense_counts(batches))

    schema = "slice long, counters array<long>, counts array<long>"
    partial_counts = sets.select("text").mapInArrow(count_partition, schema)
    totals = _to_dense_counts(
        partial_counts.repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )
    return totals.astype(np.float32)


def _to_sparse_batch(counts: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(counts)
    slices, slice_starts = np.unique(nonzero >> _SLICE_BITS, return_index=True)
    offsets = np.append(slice_starts, len(nonzero))
    lists = [
        pa.ListArray.from_arrays(offsets, v.astype(np.int64))
        for v in (nonzero, counts[nonzero])
    ]
    return pa.record_batch([slices, *lists], ["slice", "counters", "counts"])


def _to_dense_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            *(batch[name].flatten().to_numpy() for name in ("counters", "counts")),
        )
    return counts
