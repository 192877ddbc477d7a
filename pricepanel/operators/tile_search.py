"""Executor-side name matching: find each tile's best pairs without scoring every pair.

A bitmask of a name's characters gives an upper bound on its similarity to any other name, at about
1% of the cost of scoring. Only pairs whose bound reaches the label's minimum score (``floor``) are
scored, highest bounds first, and that minimum is raised as better matches are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.similarity import (
    BOOST_THRESHOLD,
    MAX_PREFIX_LENGTH,
    PREFIX_WEIGHT,
    SCORE_DECIMALS,
    CodePointBatch,
    score_pairs,
)
from pricepanel.operators.graph import merge_components

# A label's pairs are scored in passes, by the gap between their bound and its highest bound.
_BOUND_GAP_THRESHOLDS = (0.0, 0.01, 0.03, 0.06, 0.12, 0.25, np.inf)

# When only connectivity matters, each pass scores every nth pair that is not yet connected.
_STRIDES = (257, 17, 1)

# Allow for rounding error, since bounds are computed in single precision.
_BOUND_TOLERANCE = 1e-5

_BOUND_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20

# Parallel arrays of left row indices, right row indices and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def search_tiles(
    tiles: DataFrame, label_field: str, name_field: str, k: int | None
) -> DataFrame:
    """Return the pairs in each tile whose rounded ``jw`` is at least the left row's ``floor``.

    ``label_field`` and ``name_field`` are the fields to compare. If ``k`` is set, keep only the top
    ``k`` matches per left row and tile, breaking ties by the sort order of the right rows.
    """

    def search(
        labels: TileSide, names: TileSide, min_scores: np.ndarray
    ) -> Iterator[ScoredPairs]:
        for candidates in _iter_candidate_pairs(labels, names, min_scores, k):
            yield _select_best_pairs(labels, names, min_scores, *candidates, k)

    return map_tiles(tiles, label_field, name_field, search)


def map_tiles(
    tiles: DataFrame,
    label_field: str,
    name_field: str,
    search: Callable[..., Iterator[ScoredPairs]],
) -> DataFrame:
    """Apply ``search`` to both sides and the minimum scores; return matched rows with ``jw``."""
    tiles = tiles.withColumn("rights", F.sort_array("rights"))
    keys = tiles.drop("lefts", "rights").columns
    template_df = tiles.selectExpr(
        *keys, "get(lefts, 0) AS l", "get(rights, 0) AS r", "0D AS jw"
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = TileSide(batch["lefts"], label_field)
            names = TileSide(batch["rights"], name_field)
            for left, right, scores in search(
                labels, names, np.array(labels.rows.field("floor"))
            ):
                matched_keys = batch.select(keys).take(labels.tile[left])
                columns = [
                    labels.rows.take(left),
                    names.rows.take(right),
                    pa.array(scores),
                ]
                yield pa.record_batch(
                    [*matched_keys.columns, *columns], [*keys, "l", "r", "jw"]
                )

    return tiles.mapInArrow(match_batches, template_df.schema).select(
        *keys, "l.*", "r.*", "jw"
    )


def link_tiles(tiles: DataFrame, label_field: str, name_field: str) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all ``search_tiles`` pairs.

    Each tile emits fewer edges than it has rows. Pairs that are already connected are not scored,
    and the first pass scores a sparse sample, which is enough to connect most of a large component.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = TileSide(batch["lefts"], label_field)
            names = TileSide(batch["rights"], name_field)
            texts = pa.concat_arrays(
                [labels.rows.field(label_field), names.rows.field(name_field)]
            )
            min_scores = np.array(labels.rows.field("floor"))
            roots = np.arange(len(texts))
            for left, right, _ in _iter_candidate_pairs(
                labels, names, min_scores, None
            ):
                edges = np.stack([left, len(labels.rows) + right])
                for stride in _STRIDES:
                    sample = np.flatnonzero(roots[edges[0]] != roots[edges[1]])[
                        ::stride
                    ]
                    scores = score_pairs(
                        labels, left[sample], names, right[sample]
                    ).round(SCORE_DECIMALS)
                    roots = merge_components(
                        roots, edges[:, sample[scores >= min_scores[left[sample]]]]
                    )
            yield pa.record_batch([texts, texts.take(roots)], ["a", "b"])

    sorted_tiles = tiles.selectExpr(
        "sort_array(lefts) AS lefts", "sort_array(rights) AS rights"
    )
    return sorted_tiles.mapInArrow(build_edges, "a string, b string").filter("a != b")


class TileSide(CodePointBatch):
    """One flattened side of a batch of tiles, with per-string features for the score bound."""

    def __init__(self, tiles: pa.ListArray, field: str):
        self.rows = tiles.flatten()
        super().__init__(self.rows.field(field))
        sizes = np.asarray(tiles.value_lengths())
        self.tile = np.repeat(np.arange(len(tiles)), sizes)
        self.ranges = zip(np.cumsum(sizes) - sizes, np.cumsum(sizes))
        row_indices = np.arange(len(self.rows))
        self.heads = self.padded(row_indices, MAX_PREFIX_LENGTH, 0).T.astype(
            np.uint8, order="C"
        )
        self.weights = (1 / (3 * np.maximum(self.lengths, 1))).astype(np.float32)

        # A character's first occurrence sets a bit in the first mask; repeats use the second mask.
        tokens = np.sort(np.repeat(row_indices, self.lengths) * 64 + self.codes % 64)
        occurrence = np.arange(len(tokens)) - np.searchsorted(tokens, tokens)
        bits = np.uint64(1) << ((tokens + 27 * occurrence) % 64).astype(np.uint64)
        self.masks = np.zeros((2, len(row_indices)), np.uint64)
        np.bitwise_or.at(self.masks, (np.minimum(occurrence, 1), tokens // 64), bits)
        self.unmasked = (self.lengths - np.bitwise_count(self.masks).sum(0)).astype(
            np.float32
        )


def _score_upper_bounds(
    left: TileSide, rows: slice, right: TileSide, columns: slice
) -> np.ndarray:
    """Compute Jaro-Winkler upper bounds, assuming all common characters match in order."""
    shared_bits = np.bitwise_count(
        left.masks[:, rows, None] & right.masks[:, None, columns]
    )
    n_common = np.minimum(left.unmasked[rows, None], right.unmasked[columns])
    n_common += shared_bits[0] + shared_bits[1]
    jaro = n_common * (left.weights[rows, None] + right.weights[columns]) + np.minimum(
        n_common, 1 / 3
    )
    prefix_length = np.zeros(jaro.shape, np.uint8)
    for chars_match in (left.heads[:, rows, None] == right.heads[:, None, columns])[
        ::-1
    ]:
        prefix_length = (prefix_length + 1) * chars_match
    prefix_length *= jaro > BOOST_THRESHOLD - _BOUND_TOLERANCE
    return jaro + np.float32(PREFIX_WEIGHT) * prefix_length * (1 - jaro)


def _iter_candidate_pairs(
    labels: TileSide, names: TileSide, min_scores: np.ndarray, k: int | None
) -> Iterator[list[np.ndarray]]:
    """Yield candidates' left indices, right indices and bounds; no label spans two batches."""
    buffer, n_buffered = [], 0
    for (left_start, left_end), (right_start, right_end) in zip(
        labels.ranges, names.ranges
    ):
        step = _BOUND_BATCH_SIZE // (right_end - right_start) + 1
        for start in range(left_start, left_end, step):
            rows = slice(start, min(start + step, left_end))
            bounds = _score_upper_bounds(
                labels, rows, names, slice(right_start, right_end)
            )
            is_candidate = bounds >= (min_scores[rows, None] - _BOUND_TOLERANCE).astype(
                np.float32
            )
            if k:
                # A name with no common characters scores 0, so it can't outrank the first k names.
                is_candidate[:, k:] &= bounds[:, k:] > 0
            flat_indices = np.flatnonzero(is_candidate)
            left, right = np.divmod(flat_indices, right_end - right_start)
            buffer.append(
                (left + start, right + right_start, bounds.ravel()[flat_indices])
            )
            n_buffered += len(flat_indices)
            if n_buffered >= _PAIR_BATCH_SIZE:
                yield [np.concatenate(arrays) for arrays in zip(*buffer)]
                buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _select_best_pairs(
    labels: TileSide,
    names: TileSide,
    min_scores: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bounds: np.ndarray,
    k: int | None,
) -> ScoredPairs:
    """Return the best pairs' indices and scores. With ``k``, updates ``min_scores`` in place."""
    label_starts = np.flatnonzero(np.diff(left, prepend=-1))
    max_bounds = np.repeat(
        np.maximum.reduceat(bounds, label_starts),
        np.diff(label_starts, append=len(left)),
    )
    bound_gaps = max_bounds - bounds
    scores = np.zeros(len(left))
    pending, best = np.arange(len(left)), np.arange(0)
    for max_gap in _BOUND_GAP_THRESHOLDS if k else _BOUND_GAP_THRESHOLDS[-1:]:
        in_batch = bound_gaps[pending] <= max_gap
        batch = pending[in_batch]
        pending = pending[~in_batch]
        scores[batch] = score_pairs(labels, left[batch], names, right[batch])
        best = np.concatenate(
            [
                best,
                batch[scores[batch].round(SCORE_DECIMALS) >= min_scores[left[batch]]],
            ]
        )
        if k:
            best = best[
                np.lexsort(
                    (right[best], -scores[best].round(SCORE_DECIMALS), left[best])
                )
            ]
            rank = 1 + np.arange(len(best)) - np.searchsorted(left[best], left[best])
            best, kth_best = best[rank <= k], best[rank == k]
            min_scores[left[kth_best]] = scores[kth_best].round(SCORE_DECIMALS)
            pending = pending[
                bounds[pending] >= min_scores[left[pending]] - _BOUND_TOLERANCE
            ]
    return left[best], right[best], scores[best]
