"""Executor-side top-k name search: a best-first traversal of a trie of each tile's names.

A name's path encodes which characters it contains, most selective first, then its length and first
character. Each node stores the union and intersection of its names' characters. These bound the
number of characters that can match a label, and so the score, so one comparison can prune a branch.

The search runs in passes with decreasing thresholds. Each pass scores the names whose upper bound
reaches its threshold. A label is finished once its k-th best score does too, so it never expands a
branch that cannot improve its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions.similarity import (
    BOOST_THRESHOLD,
    PREFIX_WEIGHT,
    SCORE_DECIMALS,
    score_pairs,
)
from pricepanel.operators.tile_search import ScoredPairs, TileSide, map_tiles

_PASS_THRESHOLDS = (0.95, 0.9, 0.85, 0.78, 0.65, 0.0)

_MAX_LEAF_SIZE = 4
_BITS_PER_LEVEL = 2
_NODE_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1 << 17

# Allows for rounding error in scores and their upper bounds.
_FLOAT_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SearchMetrics:
    """Accumulators for the number of upper bounds computed and pairs scored."""

    n_bounded: Accumulator
    n_scored: Accumulator

    @classmethod
    def of(cls, spark: SparkSession) -> SearchMetrics:
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


def search_tries(
    tiles: DataFrame,
    label_col: str,
    name_col: str,
    k: int,
    metrics: SearchMetrics | None,
) -> DataFrame:
    """Return the same rows as ``search_tiles``, at a cost sublinear in the names per tile."""

    def search_batch(
        labels: TileSide, names: TileSide, min_scores: np.ndarray
    ) -> Iterator[ScoredPairs]:
        trie = NameTrie(names)
        yield trie.best(labels, min_scores, k)
        if metrics:
            metrics.n_bounded.add(trie.n_bounded)
            metrics.n_scored.add(trie.n_scored)

    return map_tiles(tiles, label_col, name_col, search_batch)


class NameTrie:
    """The tries for a batch of tiles, stored as arrays indexed by node. Names are the first nodes."""

    def __init__(self, names: TileSide):
        self._names = names
        self.n_bounded = 0
        self.n_scored = 0
        path = [names.tile, *_encode_trie_paths(names), names.lengths, names.heads[0]]
        self._order = np.lexsort(path[::-1])
        n_names = len(self._order)
        levels = [
            np.arange(n_names),
            *_level_offsets([digit[self._order] for digit in path])[::-1],
        ]

        def reduce_by_node(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            values = values[..., self._order]
            return np.concatenate(
                [ufunc.reduceat(values, starts, -1) for starts in levels], -1
            )

        self._any_has = reduce_by_node(np.bitwise_or, names.masks)
        self._all_have = reduce_by_node(np.bitwise_and, names.masks)
        self._heads = reduce_by_node(np.bitwise_or, _prefix_bitmasks(names))
        self._unmasked = reduce_by_node(np.maximum, names.unmasked)
        self._shortest = reduce_by_node(np.minimum, names.lengths)
        self._longest = reduce_by_node(np.maximum, names.lengths)
        self._children = _children(levels)

    def best(self, labels: TileSide, min_scores: np.ndarray, k: int) -> ScoredPairs:
        """Return each label's top ``k`` names in its tile that reach its minimum score.

        Ties are broken by the lowest name index.
        """
        top_pairs = np.zeros(0, int), np.zeros(0, int), np.zeros(0)

        def score_and_merge(label_idx: np.ndarray, name_idx: np.ndarray) -> ScoredPairs:
            self.n_scored += len(label_idx)
            scored = (
                label_idx,
                name_idx,
                score_pairs(labels, label_idx, self._names, name_idx),
            )
            return _top_k_pairs(
                *map(np.concatenate, zip(top_pairs, scored)), min_scores, k
            )

        for prev_threshold, threshold in pairwise((np.inf, *_PASS_THRESHOLDS)):
            for pairs in self._between(labels, min_scores, threshold, prev_threshold):
                top_pairs = score_and_merge(*pairs)
        # Names with no shared characters were never visited. They tie at 0, so take the first k.
        backfill_idx = np.flatnonzero(min_scores <= 0)
        start, stop = np.searchsorted(
            self._names.tile, labels.tile[backfill_idx] + [[0], [1]]
        )
        counts = np.minimum(stop - start, k)
        label_idx = np.repeat(backfill_idx, counts)
        name_idx = _concat_ranges(start, counts)
        is_new = ~np.isin(label_idx << 32 | name_idx, top_pairs[0] << 32 | top_pairs[1])
        return score_and_merge(label_idx[is_new], name_idx[is_new])

    def _between(
        self,
        labels: TileSide,
        min_scores: np.ndarray,
        threshold: float,
        prev_threshold: float,
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate pairs for one pass.

        A candidate's upper bound reaches ``threshold`` and the label's minimum score, but not
        ``prev_threshold``.
        """
        label_idx = np.flatnonzero(min_scores < prev_threshold)
        prefix_masks = _prefix_bitmasks(labels)
        roots = labels.tile[label_idx] + len(self._longest) - self._names.tile[-1] - 1
        stack, batch = [(label_idx, roots)], []
        while stack:
            label_idx, node_idx = stack.pop()
            first_child, n_children = self._children[:, node_idx]
            if n_children.sum() > _NODE_BATCH_SIZE and len(node_idx) > 1:
                stack += zip(np.array_split(label_idx, 2), np.array_split(node_idx, 2))
                continue
            label_idx = np.repeat(label_idx, n_children)
            node_idx = _concat_ranges(first_child, n_children)
            bounds = (
                self._bounds(labels, prefix_masks, label_idx, node_idx)
                + _FLOAT_TOLERANCE
            )
            should_visit = bounds > np.maximum(
                min_scores[label_idx], max(threshold, _FLOAT_TOLERANCE)
            )
            is_name = node_idx < len(self._order)
            should_score = should_visit & is_name & (bounds <= prev_threshold)
            batch.append(
                np.stack([label_idx[should_score], self._order[node_idx[should_score]]])
            )
            if (should_visit := should_visit & ~is_name).any():
                stack.append((label_idx[should_visit], node_idx[should_visit]))
            if not stack or sum(pairs.shape[1] for pairs in batch) > _PAIR_BATCH_SIZE:
                yield np.concatenate(batch, 1)
                batch = []

    def _bounds(
        self,
        labels: TileSide,
        prefix_masks: np.ndarray,
        label_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each label's score against any name under the paired node."""
        self.n_bounded += len(node_idx)
        label_masks = labels.masks.take(label_idx, 1)
        n_shared = np.add(
            *np.bitwise_count(label_masks & self._any_has.take(node_idx, 1))
        )
        n_unmatched = np.add(
            *np.bitwise_count(~label_masks & self._all_have.take(node_idx, 1))
        )
        max_matches = np.minimum(
            n_shared + np.minimum(labels.unmasked[label_idx], self._unmasked[node_idx]),
            self._longest[node_idx] - n_unmatched,
        )
        name_length = np.maximum(max_matches + n_unmatched, self._shortest[node_idx])
        jaro = (
            max_matches / labels.lengths[label_idx].clip(1)
            + max_matches / name_length
            + (max_matches > 0)
        ) / 3
        prefix_length = np.zeros(len(node_idx), np.uint8)
        for overlap in (
            prefix_masks.take(label_idx, 1) & self._heads.take(node_idx, 1)
        )[::-1]:
            prefix_length = (prefix_length + 1) * (overlap > 0)
        return jaro + (jaro > BOOST_THRESHOLD) * (PREFIX_WEIGHT * prefix_length) * (
            1 - jaro
        )


def _top_k_pairs(
    label_idx: np.ndarray,
    name_idx: np.ndarray,
    scores: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> ScoredPairs:
    """Return each label's top ``k`` pairs that reach its minimum score.

    Updates ``min_scores`` in place to the k-th best score of each label that has ``k`` pairs.
    """
    rounded = scores.round(SCORE_DECIMALS)
    selected = np.flatnonzero(rounded >= min_scores[label_idx])
    selected = selected[
        np.lexsort((name_idx[selected], -rounded[selected], label_idx[selected]))
    ]
    rank = (
        1
        + np.arange(len(selected))
        - np.searchsorted(label_idx[selected], label_idx[selected])
    )
    selected, kth_best = selected[rank <= k], selected[rank == k]
    min_scores[label_idx[kth_best]] = rounded[kth_best]
    return label_idx[selected], name_idx[selected], scores[selected]


def _encode_trie_paths(names: TileSide) -> np.ndarray:
    """Pack each name's character-presence bits into one digit per trie level.

    Characters present in closest to half of the names come first.
    """
    bits = np.unpackbits(names.masks.T.copy().view(np.uint8), 1)
    split_bits = np.abs(bits.mean(0) - 0.5).argsort(kind="stable")[:32]
    return np.packbits(bits[:, split_bits].reshape(len(bits), -1, _BITS_PER_LEVEL), 2)[
        ..., 0
    ].T


def _prefix_bitmasks(texts: TileSide) -> np.ndarray:
    return np.uint32(1) << texts.heads % 32


def _level_offsets(path: list[np.ndarray]) -> list[np.ndarray]:
    """Return each level's node start offsets in the sorted names. Small nodes are not split."""
    is_start = np.diff(path[0], prepend=-1) != 0
    levels = [np.flatnonzero(is_start)]
    for digit in path[1:]:
        sizes = np.diff(levels[-1], append=len(digit))
        is_start[1:] |= (digit[1:] != digit[:-1]) & np.repeat(
            sizes > _MAX_LEAF_SIZE, sizes
        )[1:]
        if is_start.sum() > len(sizes):
            levels.append(np.flatnonzero(is_start))
    return levels


def _children(levels: list[np.ndarray]) -> np.ndarray:
    """Return each node's first child and child count, collapsing single-child chains."""
    child_ranges = [np.stack([levels[0], np.ones_like(levels[0])])]
    offset = 0
    for child_starts, parent_starts in zip(levels, levels[1:]):
        first_child = np.searchsorted(child_starts, parent_starts)
        n_children = np.diff(first_child, append=len(child_starts))
        child_ranges.append(
            np.where(
                n_children == 1,
                child_ranges[-1][:, first_child],
                [offset + first_child, n_children],
            )
        )
        offset += len(child_starts)
    return np.concatenate(child_ranges, 1)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )
