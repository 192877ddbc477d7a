"""Sparse suffix array construction using hash-based comparisons.

Prefix sums of a polynomial hash test two substrings for equality in constant time, so a binary
search finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. A vectorised mergesort uses this comparison to sort many groups of suffixes at once. The
result is then verified against the raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pricepanel.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    keep_first_bytes,
    run_start_mask,
    expand_counts,
)

# Takes two arrays of offsets and an array of lengths; returns which byte ranges are equal.
RangeEqualityFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PolynomialHash:
    """Polynomial hash: the sum of ``byte * base ** position`` modulo 2**64, for an odd base."""

    def __init__(self, base: int = int(GOLDEN_GAMMA)) -> None:
        self._bases = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        self._powers = self._bases

    def prefixes(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(sums, scale)``; ``(sums[j] - sums[i]) * scale[i]`` hashes ``data[i:j]``."""
        if self._powers.shape[1] <= len(data):
            self._powers = np.cumprod(
                np.repeat(self._bases, len(data) * 5 // 4 + 1, 1), 1
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * self._powers[0, : len(data)], out=sums[1:]
        )
        return sums, self._powers[1, : len(data) + 1]

    def equality(self, data: bytes) -> RangeEqualityFn:
        """Return a function that compares ranges of ``data`` by hash."""
        sums, scale = self.prefixes(data)
        return lambda a, b, n: (
            (sums[a + n] - sums[a]) * scale[a] == (sums[b + n] - sums[b]) * scale[b]
        )


def make_byte_equality(data: bytes) -> RangeEqualityFn:
    """Return a function that compares ranges of ``data`` exactly, on the raw bytes."""
    chunks = sliding_uint64(data)

    def ranges_equal(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        pair_idx, chunk_idx = expand_counts((n + 7) >> 3)
        offset = 8 * chunk_idx
        differences = keep_first_bytes(
            chunks[a[pair_idx] + offset] ^ chunks[b[pair_idx] + offset],
            n[pair_idx] - offset,
        )
        return np.bincount(pair_idx[differences != 0], minlength=len(n)) == 0

    return ranges_equal


class _Suffixes:
    """Suffix comparator, where suffix ``i`` is ``length[i]`` bytes of ``data`` at ``start[i]``."""

    def __init__(
        self,
        data: bytes,
        start: np.ndarray,
        length: np.ndarray,
        equality_fn: RangeEqualityFn,
    ) -> None:
        self._bytes = np.frombuffer(data + bytes(1), np.uint8)
        self._start = start
        self._length = length
        self._equal = equality_fn

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, using binary search."""
        a, b = self._start[i], self._start[j]
        max_lcp = np.minimum(self._length[i], self._length[j])
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(self._equal(a, b, candidate_lcp), candidate_lcp, lcp)
        return lcp

    def difference(self, i: np.ndarray, j: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative where ``i`` sorts first, zero where they are equal."""
        return self._byte_after(i, lcp) - self._byte_after(j, lcp)

    def _byte_after(self, i: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            offset < self._length[i],
            self._bytes[self._start[i] + offset].astype(np.int16),
            -1,
        )


def sort_suffixes(
    data: bytes,
    start: np.ndarray,
    length: np.ndarray,
    group_ids: np.ndarray,
    hasher: PolynomialHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each run of equal ``group_ids``.

    Each LCP is relative to the previous entry, and is -1 for the first entry of a group. Both
    arrays are correct if adjacent suffixes match on their LCP bytes and the next bytes are in
    order. Otherwise there was a hash collision, and the sort is retried with exact comparisons.
    """
    bytes_equal = make_byte_equality(data)
    non_first_idx = np.flatnonzero(~run_start_mask(group_ids))
    for equality_fn in (hasher.equality(data), bytes_equal):
        suffixes = _Suffixes(data, start, length, equality_fn)
        order = _mergesort(suffixes, group_ids)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        pair_lcp = suffixes.common(previous, current)
        is_ordered = suffixes.difference(previous, current, pair_lcp) <= 0
        if (is_ordered & bytes_equal(start[previous], start[current], pair_lcp)).all():
            break
    lcp = np.full(len(order), -1)
    lcp[non_first_idx] = pair_lcp
    return order, lcp


def _mergesort(suffixes: _Suffixes, group_ids: np.ndarray) -> np.ndarray:
    """Sort each group bottom-up, merging runs by a vectorised binary search of the left run."""
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    _, group_offset = expand_counts(np.diff(group_starts, append=len(group_ids)))
    order = np.arange(len(group_ids))
    width = 1
    while width <= group_offset.max(initial=0):
        right = np.flatnonzero(group_offset & width)
        high = right - group_offset[right] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            i, j = order[middle], order[right[active]]
            sorts_after = suffixes.difference(i, j, suffixes.common(i, j)) <= 0
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # Left entries get odd sort keys; right entries get the even key at their insertion point.
        sort_key = 2 * np.arange(len(order)) + 1
        sort_key[right] = 2 * low
        order = order[np.argsort(sort_key, kind="stable")]
        width *= 2
    return order


def compute_repeat_extents(
    data: bytes,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    group_ids: np.ndarray,
    min_bytes: int,
    hasher: PolynomialHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_bytes`` extend left and right of each anchor.

    Segment ``i`` is ``data[bounds[i]:bounds[i + 1]]`` and is compared with the other segments of
    its group, aligned on their anchors. Segments that match for ``depth`` bytes to the right form
    an interval of the suffix array. Within it, a segment's longest match to the left is with a
    neighbour in the suffix array of the reversed text. Each pass processes one depth per interval
    and splits the interval at that depth, which avoids enumerating all pairs.
    """
    anchors = bounds[:-1] + anchor_offsets
    order, lcp = sort_suffixes(data, anchors, bounds[1:] - anchors, group_ids, hasher)
    left_order, left_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, group_ids, hasher
    )
    left_rank = np.argsort(left_order)
    left_lcp = np.append(left_lcp, -1)
    left, right = np.zeros((2, len(anchors)), np.int64)
    while True:
        has_neighbour = (lcp >= 0) | np.append(lcp[1:] >= 0, False)
        order = order[has_neighbour]
        lcp = lcp[has_neighbour]
        if not len(order):
            return left, right
        is_start = lcp < 0
        interval_ids = np.cumsum(is_start) - 1
        min_lcp = np.minimum.reduceat(
            np.where(is_start, len(data), lcp), np.flatnonzero(is_start)
        )
        depth = min_lcp[interval_ids]
        ranks = np.sort(interval_ids * len(anchors) + left_rank[order]) % len(anchors)
        non_first_idx = np.flatnonzero(~is_start)
        neighbours = np.stack([ranks[non_first_idx - 1], ranks[non_first_idx]], 1)
        left_extent = np.minimum.reduceat(left_lcp, neighbours.ravel() + 1)[::2]
        is_match = left_extent + depth[non_first_idx] >= min_bytes
        for segments in left_order[neighbours[is_match]].T:
            left[segments] = np.maximum(left[segments], left_extent[is_match])
            right[segments] = depth[non_first_idx][is_match]
        lcp = np.where(lcp == depth, -1, lcp)
