"""64-bit SimHash fingerprints of sliding word windows, with Hamming distance search."""

from __future__ import annotations

import numpy as np

from pricepanel.llm.arrays import GOLDEN_GAMMA, mix64, expand_counts

N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16

_ENTRIES_PER_BATCH = 1 << 18


class SlidingSimHash:
    """SimHash fingerprints for all windows of a word sequence, using word bigrams as features.

    Prefix sums of the bigram hash bits give any window's bit counts with one subtraction. The sums
    may overflow, as long as a counter can hold the count for the longest window, ``max_words``.
    """

    def __init__(self, word_hashes: np.ndarray, max_words: int) -> None:
        bigram_hashes = mix64(word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:])
        self._words = word_hashes
        self._counter = np.min_scalar_type(max_words)
        bits = np.zeros((len(bigram_hashes) + 1, 64), self._counter)
        bits[1:] = np.unpackbits(bigram_hashes.view(np.uint8)).reshape(-1, 64)
        # Several counters are packed into each uint64; carries between them cancel on subtraction.
        self._sums = np.cumsum(bits.view(np.uint64), 0)

    def fingerprints(self, n_words: int) -> np.ndarray:
        """Return the fingerprint of each ``n_words`` window. A single word uses its own hash."""
        if n_words == 1:
            return self._words
        n_bigrams = n_words - 1
        bit_counts = (self._sums[n_bigrams:] - self._sums[:-n_bigrams]).view(
            self._counter
        )
        return np.packbits(bit_counts.ravel() > n_bigrams // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits in
    one of their four blocks. Each fingerprint is indexed by all four blocks, and a query probes
    every block value within that distance of its own, so it finds every match within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.arange(_BLOCK_VALUES)
        self._flips = flip_masks[np.bitwise_count(flip_masks) <= radius // N_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_sizes = np.bincount(block, minlength=_BLOCK_VALUES)
            starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
            self._tables.append(
                (bucket_sizes > 0, starts, np.argsort(block).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query, indexed fingerprint) pairs within the radius.

        A pair is returned once for each block that matches it.
        """
        matches = [np.zeros((2, 0), np.int64)]
        entries_per_query = len(self._flips) * (
            len(self._fingerprints) // _BLOCK_VALUES + 1
        )
        batch_size = _ENTRIES_PER_BATCH // entries_per_query + 1
        for block, (occupied, starts, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            for batch_start in range(0, len(queries), batch_size):
                buckets = (
                    block[batch_start : batch_start + batch_size, None] ^ self._flips
                ).ravel()
                hits = np.flatnonzero(occupied.take(buckets))
                bucket_starts = starts[buckets[hits]]
                hit, offset = expand_counts(starts[buckets[hits] + 1] - bucket_starts)
                query = hits[hit] // len(self._flips) + batch_start
                entry = entries[bucket_starts[hit] + offset]
                distance = np.bitwise_count(
                    queries[query] ^ self._fingerprints.take(entry)
                )
                within_radius = np.flatnonzero(distance <= self._radius)
                matches.append(np.stack([query[within_radius], entry[within_radius]]))
        return tuple(np.concatenate(matches, 1))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
