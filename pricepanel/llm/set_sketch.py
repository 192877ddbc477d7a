"""SetSketch (Ertl, 2021): mergeable sketches for LSH banding and Jaccard similarity estimation.

Each element draws an exponential random variable for every register. A register stores the minimum,
quantized to the exponentially spaced levels ``BASE ** -k``. The sketch of a union is the
element-wise maximum of the sketches, and two sets agree on a register with probability at least
their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from pricepanel.llm.arrays import mix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_ELEMENTS_PER_BATCH = 256
_SEARCH_STEPS = 20


class SetSketcher:
    """Builds sketches with ``n_registers`` registers from well-mixed 64-bit hashes."""

    def __init__(self, n_registers: int) -> None:
        self._multipliers = _odd_high_bits(
            mix64(np.arange(1, n_registers + 1, dtype=np.uint64))
        )

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of registers per set. An empty set gives all zeros."""
        min_draws = np.full((len(sets), len(self._multipliers)), 2**32 - 1, np.uint32)
        for minima, elements in zip(min_draws, sets):
            elements = _odd_high_bits(elements)[:, None]
            for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
                draws = (
                    elements[start : start + _ELEMENTS_PER_BATCH] * self._multipliers
                )
                np.minimum(minima, draws.min(0), out=minima)
        # The uniform-to-exponential transform is monotonic, so only the minimum is converted.
        exponential = -np.log1p(min_draws / -(2.0**32)) / RATE
        levels = np.floor(1 - np.log(exponential) / np.log(BASE))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def _odd_high_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32) | 1


def estimate_similarity(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the set sizes.

    This is the joint estimator: it uses the number of registers that are higher on each side, not
    just the number that are equal. The log-likelihood is concave, so bisection on its derivative
    finds the maximum.
    """
    n_a, n_b = (a > b).sum(1), (a < b).sum(1)
    n_equal = a.shape[1] - n_a - n_b
    u = size_a / (size_a + size_b)
    v = 1 - u
    low = np.zeros(len(u))
    high = np.minimum(u / v, v / u)
    for _ in range(_SEARCH_STEPS):
        similarity = (low + high) / 2
        term_a = 1 - (u - v * similarity) * (1 - 1 / BASE)
        term_b = 1 - (v - u * similarity) * (1 - 1 / BASE)
        prob_a, prob_b = np.maximum(-np.log([term_a, term_b]) / np.log(BASE), 1e-300)
        equal_term = n_equal / (1 - prob_a - prob_b)
        is_increasing = (
            v / term_a * (equal_term - n_a / prob_a)
            + u / term_b * (equal_term - n_b / prob_b)
            > 0
        )
        low = np.where(is_increasing, similarity, low)
        high = np.where(is_increasing, high, similarity)
    return (low + high) / 2
