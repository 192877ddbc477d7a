"""Jaro-Winkler similarity (Jaro 1989, Winkler 1990), which Spark has no built-in for.

Strings are compared by code point, without normalization. Scoring is vectorized over each Arrow
batch: the loops below iterate over character positions, never over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Winkler prefix boost: the weight per common prefix character, the maximum prefix length, and
# the Jaro similarity above which the boost applies.
PREFIX_WEIGHT = 0.1
MAX_PREFIX_LENGTH = 4
BOOST_THRESHOLD = 0.7

# Scores that agree to this many decimal places are treated as equal.
SCORE_DECIMALS = 9

_CHARS_PER_BATCH = 1 << 19


class CodePointBatch:
    """A batch of strings stored as a flat array of code points. Nulls become empty strings."""

    def __init__(self, column: pa.Array):
        texts = column.fill_null("").to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")

    def padded(self, index: np.ndarray, width: int, fill_value: int) -> np.ndarray:
        """Return the selected strings as the rows of a matrix padded to ``width`` columns."""
        positions = np.arange(width)
        in_bounds = positions < self.lengths[index, None]
        matrix = np.full(in_bounds.shape, fill_value, np.int32)
        matrix[in_bounds] = self.codes[
            (self.starts[index, None] + positions)[in_bounds]
        ]
        return matrix


def score_pairs(
    left: CodePointBatch,
    left_index: np.ndarray,
    right: CodePointBatch,
    right_index: np.ndarray,
) -> np.ndarray:
    """Score string ``left_index[i]`` of ``left`` against ``right_index[i]`` of ``right``."""
    scores = np.zeros(len(left_index))
    half_lengths = np.maximum(left.lengths[left_index], right.lengths[right_index]) // 2
    for half_length in np.unique(half_lengths):
        bucket_indices = np.flatnonzero(half_lengths == half_length)
        width = 2 * half_length + 1
        batch_size = _CHARS_PER_BATCH // width + 1
        for start in range(0, len(bucket_indices), batch_size):
            pair_indices = bucket_indices[start : start + batch_size]
            scores[pair_indices] = _score_padded_rows(
                left.padded(left_index[pair_indices], width, -1),
                right.padded(right_index[pair_indices], width, -2),
                reach=max(0, half_length - 1),
            )
    return scores


def _score_padded_rows(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """Score ``a`` against ``b`` row by row. Each is padded with a different negative sentinel."""
    rows = np.arange(len(a))
    a_length = (a >= 0).sum(1)
    b_length = (b >= 0).sum(1)
    a_matched = np.zeros(a.shape, bool)
    b_unmatched = b.copy()
    for position in range(a_length.max()):
        window_start = max(0, position - reach)
        is_equal = (
            b_unmatched[:, window_start : position + reach + 1] == a[:, position, None]
        )
        first_match = is_equal.argmax(1)
        has_match = a_matched[:, position] = is_equal[rows, first_match]
        b_unmatched[rows[has_match], window_start + first_match[has_match]] = -2

    matches = a_matched.sum(1)
    out_of_order = a[a_matched] != b[b_unmatched != b]
    transpositions = (
        np.bincount(np.repeat(rows, matches)[out_of_order], minlength=len(a)) // 2
    )
    jaro = (
        matches / np.maximum(a_length, 1)
        + matches / np.maximum(b_length, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3
    prefix_length = (
        (a[:, :MAX_PREFIX_LENGTH] == b[:, :MAX_PREFIX_LENGTH]).cumprod(1).sum(1)
    )
    should_boost = jaro.round(SCORE_DECIMALS) > BOOST_THRESHOLD
    return jaro + should_boost * (PREFIX_WEIGHT * prefix_length * (1 - jaro))


def _score_arrow_arrays(left: pa.Array, right: pa.Array) -> pa.Array:
    index = np.arange(len(left))
    null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
    return pa.array(
        score_pairs(CodePointBatch(left), index, CodePointBatch(right), index),
        mask=null_mask,
    )


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Return the similarity from 0 to 1; null if either string is null, 0 if either is empty."""
    return F.arrow_udf(_score_arrow_arrays, "double")(left, right)


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise before ranking or thresholding."""
    return F.round(score, SCORE_DECIMALS)
