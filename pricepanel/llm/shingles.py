"""Word shingle sets and the Jaccard similarity test for near duplicates."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from pricepanel.llm.arrays import run_start_mask
from pricepanel.llm.words import TokenizedTexts, hash_ngrams


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are near duplicates if their shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are n-grams of
    ``shingle_words`` words; a shorter text is a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding can't drop a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingle set of a text, which must contain at least one word."""
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words)))) or {
            tuple(words)
        }

    def holds(self, a: set, b: set) -> bool:
        """Return whether two shingle sets meet the similarity threshold."""
        numerator, denominator = self.ratio
        n_shared = len(a & b)
        return denominator * n_shared >= numerator * (len(a) + len(b) - n_shared)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, distinct 64-bit hashes."""
        words = TokenizedTexts.between_spaces(texts)
        hashes, row = hash_ngrams(words.hashes, words.row, self.shingle_words)
        sets = np.split(hashes, np.searchsorted(row, np.arange(1, len(texts))))
        ends = np.cumsum(words.n_per_row)
        for i, n_words in enumerate(words.n_per_row.tolist()):
            if 0 < n_words < self.shingle_words:
                word_slice = slice(ends[i] - n_words, ends[i])
                sets[i], _ = hash_ngrams(
                    words.hashes[word_slice], words.row[word_slice], n_words
                )
            sets[i].sort()
        return [hashes[run_start_mask(hashes)] for hashes in sets]
