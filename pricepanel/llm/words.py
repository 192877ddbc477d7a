"""Vectorized tokenization into hashed words and word n-grams, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricepanel.llm.arrays import (
    GOLDEN_GAMMA,
    concat_texts,
    sliding_uint64,
    keep_first_bytes,
    lowercase_texts,
    mix64,
    expand_counts,
)

_SPACE, _LETTER, _SYMBOL = 0, 1, 2

_BYTE_CLASS_TABLE = bytes(
    _LETTER if byte > 127 or chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE
    for byte in range(256)
)
_WHITESPACE_CLASS_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else _LETTER for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order. Token ``i`` is ``data[start[i]:end[i]]``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    is_symbol: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    n_per_row: np.ndarray

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric runs."""
        return cls.split(lowercase_texts(texts), symbols=False)

    @classmethod
    def split(cls, texts: pa.Array, symbols: bool) -> TokenizedTexts:
        """Tokenize into alphanumeric runs, preserving case, and optionally runs of symbols."""
        data, offsets = concat_texts(texts)
        return cls._of_kinds(data, offsets, _classify_bytes(data), symbols)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing only A-Z."""
        data, offsets = concat_texts(texts)
        byte_classes = np.frombuffer(data.translate(_WHITESPACE_CLASS_TABLE), np.uint8)
        return cls._of_kinds(data.lower(), offsets, byte_classes, symbols=False)

    @classmethod
    def _of_kinds(
        cls, data: bytes, offsets: np.ndarray, byte_classes: np.ndarray, symbols: bool
    ) -> TokenizedTexts:
        boundaries, run_classes = _find_byte_runs(byte_classes, offsets)
        token_runs = np.flatnonzero(
            run_classes != _SPACE if symbols else run_classes == _LETTER
        )
        start = boundaries[token_runs]
        end = boundaries[token_runs + 1]
        n_per_row = np.diff(np.searchsorted(start, offsets))
        row = np.repeat(np.arange(len(n_per_row)), n_per_row)
        hashes = _hash_spans(data, start, end)
        return cls(
            data, start, end, run_classes[token_runs] == _SYMBOL, hashes, row, n_per_row
        )

    def spelled(self, first: int, stop: int) -> list[bytes]:
        """Return the bytes of each token from index ``first`` up to ``stop`` (exclusive)."""
        bounds = zip(self.start[first:stop].tolist(), self.end[first:stop].tolist())
        return [self.data[start:end] for start, end in bounds]


def hash_ngrams(
    hashes: np.ndarray, row_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word n-gram that doesn't cross a row boundary."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_ngrams]
    for offset in range(1, n):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_ngrams]
    same_row = row_ids[:n_ngrams] == row_ids[n - 1 :]
    return mix64(combined[same_row]), row_ids[:n_ngrams][same_row]


def short_word_padding_offsets(
    data: bytes, offsets: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return each word's end offset, repeated once per byte needed to pad it to ``n_bytes``.

    ``data`` and ``offsets`` come from ``concat_texts``. A word is an alphanumeric run, or a run of
    symbols that isn't adjacent to a letter or digit.
    """
    boundaries, run_classes = _find_byte_runs(_classify_bytes(data), offsets)
    is_adjacent = np.zeros(len(boundaries), bool)
    is_adjacent[1:-1] = (run_classes[:-1] != _SPACE) & (run_classes[1:] != _SPACE)
    is_adjacent[np.searchsorted(boundaries, offsets)] = False
    is_word = (run_classes == _LETTER) | (run_classes == _SYMBOL) & ~is_adjacent[
        :-1
    ] & ~is_adjacent[1:]
    return np.repeat(
        boundaries[1:], np.maximum(n_bytes - np.diff(boundaries), 0) * is_word
    )


def _find_byte_runs(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries and class of each run of same-class bytes within a text."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, byte_classes[boundaries[:-1]]


def _classify_bytes(data: bytes) -> np.ndarray:
    """Classify each byte as a space, letter or symbol.

    Non-ASCII characters count as letters, except U+0080-00BF, U+2000-203F and U+3000-303F.
    """
    byte_classes = np.frombuffer(
        bytearray(data.translate(_BYTE_CLASS_TABLE) + bytes(2)), np.uint8
    )
    raw = np.frombuffer(data + bytes(2), np.uint8)
    two_byte = np.flatnonzero(raw == 0xC2)
    three_byte = np.flatnonzero(raw | 1 == 0xE3)
    three_byte = three_byte[raw[three_byte + 1] == 0x80]
    byte_classes[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = _SYMBOL
    return byte_classes[: len(data)]


def _hash_spans(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    chunks, length = sliding_uint64(data), end - start
    hashes = mix64(
        mix64(keep_first_bytes(chunks[start], length)) + length.view(np.uint64)
    )
    long_spans = np.flatnonzero(length > 8)
    span_idx, chunk_idx = expand_counts((length[long_spans] - 1) >> 3)
    span_idx = long_spans[span_idx]
    byte_offset = 8 * chunk_idx + 8
    tail_chunks = keep_first_bytes(
        chunks[start[span_idx] + byte_offset], length[span_idx] - byte_offset
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(tail_chunks + byte_offset.astype(np.uint64) * GOLDEN_GAMMA),
    )
    hashes[long_spans] = mix64(hashes[long_spans])
    return hashes
