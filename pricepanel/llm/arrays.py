"""NumPy utilities for processing a task's texts in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 18

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices holding about ``n_bytes`` of text each. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // n_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], n_bytes)
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply, result_type)("text")


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the final end offset.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def lowercase_texts(texts: pa.Array) -> pa.Array:
    """Convert texts to Unicode lowercase. Invalid UTF-8 bytes become replacement characters."""
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pc.utf8_lower(pa.array([text.decode(errors="replace") for text in raw]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts, dtype=np.int64) - counts
    return group_idx, np.arange(len(group_idx)) - starts[group_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def keep_first_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Shift out all but the first ``n_bytes`` (at least 1) of each ``sliding_uint64`` value."""
    return values << (8 * np.maximum(8 - n_bytes, 0)).astype(np.uint64)
