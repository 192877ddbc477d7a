"""Exact substring deduplication: remove long repeated byte strings using a sparse suffix array.

1. Each window of ``min_bytes`` selects its minimizer, the k-gram with the smallest hash, as its
   *anchor*. Equal windows select the same anchor. Windows that share an anchor form a *segment*.
2. Segments whose anchor occurs only once can't repeat. The rest are joined to their bytes and
   shuffled by anchor, and `suffix_sort` sorts their suffixes to find the repeats.
3. An anchor with too many segments is salted and sorted in parts. Its distinct segments are then
   split into narrower ones, whose windows share a longer substring that becomes their anchor in
   the next pass. In the worst case a segment is a single window and its own anchor, so no repeat
   is missed.

Hashes only affect how segments are grouped and how fast they sort. Every repeat is verified by
comparing bytes.

To detect passages by word count, tasks pad short words before processing a text. The steps above
then use padded offsets, which are converted back to original offsets when spans are removed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from pricepanel.llm.arrays import (
    CHUNK_BYTES,
    concat_texts,
    run_start_mask,
    iter_text_chunks,
)
from pricepanel.llm.frames import (
    DOC_KEY,
    attach,
    select_keyed_text,
    keep,
    materialize_and_count,
    with_group_aggregates,
)
from pricepanel.llm.suffix_sort import PolynomialHash, compute_repeat_extents
from pricepanel.llm.words import short_word_padding_offsets
from pricepanel.runtime import slice_batches, repartition_payloads

MAX_GROUP_SIZE = 256

_MAX_WORD_BYTES = 64
_NARROWING_FACTOR = 8

# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF

# Each row covers ``length`` bytes of a document from ``start``. A row with a ``key`` is a segment
# whose anchor is at offset ``anchor``. A row with a null ``key`` is a confirmed repeated span.
_SEGMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*DOC_KEY, "key"], pa.int64()),
        **dict.fromkeys(["start", "length", "anchor"], pa.int32()),
        "content": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"spans": _SPANS_TYPE, "kept_bytes": pa.binary(), "kept_text": pa.string()}
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    group_size: int = MAX_GROUP_SIZE,
    word_bytes: int = 1,
) -> DataFrame:
    """Return ``docs`` with ``removed_spans`` and the remainder as ``kept_bytes`` and ``kept_text``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also starts anywhere else
    in the input, in the same document or another, overlapping or not. All occurrences are removed.
    Spans are maximal, sorted, and given as UTF-8 byte offsets ``[start, end)``.

    ``kept_text`` is the human-readable version: partially covered words are kept whole, and removed
    words are replaced by a single space. Only runs of more than 64 bytes without whitespace are
    split, and always at a character boundary.

    Each word counts as at least ``word_bytes`` bytes. With a value of 7, plus the trailing space,
    any repeat of more than 50 words reaches 400 bytes regardless of word length.

    Null and empty texts are unchanged; a null gives empty ``kept_bytes`` and a null ``kept_text``.
    Texts are never truncated, duplicate rows count as repeats, and ids are ignored. There is one
    output row per input row, so empty input gives empty output. ``group_size`` is the maximum
    number of segments per anchor in one task, and doesn't affect the result.
    """
    if not 1 <= word_bytes <= min_bytes or group_size < 2:
        raise ValueError(
            "word_bytes must be from 1 to min_bytes, and group_size at least 2"
        )
    spans_by_doc = _find_repeated_spans(
        docs, min_bytes, group_size, word_bytes
    ).groupBy(*DOC_KEY)
    spans = spans_by_doc.agg(
        F.collect_set(F.array("start", "length")).alias("removed_spans")
    )
    text_bytes = F.col("text").cast("binary")
    removed = F.col("removed_spans")

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _remove_spans(texts, repeats, word_bytes)

    # Otherwise Spark inlines the UDF into each downstream filter, with a Python worker per copy.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return (
        attach(docs, spans)
        .withColumn(
            "removed_spans",
            nondeterministic_udf(F.when(removed.isNotNull(), text_bytes), removed),
        )
        .withColumns(
            {
                "removed_spans": F.ifnull(removed["spans"], F.array()),
                "kept_bytes": F.coalesce(removed["kept_bytes"], text_bytes, F.lit(b"")),
                "kept_text": F.ifnull(removed["kept_text"], "text"),
            }
        )
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, group_size: int, word_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    schema = from_arrow_schema(_SEGMENTS_SCHEMA)
    scan = partial(_scan, min_bytes=min_bytes, word_bytes=word_bytes)
    passes = [
        keep(repartition_payloads(select_keyed_text(docs)).mapInArrow(scan, schema))
    ]
    for level in count(1):
        position_cols = [*DOC_KEY, "start"]
        segments = with_group_aggregates(
            passes[-1].where("key IS NOT NULL"),
            "key",
            position_cols,
            n=F.count("*"),
            having="n > 1",
        )
        segments = segments.withColumn("n_parts", F.ceil(F.col("n") / group_size)).drop(
            "n"
        )
        if level == 1:
            segments = _attach_segment_bytes(segments, docs, word_bytes)
        width = max(min_bytes // _NARROWING_FACTOR**level, 1)
        match = partial(
            _match_segments,
            min_bytes=min_bytes,
            group_size=group_size,
            width=width,
            seed=level,
        )
        salt = F.pmod(F.xxhash64(F.lit(level), *position_cols), "n_parts")
        matched, n_unresolved = materialize_and_count(
            segments.repartition("key", salt)
            .sortWithinPartitions("key")
            .mapInArrow(match, schema),
            "key",
        )
        passes.append(matched)
        if not n_unresolved:
            return reduce(DataFrame.union, passes).where("key IS NULL")


def _rows(
    source: pa.RecordBatch, indices: np.ndarray, **columns: Iterable
) -> pa.RecordBatch:
    """Build ``_SEGMENTS_SCHEMA`` rows for ``source[indices]``. Omitted columns are null."""
    columns |= {name: source[name].take(indices) for name in DOC_KEY}
    all_columns = {
        name: columns.get(name, pa.nulls(len(indices)))
        for name in _SEGMENTS_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(_SEGMENTS_SCHEMA)


def _pad_words(texts: pa.Array, word_bytes: int) -> tuple[bytes, np.ndarray]:
    """Concatenate texts like ``concat_texts``, padding each word to at least ``word_bytes``."""
    data, offsets = concat_texts(texts)
    if word_bytes == 1:
        return data, offsets
    pad_offsets = short_word_padding_offsets(data, offsets, word_bytes)
    padded = np.insert(np.frombuffer(data, np.uint8), pad_offsets, _PADDING_BYTE)
    return padded.tobytes(), offsets + np.searchsorted(pad_offsets, offsets, "right")


def _to_unpadded_offsets(text: bytes, spans: np.ndarray, word_bytes: int) -> np.ndarray:
    """Convert offsets in the ``_pad_words`` output to offsets in the original text."""
    if word_bytes == 1:
        return spans
    pad_offsets = short_word_padding_offsets(text, np.array([0, len(text)]), word_bytes)
    return spans - np.searchsorted(pad_offsets + np.arange(len(pad_offsets)), spans)


def _scan(
    batches: Iterator[pa.RecordBatch], min_bytes: int, word_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments. Long texts are processed in chunks that share no window."""
    hasher = PolynomialHash()
    for batch in iter_text_chunks(batches):
        data, offsets = _pad_words(batch["text"], word_bytes)
        for chunk_start in range(0, len(data) - min_bytes + 1, 2 * CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + 2 * CHUNK_BYTES + min_bytes - 1]
            bounds = offsets - chunk_start
            row, start, end, anchor, key = _split_into_segments(
                chunk, bounds, min_bytes, hasher
            )
            keep_mask = np.ones(len(row), bool)
            for first, last in _find_periodic_runs(chunk, row, start, end, key):
                keep_mask[first + 1 : last + 1] = False
                run_start = start[first] - bounds[row[first]]
                length = end[last] - start[first]
                yield _rows(batch, row[[first]], start=[run_start], length=[length])
            segments = _rows(
                batch,
                row,
                key=key,
                start=start - bounds[row],
                length=end - start,
                anchor=anchor - start,
            )
            yield segments.filter(keep_mask)


def _split_into_segments(
    data: bytes, bounds: np.ndarray, min_bytes: int, hasher: PolynomialHash
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, start, end, anchor and key for texts delimited by ``bounds``."""
    gram_bytes = max(min_bytes // 4, 1)
    prefix_sums, scale = hasher.prefixes(data)
    hashes = (prefix_sums[gram_bytes:] - prefix_sums[:-gram_bytes]) * scale[
        :-gram_bytes
    ]
    # Pack the position into the low 32 bits so the minimum also gives its offset, leftmost on ties.
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed, min_bytes - gram_bytes + 1)
    is_start = run_start_mask(minimizers)
    is_start[bounds[(bounds > 0) & (bounds < len(minimizers))]] = True
    start = np.flatnonzero(is_start)
    row = np.searchsorted(bounds, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(minimizers)) + min_bytes - 1, bounds[row + 1]
    )
    valid = end - start >= min_bytes
    anchor = (minimizers[start[valid]] & 0xFFFFFFFF).astype(np.int64)
    return row[valid], start[valid], end[valid], anchor, hashes[anchor].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_periodic_runs(
    data: bytes, row: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each run of identical segments, so only one is kept.

    A text like ``ababab...`` has one segment per period, totalling hundreds of times its size.
    """
    matches_previous = ~(
        run_start_mask(row) | run_start_mask(key) | run_start_mask(end - start)
    )
    raw = np.frombuffer(data, np.uint8)
    for first, last in np.flatnonzero(np.diff(matches_previous, append=False)).reshape(
        -1, 2
    ):
        period = start[first + 1] - start[first]
        run = raw[start[first] : end[last]]
        mismatches = np.flatnonzero(run[period:] != run[:-period]) + start[first]
        leading = slice(first, last)
        is_periodic = np.searchsorted(mismatches, start[leading]) == np.searchsorted(
            mismatches, end[leading]
        )
        edges = np.flatnonzero(np.diff(is_periodic, prepend=False, append=False))
        yield from first + edges.reshape(-1, 2)


def _attach_segment_bytes(
    segments: DataFrame, docs: DataFrame, word_bytes: int
) -> DataFrame:
    """Add each segment's bytes as ``content``, joining each document to its segment list once."""
    segment_cols = ["key", "start", "length", "anchor", "n_parts"]
    segments_by_doc = segments.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct(*segment_cols)).alias("pieces")
    )

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            data, offsets = _pad_words(batch["text"], word_bytes)
            row = batch["pieces"].value_parent_indices()
            exploded = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            for chunk in slice_batches([exploded.append_column("row", row)], 4096):
                starts = offsets[chunk["row"].to_numpy()] + chunk["start"].to_numpy()
                ends = starts + chunk["length"].to_numpy()
                content = [
                    data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                doc_keys = batch.select(DOC_KEY).take(chunk["row"])
                columns = [
                    *doc_keys.columns,
                    *chunk.select(segment_cols).columns,
                    pa.array(content),
                ]
                yield pa.record_batch(columns, [*DOC_KEY, *segment_cols, "content"])

    schema = segments.select(*DOC_KEY, *segment_cols, "content").schema
    return attach(select_keyed_text(docs), segments_by_doc, "inner").mapInArrow(
        extract_content, schema
    )


def _match_segments(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    group_size: int,
    width: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats among segments sorted by key, plus narrower segments for salted keys."""
    hasher = PolynomialHash()
    for batch in _rebatch_by_key(
        batches, max(4 * CHUNK_BYTES // (min_bytes + 64), 1), group_size
    ):
        anchor = batch["anchor"].to_numpy().astype(np.int64)
        data, bounds = concat_texts(batch["content"])
        left, right = compute_repeat_extents(
            data, bounds, anchor, batch["key"].to_numpy(), min_bytes, hasher
        )
        repeat_idx = np.flatnonzero(left + right)
        start = batch["start"].to_numpy() + anchor - left
        yield _rows(
            batch,
            repeat_idx,
            start=start[repeat_idx],
            length=(left + right)[repeat_idx],
        )
        if len(salted := batch.filter(batch["n_parts"].to_numpy() > 1)):
            yield _narrow_segments(salted, min_bytes, width, seed)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], n_rows: int, group_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``n_rows``, never splitting a key with at most ``group_size`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, n_rows):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.flatnonzero(run_start_mask(combined["key"].to_numpy()))[-1]
        )
        n_ready = (
            last_group_start
            if len(combined) - last_group_start <= group_size
            else len(combined)
        )
        pending = [combined[n_ready:]] if n_ready < len(combined) else []
        if n_ready:
            yield combined[:n_ready]
    yield from pending


def _narrow_segments(
    segments: pa.RecordBatch, min_bytes: int, width: int, seed: int
) -> pa.RecordBatch:
    """Regroup windows by their distance from the anchor, with ``width`` distances per segment.

    The new anchor is the substring shared by all windows at those distances. New segments are
    deduplicated, since identical ones have already been matched within this batch.
    """
    narrowed: dict[tuple[bytes, int], tuple[int, int]] = {}
    records = zip(segments["content"].to_pylist(), segments["anchor"].to_pylist())
    for (content, anchor), row in {
        segment: row for row, segment in enumerate(records)
    }.items():
        last_window = len(content) - min_bytes
        for new_anchor in range(
            anchor % width, min(last_window + width, anchor + 1), width
        ):
            first_window = max(new_anchor - width + 1, 0)
            part = content[first_window : min(new_anchor, last_window) + min_bytes]
            narrowed[part, new_anchor - first_window] = row, first_window
    anchor_bytes = min_bytes - width + 1
    keys = [
        xxhash.xxh3_64_intdigest(part[pos : pos + anchor_bytes], seed)
        for part, pos in narrowed
    ]
    row, start_offset = np.array(list(narrowed.values())).T
    return _rows(
        segments,
        row,
        key=np.array(keys, np.uint64).view(np.int64),
        start=segments["start"].to_numpy()[row] + start_offset,
        length=[len(part) for part, _ in narrowed],
        anchor=[pos for _, pos in narrowed],
        content=[part for part, _ in narrowed],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, word_bytes: int) -> pa.Array:
    """Merge each text's ``(start, length)`` spans and remove them from the text."""

    def remove_from_text(text: bytes, repeats: list[list[int]]) -> tuple:
        edges = [0]
        for start, end in sorted(
            _to_unpadded_offsets(text, np.cumsum(repeats, 1), word_bytes).tolist()
        ):
            if len(edges) > 1 and start <= edges[-1]:
                edges[-1] = max(edges[-1], end)
            else:
                edges += [start, end]
        merged = list(zip(edges[1::2], edges[2::2]))
        parts = _between(text, _snap_to_word_boundaries(text, merged))
        decoded = (
            part.decode(errors="ignore").strip(string.whitespace) for part in parts
        )
        return merged, b"".join(_between(text, merged)), " ".join(filter(None, decoded))

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        (repeats and remove_from_text(text.as_py(), repeats) for text, repeats in rows),
        _REMOVAL_RESULT_TYPE,
    )


def _between(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]


def _snap_to_word_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Shrink spans to exclude partially covered words at either end."""

    def partial_word_length(outside: bytes, inside: bytes) -> int:
        n_bytes = re.match(rb"\S*", inside).end()
        return n_bytes if outside.strip() and n_bytes <= _MAX_WORD_BYTES else 0

    def is_continuation_byte(pos: int) -> bool:
        return 0 < pos < len(text) and text[pos] >> 6 == 0b10

    for start, end in spans:
        new_start = start + partial_word_length(
            text[max(start - 1, 0) : start], text[start:end]
        )
        new_end = end - partial_word_length(text[end : end + 1], text[start:end][::-1])
        while is_continuation_byte(new_start):
            new_start += 1
        while is_continuation_byte(new_end):
            new_end -= 1
        if text[new_start:new_end].strip():
            yield new_start, new_end
