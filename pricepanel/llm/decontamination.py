"""Detect benchmark items that have leaked into documents.

Item-length windows slide over each document one word at a time. Their SimHash fingerprints are
matched against the items' by Hamming distance, and each candidate is verified on the actual words.
To cover all items with few window sizes, sizes grow in steps of 25%, and each item is indexed by
all of its windows of the largest size that fits. Documents are never shuffled: they are scanned
once per benchmark block, and each block is small enough to broadcast safely.

Lookup cost grows with the number of items, so a prefilter skips windows with too few benchmark
shingles nearby for any item to pass verification. This does not affect the results.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricepanel.llm.arrays import lowercase_texts, apply_text_udf, expand_counts
from pricepanel.llm.frames import DOC_KEY, attach, select_keyed_text, keep
from pricepanel.llm.simhash import HammingIndex, SlidingSimHash
from pricepanel.llm.words import TokenizedTexts, hash_ngrams
from pricepanel.runtime import repartition_payloads

MAX_INDEX_BYTES = 128 << 20

_WORDS_PER_BATCH = 1 << 13

# Approximate index size per byte of item text.
_INDEX_BYTES_PER_TEXT_BYTE = 6

# Matches a character from a script written without spaces, or full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
    r"|[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) in each document.

    Matching ignores case and punctuation. Shingles are weighted by byte length, so runs of short
    common words count least. ``similarity`` is the fraction of an item's shingle weight contained
    in a window of the item's length. Each leak reports the item's best window (the first on a tie)
    as ``first_word`` (0-based) and ``n_words``. Leaks are sorted by item id.

    Verbatim copies are always found. An edited copy is found if its fingerprint is within
    ``radius`` bits. The benchmark is indexed in blocks of about ``index_bytes``; the block size
    does not affect the results.

    In scripts without spaces, each character is a word. An item shorter than a shingle is treated
    as one shingle, so even a single word is found at any position; only items with no words cannot
    match. Duplicate items count once. Texts are never truncated, and null or empty texts have no
    leaks. Every document row is returned exactly once, even if the benchmark is empty.
    """
    if shingle_words < 2:
        raise ValueError("a shingle needs at least two words")
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = n_bytes * _INDEX_BYTES_PER_TEXT_BYTE // index_bytes + 1

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index = BenchmarkIndex(
            block_items.toArrow(), shingle_words, min_similarity, radius
        )
        return docs.sparkSession.sparkContext.broadcast(_PickledWithCode(index))

    def build_leaks_column(index: Broadcast) -> Column:
        leaks = apply_text_udf(
            lambda texts: index.value.leaks(texts), from_arrow_type(_LEAKS_TYPE)
        )
        return F.sort_array(leaks)

    if n_blocks == 1:
        return repartition_payloads(docs).withColumn(
            "leaks", build_leaks_column(broadcast_index(0))
        )
    all_leaks = None
    for index in map(broadcast_index, range(n_blocks)):
        block_leaks = keep(
            select_keyed_text(docs).select(
                *DOC_KEY, F.explode(build_leaks_column(index)).alias("leak")
            )
        )
        index.destroy()
        all_leaks = block_leaks if all_leaks is None else all_leaks.union(block_leaks)
    leaks_by_doc = all_leaks.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    return attach(docs, leaks_by_doc).withColumn("leaks", F.ifnull("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no leaks."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, **options)
        .where("size(leaks) = 0")
        .select("row.*")
    )


@dataclass(frozen=True)
class _PickledWithCode:
    """Wrapper that unpickles as ``value``, serialised with cloudpickle.

    A plain broadcast would not ship the class definition to the executors.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _words(texts: pa.Array) -> TokenizedTexts:
    spaced = pc.replace_substring_regex(
        lowercase_texts(texts), _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    return TokenizedTexts.split(spaced, symbols=False)


def _window_size(n_words: int, shingle_words: int) -> int:
    size = min(shingle_words, n_words)
    while (next_size := size + max(size // 4, 1)) <= n_words:
        size = next_size
    return size


def _hash_shingles(
    words: TokenizedTexts, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and weight of every ``n_words`` shingle, including those spanning texts."""
    hashes, _ = hash_ngrams(words.hashes, np.zeros(len(words.hashes), bool), n_words)
    ends = np.append(0, np.cumsum(words.end - words.start + 1))
    return hashes, ends[n_words:] - ends[: len(hashes)] - 1


def _weights(words: list[bytes], shingle_words: int) -> Counter:
    weights: Counter = Counter()
    for start in range(len(words) - shingle_words + 1):
        shingle = b" ".join(words[start : start + shingle_words])
        weights[shingle] += len(shingle)
    return weights


@dataclass(frozen=True)
class _WindowIndex:
    """Index of item windows of one size, recording each window's ``item`` and offset (``place``).

    ``slack`` is the maximum number of words by which an item exceeds the window size. ``weight`` is
    the minimum matched shingle weight that any item needs to pass verification.
    """

    index: HammingIndex
    item: np.ndarray
    place: np.ndarray
    slack: int
    weight: float


class BenchmarkIndex:
    """Search index over one benchmark block, with a Hamming index per window size."""

    def __init__(
        self, items: pa.Table, shingle_words: int, min_similarity: float, radius: int
    ) -> None:
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._ids = items["item_id"].to_pylist()
        words = _words(items["text"].combine_chunks())
        bounds = np.append(0, np.cumsum(words.n_per_row))
        self._spelled = [
            b" ".join(words.spelled(*span)) for span in zip(bounds, bounds[1:])
        ]
        sizes = np.array(
            [_window_size(n, shingle_words) for n in words.n_per_row.tolist()], int
        )
        # Membership filter for item shingles, keyed by hash prefix. False positives are rare.
        self._known = np.zeros(4 << max(len(words.hashes), 1 << 16).bit_length(), bool)
        self._by_size = {}
        for size in set(sizes.tolist()) - {0}:
            item_rows = np.flatnonzero(sizes == size)
            n_words = min(size, shingle_words)
            hashes, weights = _hash_shingles(words, n_words)
            item_idx, offset = expand_counts(words.n_per_row[item_rows] - n_words + 1)
            shingle_idx = bounds[item_rows[item_idx]] + offset
            self._known[self._slots(hashes[shingle_idx])] = True
            min_weight = (
                min_similarity * np.bincount(item_idx, weights[shingle_idx]).min()
            )
            item_idx, offset = expand_counts(words.n_per_row[item_rows] - size + 1)
            fingerprints = _fingerprints(
                words, bounds[item_rows[item_idx]] + offset, size
            )
            index = HammingIndex(fingerprints, radius if size >= shingle_words else 0)
            self._by_size[size] = _WindowIndex(
                index, item_rows[item_idx], offset, offset.max(), min_weight
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text."""
        words = _words(texts)
        bounds = [0, *np.cumsum(words.n_per_row).tolist()]
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        item_weights: dict[int, Counter] = {}
        for row, item, start in sorted(set(self._candidates(words))):
            best_similarity = (
                best_matches[row][item][1] if item in best_matches[row] else 0.0
            )
            if best_similarity == 1:
                continue
            item_words = self._spelled[item].split(b" ")
            n_words = min(len(item_words), self._shingle_words)
            if item not in item_weights:
                item_weights[item] = _weights(item_words, n_words)
            first = max(start, bounds[row])
            stop = min(start + len(item_words), bounds[row + 1])
            overlap = item_weights[item] & _weights(words.spelled(first, stop), n_words)
            similarity = overlap.total() / item_weights[item].total()
            if similarity >= self._min_similarity and similarity > best_similarity:
                best_matches[row][item] = (
                    self._ids[item],
                    similarity,
                    first - bounds[row],
                    stop - first,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], _LEAKS_TYPE
        )

    def hopeful(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size with the start positions of windows that pass the prefilter."""
        prefix_sums = {}
        for size, windows in self._by_size.items():
            n_words = min(size, self._shingle_words)
            if n_words not in prefix_sums:
                hashes, weights = _hash_shingles(words, n_words)
                prefix_sums[n_words] = np.append(
                    0, np.cumsum(weights * self._known[self._slots(hashes)])
                )
            padded_sums = np.pad(prefix_sums[n_words], windows.slack, "edge")
            n_shingles = size - n_words + 1 + 2 * windows.slack
            nearby_weight = padded_sums[n_shingles:] - padded_sums[:-n_shingles]
            yield size, np.flatnonzero(nearby_weight > windows.weight - 1)

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, implied start position of the item) for each fingerprint match."""
        for size, starts in self.hopeful(words):
            windows = self._by_size[size]
            starts = starts[words.row[starts] == words.row[starts + size - 1]]
            probe, entry = windows.index.search(_fingerprints(words, starts, size))
            matches = (
                words.row[starts[probe]],
                windows.item[entry],
                starts[probe] - windows.place[entry],
            )
            yield from zip(*(column.tolist() for column in matches))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 65 - len(self._known).bit_length()).view(np.int64)


def _fingerprints(words: TokenizedTexts, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of the ``size``-word window at each ascending position in ``starts``."""
    # Gather each window's words only up to the next window's start, so overlaps are not copied.
    segment_lengths = np.minimum(np.diff(starts, append=len(words.hashes)), size)
    window, offset = expand_counts(segment_lengths)
    hashes = words.hashes[starts[window] + offset]
    packed_starts = np.cumsum(segment_lengths) - segment_lengths
    results = [np.zeros(0, np.uint64)]
    for batch_offset in range(0, len(hashes), _WORDS_PER_BATCH):
        simhash = SlidingSimHash(
            hashes[batch_offset : batch_offset + _WORDS_PER_BATCH + size - 1], size
        )
        batch_starts = packed_starts[
            slice(
                *np.searchsorted(
                    packed_starts, [batch_offset, batch_offset + _WORDS_PER_BATCH]
                )
            )
        ]
        results.append(simhash.fingerprints(size)[batch_starts - batch_offset])
    return np.concatenate(results)
