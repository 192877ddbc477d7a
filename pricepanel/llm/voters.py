"""Cheap, noisy labeling functions for toxicity: lexicons, regexes and lists mined from labels."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    sliding_uint64,
    keep_first_bytes,
    mix64,
    apply_text_udf,
    run_start_mask,
    iter_text_chunks,
)
from pricepanel.llm.frames import keep
from pricepanel.llm.words import TokenizedTexts, hash_ngrams

# Abusive English words. Lists for other languages can be passed in, or are mined from labels.
LEXICONS = {
    "insults": "clown cretin dimwit fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucked fucking shit",
}

# RE2 patterns of abusive phrasing and style.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|stupid|dumb|moron)",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|(?:go|should) die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "masked_word": r"[A-Za-z][*#$]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{4}!!",
}

_STEM_BYTES = (4, 5, 6, 7, 8)

# Labeling functions over all lists combined: (minimum hit count, minimum fraction of words).
_HIT_THRESHOLDS = {
    "any_hit": (1, 0.0),
    "notable_hit": (1, 0.005),
    "some_hits": (2, 0.005),
    "dense_hits": (2, 0.01),
    "many_hits": (3, 0.01),
}


@dataclass(frozen=True)
class LabelingFunctions:
    """Named binary labeling functions. Word and stem lists are stored as sorted hashes."""

    word_lists: Mapping[str, np.ndarray]
    stem_lists: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> LabelingFunctions:
        """Build labeling functions from lexicons (each a string of words) and regex patterns."""
        tokenized = {
            name: TokenizedTexts.normalised(pa.array([text]))
            for name, text in lexicons.items()
        }
        return cls(
            {name: np.sort(words.hashes) for name, words in tokenized.items()},
            {},
            patterns,
        )

    @property
    def names(self) -> list[str]:
        return [*_HIT_THRESHOLDS, *self.word_lists, *self.stem_lists, *self.patterns]

    def votes(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per labeling function.

        ``words`` must be the normalised tokens of ``texts``.
        """
        stem_hashes, stem_word_idx = _hash_stems(words, np.arange(len(words.hashes)))
        hits = [
            _find_listed_hashes(words.hashes, lexicon)
            for lexicon in self.word_lists.values()
        ]
        hits += [
            stem_word_idx[_find_listed_hashes(stem_hashes, lexicon)]
            for lexicon in self.stem_lists.values()
        ]
        is_hit = np.zeros(len(words.hashes), bool)
        for hit_idx in hits:
            is_hit[hit_idx] = True
        n_hits = np.bincount(words.row[is_hit], minlength=len(texts))
        vote_cols = [
            n_hits >= np.maximum(min_hits, min_ratio * words.n_per_row)
            for min_hits, min_ratio in _HIT_THRESHOLDS.values()
        ]
        vote_cols += [
            np.bincount(words.row[hit_idx], minlength=len(texts)) > 0
            for hit_idx in hits
        ]
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"")
        vote_cols += [
            pc.match_substring_regex(raw_texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(vote_cols)

    def with_mined_lists(
        self, examples: DataFrame, min_precision: float = 0.8
    ) -> LabelingFunctions:
        """Return a copy with toxic words and stems mined from ``examples`` (``text``, ``target``).

        A term is selected if at least ``min_precision`` of its occurrences are in toxic texts and
        the association is significant after correcting for the number of terms tested. All such
        terms are kept, so list size is bounded only by the number of ``examples``.
        """
        term_counts = keep(_count_term_occurrences(examples))
        n_toxic, n_total, n_terms = term_counts.agg(
            F.sum("toxic"), F.sum("n"), F.count("*")
        ).first()
        mined = pa.table(
            {"is_stem": pa.array([], pa.bool_()), "term": pa.array([], pa.int64())}
        )
        if n_toxic and n_toxic < n_total:
            base_rate = n_toxic / n_total
            precision = F.col("toxic") / F.col("n")
            n_effective = F.least("toxic", "n_contexts") / F.greatest(
                precision, F.lit(min_precision)
            )
            log_likelihood_ratio = n_effective * (
                precision * F.log(precision / base_rate)
                + F.ifnull(
                    (1 - precision) * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
                )
            )
            significant_terms = term_counts.filter(
                (precision >= min_precision)
                & (log_likelihood_ratio > F.log(F.lit(n_terms)))
            )
            mined = significant_terms.select("is_stem", "term").toArrow()
        is_stem = mined["is_stem"].to_numpy()
        terms = mined["term"].to_numpy().view(np.uint64)
        return LabelingFunctions(
            {**self.word_lists, "mined_words": np.sort(terms[~is_stem])},
            {**self.stem_lists, "mined_stems": np.sort(terms[is_stem])},
            self.patterns,
        )


def _find_listed_hashes(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` found in ``lexicon``, prefiltering on the top 16 bits."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[lexicon >> 48] = True
    idx = np.flatnonzero(prefilter.take((hashes >> 48).view(np.int64)))
    return idx[
        lexicon.take(np.searchsorted(lexicon, hashes[idx]), mode="clip") == hashes[idx]
    ]


def _hash_stems(
    words: TokenizedTexts, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed prefixes of the words at ``word_idx``, and each prefix's word index."""
    prefixes = sliding_uint64(words.data)[words.start]
    lengths = words.end - words.start
    stems, stem_word_idx = [], []
    for n_bytes in _STEM_BYTES:
        word_idx = word_idx[lengths[word_idx] >= n_bytes]
        stems.append(keep_first_bytes(prefixes[word_idx], np.int64(n_bytes)))
        stem_word_idx.append(word_idx)
    return mix64(np.concatenate(stems)), np.concatenate(stem_word_idx)


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count total (``n``) and ``toxic`` occurrences per word or stem. A word counts once per text.

    Two safeguards stop ordinary words in a heavily duplicated toxic text from looking toxic. Texts
    with the same 5-gram MinHash and target, mostly near-duplicates, are deduplicated. In addition,
    ``n_contexts`` estimates the number of distinct words (up to 32) adjacent to a term in toxic
    texts, on whichever side has fewer.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalised(texts)
        hashes, row_idx = hash_ngrams(words.hashes, words.row, 5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, row_idx, hashes.view(np.int64))
        return pa.array(min_hashes, mask=words.n_per_row < 5)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 21):
            words = TokenizedTexts.normalised(chunk["text"])
            word_row_keys = words.hashes + words.row.view(np.uint64)
            order = np.argsort(word_row_keys)
            unique_idx = order[run_start_mask(word_row_keys[order])]
            toxic = chunk["target"].to_numpy()[words.row]
            left_bit, right_bit = (
                mix64(words.hashes ^ np.roll(words.hashes, offset)) >> 59
                for offset in (1, -1)
            )
            context_bits = (1 << left_bit | 1 << 32 + right_bit).view(np.int64) * (
                toxic > 0
            )
            terms = [
                (words.hashes[unique_idx], unique_idx),
                _hash_stems(words, unique_idx),
            ]
            for is_stem, (hashes, word_idx) in enumerate(terms):
                unique_terms, term_idx = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                counts = [
                    np.bincount(term_idx),
                    np.bincount(term_idx, toxic[word_idx]).astype(float),
                ]
                contexts = np.zeros(len(unique_terms), np.int64)
                np.bitwise_or.at(contexts, term_idx, context_bits[word_idx])
                yield pa.record_batch(
                    [
                        np.full(len(unique_terms), bool(is_stem)),
                        unique_terms,
                        *counts,
                        contexts,
                    ],
                    ["is_stem", "term", "n", "toxic", "contexts"],
                )

    context_bitmaps = (
        shift(F.bit_or("contexts"), 32) for shift in (F.shiftleft, F.shiftrightunsigned)
    )
    dedup_key = F.ifnull(apply_text_udf(compute_minhash, "long"), F.xxhash64("text"))
    return (
        examples.groupBy(dedup_key.alias("family"), "target")
        .agg(F.min("text").alias("text"))
        .mapInArrow(
            count_partition,
            "is_stem boolean, term long, n long, toxic double, contexts long",
        )
        .groupBy("is_stem", "term")
        .agg(
            F.sum("n").alias("n"),
            F.sum("toxic").alias("toxic"),
            F.least(*map(F.bit_count, context_bitmaps)).alias("n_contexts"),
        )
        .filter("n > 1")
    )
