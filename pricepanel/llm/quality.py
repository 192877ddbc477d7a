"""Document quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.llm.arrays import mix64, run_start_mask
from pricepanel.llm.frames import compute_label_targets, sample_labelled_texts
from pricepanel.llm.ftrl import SparseFeatures, FtrlTrainer, LinearModel
from pricepanel.llm.words import TokenizedTexts, hash_ngrams
from pricepanel.runtime import repartition_payloads

MAX_EXAMPLES = 20_000


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trainer: FtrlTrainer = FtrlTrainer(),
) -> LinearModel:
    """Train a quality model on the texts of at most ``max_examples`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null labels, null ids and labels
    with no matching document are ignored. Conflicting labels are averaged, and duplicate texts
    count once. With no training examples, the model scores every document 0.5.
    """
    examples = sample_labelled_texts(
        docs, compute_label_targets(labels, "quality"), max_examples
    )
    return trainer.fit(examples, ngram_features)


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 to ``docs``, computed only from each document's full text.

    Null and empty texts get the intercept-only score. Each input row produces exactly one output row.
    """
    return repartition_payloads(docs).withColumn("score", model.probability())


def ngram_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed unigrams and bigrams of words and word shapes, plus an intercept.

    Runs of punctuation count as tokens. Word shapes let the model detect all-caps text and
    repetition even in out-of-vocabulary words.
    """
    tokens = TokenizedTexts.split(texts, symbols=True)
    hash_arrays = (tokens.hashes, _hash_word_shapes(tokens))
    features = SparseFeatures.hashed(
        *(hash_ngrams(hashes, tokens.row, n) for hashes in hash_arrays for n in (1, 2))
    )
    return features.with_named(np.full((len(texts), 1), 0.5))


def _hash_word_shapes(tokens: TokenizedTexts) -> np.ndarray:
    """Hash whether each word starts or ends with a capital, starts with a digit, or repeats the previous word."""
    text_bytes = np.frombuffer(tokens.data, np.uint8)
    first_byte = text_bytes[tokens.start]
    last_byte = text_bytes[tokens.end - 1]
    word_idx = np.flatnonzero(~tokens.is_symbol)
    is_repeat = np.zeros(len(first_byte), bool)
    is_repeat[word_idx] = ~run_start_mask(tokens.hashes[word_idx]) & ~run_start_mask(
        tokens.row[word_idx]
    )
    flags = [
        first_byte - ord("A") < 26,
        last_byte - ord("A") < 26,
        first_byte - ord("0") < 10,
        is_repeat,
    ]
    word_shapes = sum(flag << bit for bit, flag in enumerate(flags))
    symbol_shapes = (1 << len(flags)) + np.minimum(tokens.end - tokens.start, 3)
    return mix64(
        ~np.where(tokens.is_symbol, symbol_shapes, word_shapes).astype(np.uint64)
    )
