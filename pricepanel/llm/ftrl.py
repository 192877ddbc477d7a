"""Logistic regression on hashed features, trained with FTRL-Proximal (McMahan et al., 2013).

Examples are partitioned into shards. In each pass, every shard updates a copy of the model one
example at a time, and Spark averages the deltas. Only the fixed-size model is collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import apply_text_udf, iter_text_chunks, value_counts
from pricepanel.llm.frames import materialize_and_count
from pricepanel.runtime import checkpoint

HASH_BITS = 18

# Slots reserved after the hashed range for the few features that must be collision-free.
N_NAMED_FEATURES = 256

_EXAMPLES_PER_SHARD = 2500


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in COO format with one row per text. Each (row, slot) pair is unique."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    @classmethod
    def hashed(cls, *term_groups: tuple[np.ndarray, np.ndarray]) -> SparseFeatures:
        """Build features from (hashes, rows) pairs, as square roots of relative term frequencies.

        Every row then has unit L2 norm, so long and short texts are on the same scale.
        """
        hashes, rows = map(np.concatenate, zip(*term_groups))
        cells, counts = value_counts(
            rows << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64)
        )
        row = cells >> HASH_BITS
        return cls(
            row, cells & (1 << HASH_BITS) - 1, np.sqrt(counts / np.bincount(rows)[row])
        )

    def with_named(self, values: np.ndarray) -> SparseFeatures:
        """Append a dense feature matrix with up to ``N_NAMED_FEATURES`` columns."""
        row, column = np.nonzero(values)
        return SparseFeatures(
            np.append(self.row, row),
            np.append(self.slot, column + (1 << HASH_BITS)),
            np.append(self.value, values[row, column]),
        )


Featurizer = Callable[[pa.Array], SparseFeatures]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature slot produced by ``featurize``."""

    featurize: Featurizer
    weights: np.ndarray

    def probability(self) -> Column:
        """Return the probability of label 1 for ``text``: the sigmoid of a sparse dot product."""

        def score(texts: pa.Array) -> pa.Array:
            features = self.featurize(texts)
            products = self.weights[features.slot] * features.value
            return pa.array(_sigmoid(np.bincount(features.row, products, len(texts))))

        return apply_text_udf(score, "double")


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL trainer with per-slot learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    passes: int = 5

    def fit(self, examples: DataFrame, featurize: Featurizer) -> LinearModel:
        """Train on ``text`` and a ``target`` between 0 and 1. Empty input gives zero weights."""
        examples, n_examples = materialize_and_count(examples.select("text", "target"))
        state = np.zeros((2, (1 << HASH_BITS) + N_NAMED_FEATURES))
        if n_examples:
            shuffle_key = F.xxhash64("text", "target")
            shards = examples.repartition(
                math.ceil(n_examples / _EXAMPLES_PER_SHARD), shuffle_key
            )
            shards = checkpoint(shards.sortWithinPartitions(shuffle_key))
            for _ in range(self.passes):
                train_shard = partial(self._learn, featurize, state.copy(), n_examples)
                deltas = shards.mapInArrow(
                    train_shard, "slot long, pull double, squares double"
                )
                slot, *sums = (
                    deltas.groupBy("slot").sum("pull", "squares").toArrow().columns
                )
                state[:, slot.to_numpy()] += [column.to_numpy() for column in sums]
        return LinearModel(featurize, self._weights(*state))

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far; exactly 0 if ``|z| <= l1``."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def _learn(
        self,
        featurize: Featurizer,
        initial_state: np.ndarray,
        n_examples: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run one pass over a shard and yield state deltas weighted by its fraction of examples."""
        state, n_seen = initial_state.copy(), 0
        z, grad_sq_sum = state
        for chunk in iter_text_chunks(batches):
            features = featurize(chunk["text"])
            row_order = np.argsort(features.row, kind="stable")
            ends = np.cumsum(np.bincount(features.row, minlength=len(chunk)))
            for indices, target in zip(
                np.split(row_order, ends), chunk["target"].to_pylist()
            ):
                slot = features.slot[indices]
                value = features.value[indices]
                old_sq_sum = grad_sq_sum[slot]
                weights = self._weights(z[slot], old_sq_sum)
                gradient = (_sigmoid((weights * value).sum()) - target) * value
                grad_sq_sum[slot] = new_sq_sum = old_sq_sum + gradient**2
                z[slot] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
            n_seen += len(chunk)
        changed_slots = np.flatnonzero((state != initial_state).any(0))
        deltas = (state - initial_state)[:, changed_slots] * (n_seen / n_examples)
        yield pa.record_batch([changed_slots, *deltas], ["slot", "pull", "squares"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
