"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Noisy labeling functions (`voters`) are applied to every document. A `label_model` estimates their
accuracies and correlations from their agreement across the corpus, and converts each document's
votes into a posterior label. A linear classifier is then trained on those labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import concat_texts, apply_text_udf
from pricepanel.llm.frames import (
    keep,
    compute_label_targets,
    sample_labelled_texts,
    sample,
)
from pricepanel.llm.ftrl import (
    N_NAMED_FEATURES,
    SparseFeatures,
    FtrlTrainer,
    LinearModel,
)
from pricepanel.llm.label_model import LabelModel, Posterior, count_cooccurrences
from pricepanel.llm.voters import LabelingFunctions
from pricepanel.llm.words import TokenizedTexts
from pricepanel.runtime import measured, repartition_payloads

MAX_EXAMPLES = 20_000

# Each labeling function, plus the intercept, needs a dedicated feature index in the classifier.
MAX_VOTERS = N_NAMED_FEATURES - 1

# Collect up to this many vote patterns to the driver once. Above it, Spark aggregates every step.
_MAX_COLLECTED_PATTERNS = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity ``classifier`` and the ``label_model`` estimating each voter's accuracy."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: LabelingFunctions | None = None,
    max_examples: int = MAX_EXAMPLES,
    trainer: FtrlTrainer = FtrlTrainer(alpha=1.0, l1=0.1, passes=3),
) -> ToxicityModel:
    """Train a model from the votes on all ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    Labels are used to mine additional word lists and to anchor the label model. List mining and
    classifier training each use the texts of at most ``max_examples`` ids, sampled by hash. Labels
    with a null value, a null id or no matching document are ignored, and conflicting labels are
    averaged. If ``docs`` is empty, the classifier scores every text 0.5.
    """
    voters = voters or LabelingFunctions.of()
    if labels is None:
        targets = docs.selectExpr("doc_id", "0D AS target").limit(0)
    else:
        targets = compute_label_targets(labels, "toxic")
        voters = voters.with_mined_lists(
            sample_labelled_texts(docs, targets, max_examples)
        )
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"there are more than {MAX_VOTERS} voters; merge some of the lists"
        )
    label_model = fit_label_model(docs, targets, voters)

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(voters.votes(texts, TokenizedTexts.normalised(texts)))
        )

    # Sample by id, so the text only needs to be hashed for rows with a null id.
    keyed_docs = docs.select("text", F.ifnull("doc_id", F.xxhash64("text")).alias("id"))
    sampled_ids = sample(keyed_docs.select("id").distinct(), max_examples, "id")
    texts = keyed_docs.join(F.broadcast(sampled_ids), "id").select("text").distinct()
    examples = texts.withColumn("target", apply_text_udf(predict_posterior, "double"))
    return ToxicityModel(
        voters, label_model, trainer.fit(examples, partial(_extract_features, voters))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed only from each document's full text.

    Null and empty texts get the intercept-only score. Every input row is returned exactly once.
    """
    return repartition_payloads(docs).withColumn(
        "score", model.classifier.probability()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return repartition_payloads(docs).filter(model.classifier.probability() < threshold)


def fit_label_model(
    docs: DataFrame,
    targets: DataFrame,
    voters: LabelingFunctions,
    max_collected_patterns: int = _MAX_COLLECTED_PATTERNS,
) -> LabelModel:
    """Fit the label model to the votes on all ``docs``, pre-aggregated to counts per vote pattern.

    Documents labelled in ``targets`` get at least the same total weight as unlabelled ones. This
    stops any volume of unlabelled data from shifting the latent label to a confounder such as text
    length. ``max_collected_patterns`` only controls whether the counts are aggregated on the
    driver or in Spark.
    """
    n_voters = len(voters.names)

    def encode_votes(texts: pa.Array) -> pa.Array:
        packed = np.packbits(voters.votes(texts, TokenizedTexts.normalised(texts)), 1)
        return pa.array(map(bytes, packed), pa.binary())

    patterns, metrics = measured(
        keep,
        repartition_payloads(docs.select("doc_id", "text"))
        .select("doc_id", apply_text_udf(encode_votes, "binary").alias("pattern"))
        .join(targets, "doc_id", "left")
        .groupBy("pattern", F.isnull("target").alias("unlabelled"))
        .agg(F.count("*").alias("n"), F.avg("target").alias("known")),
        n_patterns=F.count("*"),
        odds=F.expr("try_divide(sum(if(unlabelled, n, 0)), sum(if(unlabelled, 0, n)))"),
    )
    label_weight, local_patterns = max(metrics["odds"] or 1, 1), None
    if metrics["n_patterns"] <= max_collected_patterns:
        local_patterns = patterns.toArrow().sort_by(
            [("pattern", "ascending"), ("known", "ascending")]
        )

    def count_partition(
        posterior: Posterior, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(2 * (n_voters + 1) ** 2)
        for batch in batches:
            packed = np.frombuffer(concat_texts(batch["pattern"])[0], np.uint8)
            votes = (
                np.unpackbits(packed.reshape(-1, (n_voters + 7) // 8), 1, n_voters) > 0
            )
            known_labels = np.asarray(batch["known"])
            weights = np.asarray(batch["n"]) * np.where(
                np.isnan(known_labels), 1, label_weight
            )
            positive_prob = np.where(
                np.isnan(known_labels), posterior(votes), known_labels
            )
            pair_counts += count_cooccurrences(votes, weights, positive_prob).ravel()
        yield pa.record_batch(
            [np.arange(len(pair_counts)), pair_counts], ["cell", "weight"]
        )

    def aggregate_counts(posterior: Posterior) -> np.ndarray:
        if local_patterns is None:
            partial_counts = patterns.mapInArrow(
                partial(count_partition, posterior), "cell long, weight double"
            )
            totals = (
                partial_counts.groupBy("cell").sum("weight").toArrow().sort_by("cell")
            )
        else:
            (totals,) = count_partition(posterior, local_patterns.to_batches())
        return np.asarray(totals[1]).reshape(2, n_voters + 1, n_voters + 1)

    return LabelModel.fit(aggregate_counts)


def _extract_features(voters: LabelingFunctions, texts: pa.Array) -> SparseFeatures:
    """Build features from an intercept, votes and hashed words (to generalise beyond the lists)."""
    words = TokenizedTexts.normalised(texts)
    named_features = np.column_stack([np.ones(len(texts)), voters.votes(texts, words)])
    return SparseFeatures.hashed((words.hashes, words.row)).with_named(named_features)
