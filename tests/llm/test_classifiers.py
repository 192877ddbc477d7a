"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricepanel.llm.ftrl import HASH_BITS, SparseFeatures, FtrlTrainer
from pricepanel.llm.label_model import LabelModel, count_cooccurrences
from pricepanel.llm.quality import score_quality, train_quality
from pricepanel.llm.queries import quality_scores, toxicity_scores
from pricepanel.llm.tables import SCHEMAS, load
from pricepanel.llm.toxicity import (
    drop_toxic,
    fit_label_model,
    score_toxicity,
    train_toxicity,
)
from pricepanel.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from pricepanel.llm.words import TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, create_df, collect_rows

LABELS_SCHEMA = SCHEMAS["labels"]
TARGETS_SCHEMA = "doc_id long, target double"
MODELS = {
    "quality": (train_quality, score_quality),
    "toxic": (train_toxicity, score_toxicity),
}


def make_toxic_text(rng, insults):
    """Return random text containing three insults sampled from ``insults``."""
    tokens = words(rng, 60) + rng.choices(insults, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.mark.together
@pytest.mark.parametrize(
    "query, label, fold, folds, threshold",
    [(quality_scores, "quality", 2, 4, 0.7), (toxicity_scores, "toxic", 0, 5, 0.5)],
)
def test_per_class_recall_on_held_out_documents(
    spark, sample_folder, query, label, fold, folds, threshold
):
    true_labels = dict(
        collect_rows(load(spark, sample_folder, "labels").select("doc_id", label))
    )
    results = query(spark, sample_folder).collect()
    assert len(results) == load(spark, sample_folder, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in results
    )
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= 0.8 * len(predictions) > 0


@pytest.mark.together
def test_quality_model_learns_word_order_from_bounded_sample(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 8)} {phrase} {random_text(rng, 8)}"
        for phrase in ["now buy", "buy now"] * 450
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, [(i, i % 2, 0) for i in range(700)])
    docs_df = documents(spark, texts)
    scored_df = score_quality(
        docs_df, train_quality(docs_df, labels_df, max_examples=400)
    )
    assert (
        scored_df.filter("doc_id >= 700 AND (score > 0.5) = (doc_id % 2 = 1)").count()
        >= 190
    )


@pytest.mark.together
def test_ftrl_trainer_matches_published_update_rule(spark):
    def featurize(texts):
        empty_features = SparseFeatures(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return empty_features.with_named(np.tile([1.0, 0.01], (len(texts), 1)))

    trainer = FtrlTrainer(alpha=0.5, beta=1.0, l1=0.2, l2=0.1, passes=2)
    weight = z = n = 0.0
    for _ in range(20):
        gradient = 1 / (1 + np.exp(-weight)) - 0.9
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.5 * weight
        n += gradient**2
        weight = -(z + 0.2) / ((1.0 + n**0.5) / 0.5 + 0.1)
    examples_df = create_df(spark, "text string, target double", [("any", 0.9)] * 10)
    fitted_weights = trainer.fit(examples_df, featurize).weights
    assert fitted_weights[fitted_weights != 0] == pytest.approx([weight])


def reference_features(text):
    """Map each hash bucket of the text's tokens to the square root of its relative frequency."""
    tokens = re.findall(r"\w+", text.lower())
    bucket_counts = Counter(
        (TokenizedTexts.normalised(pa.array(tokens)).hashes >> 64 - HASH_BITS).tolist()
    )
    return {bucket: math.sqrt(n / len(tokens)) for bucket, n in bucket_counts.items()}


def reference_score(features, weights):
    return 1 / (
        1
        + math.exp(-sum(weights[bucket] * value for bucket, value in features.items()))
    )


@pytest.mark.together
def test_shard_averaging_matches_reference(spark):
    def featurize(texts):
        tokenized = TokenizedTexts.normalised(texts)
        return SparseFeatures.hashed((tokenized.hashes, tokenized.row))

    def compute_weight(z, n):
        return -math.copysign(max(abs(z) - 0.02, 0), z) / (
            (0.1 + math.sqrt(n)) / 2 + 0.001
        )

    rng = random.Random(4)
    rows = [
        (random_text(rng, 6, "aa" if i % 3 else "bb"), float(i % 3 > 0))
        for i in range(5200)
    ]
    examples_df = create_df(spark, "text string, target double", rows)
    sharded_df = examples_df.selectExpr(
        "xxhash64(*) AS draw", "pmod(hash(draw), 3) AS shard", "*"
    )
    sharded_rows = sorted(collect_rows(sharded_df))
    z = Counter()
    n = Counter()
    for _ in range(2):
        initial_state = Counter(z), Counter(n)
        for shard in (
            [row[2:] for row in sharded_rows if row[1] == shard_id]
            for shard_id in range(3)
        ):
            shard_z, shard_n = map(Counter, initial_state)
            for features, target in (
                (reference_features(text), target) for text, target in shard
            ):
                weights = {
                    bucket: compute_weight(shard_z[bucket], shard_n[bucket])
                    for bucket in features
                }
                error = reference_score(features, weights) - target
                for bucket, value in features.items():
                    step = math.sqrt(
                        shard_n[bucket] + (error * value) ** 2
                    ) - math.sqrt(shard_n[bucket])
                    shard_z[bucket] += error * value - step / 2 * weights[bucket]
                    shard_n[bucket] += (error * value) ** 2
            for total, updated, initial in zip(
                (z, n), (shard_z, shard_n), initial_state
            ):
                total.update(
                    {
                        i: (updated[i] - initial[i]) * len(shard) / len(rows)
                        for i in updated
                    }
                )
    fitted_weights = FtrlTrainer(passes=2).fit(examples_df, featurize).weights
    assert fitted_weights[list(z)] == pytest.approx(
        [compute_weight(z[bucket], n[bucket]) for bucket in z], abs=1e-9
    )


@pytest.mark.together
def test_votes_posteriors_and_scores_match_reference(spark):
    rng = random.Random(5)
    insults = [
        "idiot",
        "Stupid",
        "trash",
        "shut up",
        "f**k",
        "STOP!!",
        "you moron",
        "drop dead",
    ]
    texts = [
        random_text(rng, 60) if i % 4 else make_toxic_text(rng, insults)
        for i in range(200)
    ]
    docs_df = documents(spark, texts)
    model = train_toxicity(docs_df)
    votes = model.voters.votes(
        pa.array(texts), TokenizedTexts.normalised(pa.array(texts))
    )
    label_model = model.label_model
    scores = dict(collect_rows(score_toxicity(docs_df, model).drop("doc_id")))
    for text, doc_votes, posterior in zip(
        texts, votes.tolist(), label_model.posterior(votes)
    ):
        tokens = re.findall(r"\w+", text.lower())
        hits = [
            sum(token in lexicon.split() for token in tokens)
            for lexicon in LEXICONS.values()
        ]
        expected = [sum(hits) >= min_hits for min_hits in (1, 1, 2, 2, 3)] + [
            n > 0 for n in hits
        ]
        assert doc_votes == expected + [
            bool(re.search(pattern, text)) for pattern in PATTERNS.values()
        ]
        joint_probs = [1 - label_model.prior, label_model.prior]
        for lf_index, parent in enumerate(label_model.parents):
            vote_probs = label_model.chances[:, lf_index, int(doc_votes[parent])]
            joint_probs = joint_probs * (
                vote_probs if doc_votes[lf_index] else 1 - vote_probs
            )
        assert posterior == pytest.approx(joint_probs[1] / sum(joint_probs), abs=1e-9)
        features = reference_features(text) | dict(
            enumerate([1, *doc_votes], 1 << HASH_BITS)
        )
        assert scores[text] == pytest.approx(
            reference_score(features, model.classifier.weights)
        )


@pytest.mark.together
def test_local_and_distributed_fits_agree_with_70_labeling_functions(spark):
    rng = random.Random(6)
    insults = [f"grx{i}" for i in range(60)]
    docs_df = documents(
        spark,
        [make_toxic_text(rng, insults if i % 4 == 0 else ["ok"]) for i in range(400)],
    )
    labeling_functions = LabelingFunctions.of({word: word for word in insults})
    targets_df = create_df(spark, TARGETS_SCHEMA, [(1, 0.0)])
    local, distributed = (
        fit_label_model(docs_df, targets_df, labeling_functions, local_limit)
        for local_limit in (1000, 0)
    )
    assert len(local.parents) == 70 and distributed.prior == pytest.approx(
        local.prior, abs=1e-3
    )
    assert distributed.accuracies == pytest.approx(local.accuracies, abs=1e-3)
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, voters=labeling_functions)).count()
        == 300
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(40_000) < 0.2
    vote_probs = np.where(
        labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.02, 0.05, 0.01, 0.2, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(labels)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        lambda posterior: count_cooccurrences(patterns, counts, posterior(patterns))
    )
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [labels[fired].mean() for fired in votes.T], abs=0.06
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.15
    assert ((model.posterior(votes) > 0.5) == labels).mean() > (
        (votes.sum(1) > 2) == labels
    ).mean()


@pytest.mark.together
def test_toxicity_model_trains_without_labels(spark):
    rng = random.Random(2)
    insults = "idiot MORON pathetic stupid trash scum".split()
    texts = [
        random_text(rng, 60) if i % 8 else make_toxic_text(rng, insults)
        for i in range(800)
    ]
    docs_df = documents(spark, texts)
    clean_df = drop_toxic(docs_df, train_toxicity(docs_df, max_examples=400))
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        i for i in range(800) if i % 8
    ]


@pytest.mark.together
def test_mines_unlisted_insults_without_bias_from_near_duplicates(shuffling_spark):
    rng = random.Random(3)
    insults = [f"grxë{word}" for word in words(rng, 30)]
    texts = [
        random_text(rng, 60) if i % 8 else make_toxic_text(rng, insults)
        for i in range(800)
    ]
    duplicated_text = f"{make_toxic_text(rng, insults)} harmless teapots"
    texts += [f"{duplicated_text} {i}" for i in range(400)] + [
        f"{random_text(rng, 30)} harmless teapots"
    ]
    clean_ids = [*(i for i in range(800) if i % 8), 1200]
    labelled_ids = [*range(500), *range(800, 1200)]
    labels_df = create_df(
        shuffling_spark,
        LABELS_SCHEMA,
        [(i, 1, int(i not in clean_ids)) for i in labelled_ids],
    )
    docs_df = documents(shuffling_spark, texts)
    clean_df = drop_toxic(docs_df, train_toxicity(docs_df, labels_df))
    assert sorted(row.doc_id for row in clean_df.collect()) == clean_ids


@pytest.mark.together
@pytest.mark.parametrize("kind", MODELS)
def test_edge_case_scores_depend_only_on_text(spark, kind):
    train, score = MODELS[kind]
    rows = [*enumerate([*EDGE_CASE_TEXTS, "word " * 300_000, "x" * 600_000])]
    rows += [(None, "one"), (4, ""), (4, "")]
    labels = [
        (None, 1, 1),
        (0, 1, 1),
        (1, None, None),
        (4, 0, 0),
        (4, 1, 1),
        (8, 0, 0),
        (99, 1, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "score", kind)
    scored_df = score(
        docs_df,
        train(
            docs_df,
            with_clashing_columns(create_df(spark, LABELS_SCHEMA, labels), "text"),
        ),
    )
    results = collect_rows(scored_df.select("doc_id", "text", "score"))
    assert_same_rows([row[:2] for row in results], rows)
    score_by_text = {text or "": value for _, text, value in results}
    assert all(
        0 < value < 1 and value == score_by_text[text or ""]
        for _, text, value in results
    )
    assert_clashing_columns_preserved(scored_df)


@pytest.mark.together
@pytest.mark.parametrize("kind", MODELS)
def test_empty_training_set_gives_neutral_score(spark, kind):
    train, score = MODELS[kind]
    model = train(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert score(documents(spark, []), model).isEmpty()
    assert score(documents(spark, ["text"]), model).first().score == 0.5


@pytest.mark.together
@pytest.mark.parametrize(
    "query, fold, folds", [(quality_scores, 2, 4), (toxicity_scores, 0, 5)]
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, small_folder, tmp_path, query, fold, folds
):
    held_out_expr = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    projections = {
        "labels": [
            "doc_id",
            f"quality ^ {held_out_expr} AS quality",
            f"toxic ^ {held_out_expr} AS toxic",
        ],
        "documents": [
            "doc_id",
            "text",
            "'xx' AS lang",
            "'one' AS source",
            "0L AS n_chars",
        ],
    }
    for table_name, columns in projections.items():
        modified_df = load(spark, small_folder, table_name).selectExpr(*columns)
        modified_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))),
        collect_rows(query(spark, small_folder)),
    )
