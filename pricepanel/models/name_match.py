"""Predict whether a label (``city``) and a candidate (``city_name``) refer to the same place.

The model is a logistic regression on string similarity features. It is fitted by iteratively
reweighted least squares, which needs only a few passes, and scored with native column expressions.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.similarity import jaro_winkler

# Accented Latin letters and their base letters.
_ACCENTED_CHARS = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED_CHARS = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED_CHARS)

# Names this many edits apart are treated as different, so Levenshtein can stop early.
_MAX_EDIT_DISTANCE = 5

# Keeps the weights finite when the training data is perfectly separable.
_L2_PENALTY = 1e-4

# The weights' last digits depend on task completion order. Rounding makes scores reproducible.
_DECIMAL_PLACES = 6


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the ``features`` array, computed from the two names only; null if either is null."""
    label, name = F.col("_label"), F.col("_name")
    features = F.array(
        jaro_winkler(label, name),
        jaro_winkler(F.reverse(label), F.reverse(name)),
        _scaled_edit_distance(label, name),
        _scaled_edit_distance(_longest_word(label), _longest_word(name)),
        (label.contains(name) & (name != "")).cast("double"),
        (name.contains(label) & (label != "")).cast("double"),
        F.log1p(F.abs(F.length(label) - F.length(name))),
        1 / (1 + F.least(F.length(label), F.length(name))),
    )
    normalized = pairs.withColumns(
        {"_label": _normalize_text("city"), "_name": _normalize_text("city_name")}
    )
    has_both_names = F.col("city").isNotNull() & F.col("city_name").isNotNull()
    return normalized.select(
        *pairs.columns, F.when(has_both_names, features).alias("features")
    )


def _normalize_text(col_name: str) -> Column:
    """Convert to uppercase, strip accents and punctuation, and collapse whitespace."""
    unaccented = F.regexp_replace(
        F.translate(col_name, _ACCENTED_CHARS, _UNACCENTED_CHARS), r"[\p{M}'’]", ""
    )
    return F.trim(F.regexp_replace(F.upper(unaccented), r"[^\p{L}\p{N}]+", " "))


def _longest_word(text: Column) -> Column:
    words = F.split(text, " ")
    words_with_length = F.transform(
        words, lambda word: F.struct(F.length(word), word.alias("word"))
    )
    return F.array_max(words_with_length)["word"]


def _scaled_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance as a fraction of ``_MAX_EDIT_DISTANCE``, capped at 1.

    Spark returns -1 when the distance exceeds the threshold, which ``pmod`` maps to the maximum.
    """
    return (
        F.pmod(
            F.levenshtein(left, right, _MAX_EDIT_DISTANCE - 1),
            F.lit(_MAX_EDIT_DISTANCE + 1),
        )
        / _MAX_EDIT_DISTANCE
    )


@dataclass(frozen=True)
class NameMatchModel:
    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, labelled_pairs: DataFrame) -> NameMatchModel:
        """Fit on the rows from ``with_features`` whose ``is_match`` is 0 or 1.

        If either class is missing, return an intercept-only model of the smoothed class prior.
        """
        training_df = labelled_pairs.filter(
            "features IS NOT NULL AND is_match IN (0, 1)"
        )
        n_positive, n_negative = training_df.selectExpr(
            "count_if(is_match = 1)", "count_if(is_match = 0)"
        ).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 1)))
        estimator = GeneralizedLinearRegression(
            labelCol="is_match", family="binomial", regParam=_L2_PENALTY, tol=1e-3
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        intercept, *weights = np.round(
            [model.intercept, *model.coefficients], _DECIMAL_PLACES
        ).tolist()
        return cls(intercept, tuple(weights))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Replace ``features`` with ``match_probability`` and the ``predicted`` class."""
        terms = "".join(
            f" + {w!r}D * features[{i}]" for i, w in enumerate(self.weights)
        )
        probability = (
            f"if(features IS NULL, NULL, 1 / (1 + exp(-({self.intercept!r}D{terms}))))"
        )
        return (
            pairs.withColumn("match_probability", F.expr(probability))
            .withColumn("predicted", F.expr("int(match_probability >= 0.5)"))
            .drop("features")
        )


def accuracy(scored: DataFrame) -> DataFrame:
    """Return the number of scored pairs with ground truth and the fraction predicted correctly."""
    return scored.filter("predicted IS NOT NULL AND is_match IN (0, 1)").selectExpr(
        "count(*) AS n_verdicts", "avg(int(predicted = is_match)) AS accuracy"
    )
