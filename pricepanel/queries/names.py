"""Queries that fuzzy-match the feed's city labels to the gazetteer and audit the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.similarity import jaro_winkler
from pricepanel.models import name_match
from pricepanel.plans import names
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import checkpoint, repartition_payloads
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.json_files import parse_gazetteer_entries


def region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build a state code to name lookup table from the province and territory dictionaries."""
    return names.build_state_names(load(spark, folder, "region_files"))


def canonical_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Add the canonical city name, state and state name to every row of the feed."""
    raw_prices, *lookup_files = load_all(
        spark, folder, "raw_prices", "gazetteer_files", "region_files"
    )
    return names.resolve_names(
        raw_prices, *names.build_name_lookups(raw_prices, *lookup_files)
    )


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each feed label to its canonical names, as a lookup table for other datasets."""
    return names.build_label_dictionary(
        fuzzy_best_match(spark, folder), region_dimension(spark, folder)
    )


def score_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jaro-Winkler similarity of each name pair submitted for review."""
    pairs = load(spark, folder, "name_reviews")
    return pairs.select("review_id", jaro_winkler("city", "city_name").alias("jw"))


def fuzzy_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each label to the most similar place in the entire gazetteer."""
    return names.match_labels(
        load(spark, folder, "raw_prices"), _load_places(spark, folder)
    )


def approx_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``fuzzy_best_match``, but skip the exhaustive search for labels with no close match."""
    raw_prices = load(spark, folder, "raw_prices")
    return names.match_labels(raw_prices, _load_places(spark, folder), exhaustive=False)


def blocked_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find each label's best match, blocking by area to disambiguate places with the same name."""
    return names.match_labels_by_area(
        load(spark, folder, "raw_prices"), _load_places(spark, folder)
    )


def imperfect_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 lowest-scoring matches for manual review."""
    return names.worst_matches(fuzzy_best_match(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find places that have more than one spelling in the feed."""
    return names.find_spelling_variants(fuzzy_best_match(spark, folder))


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three candidate places for each label without a unique exact match."""
    return names.find_candidate_places(
        load(spark, folder, "raw_prices"), _load_places(spark, folder)
    )


def similar_place_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of places whose names are similar enough to cause false matches."""
    return names.find_similar_places(_load_places(spark, folder))


def spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the feed's near-duplicate labels without using a gazetteer."""
    return names.cluster_spellings(load(spark, folder, "raw_prices"))


def name_match_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a name match classifier on the reviewed pairs, and score every pair.

    Every fifth review is held out from training, and the holdout accuracy is reported.
    """
    pairs = checkpoint(
        name_match.with_features(
            repartition_payloads(load(spark, folder, "name_reviews"))
        )
    )
    pairs = pairs.withColumn("held_out", F.expr("review_id % 5 = 0"))
    scored = name_match.NameMatchModel.fit(pairs.filter("NOT held_out")).score(pairs)
    report = Outputs.at(spark, output).report("name_match_accuracy")
    report.replace(name_match.accuracy(scored.filter("held_out")))
    return scored.select("review_id", "held_out", "match_probability", "predicted")


def _load_places(spark: SparkSession, folder: str) -> DataFrame:
    return parse_gazetteer_entries(load(spark, folder, "gazetteer_files"))
