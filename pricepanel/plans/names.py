"""Resolve raw city labels to canonical city and state names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import CITY, STATE_FILES
from pricepanel.functions.similarity import round_score
from pricepanel.functions.text import title_case
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.matching import (
    HIGH_SIMILARITY,
    find_best_matches,
    cluster_similar_names,
    find_similar_names,
)
from pricepanel.operators.ranking import first_per_group
from pricepanel.runtime import checkpoint, run_concurrently
from pricepanel.sources.json_files import (
    parse_dictionary_entries,
    parse_gazetteer_entries,
)


def build_state_names(region_files: DataFrame) -> DataFrame:
    """Map each state code to its title-cased name and source dictionary file."""
    entries = parse_dictionary_entries(
        region_files.filter(F.col("file_name").isin(*STATE_FILES))
    )
    precedence = F.array_position(F.lit(list(STATE_FILES)), F.col("file_name"))
    return first_per_group(entries, ["key"], [precedence]).select(
        F.col("key").alias("state"),
        title_case("value").alias("state_name"),
        "file_name",
    )


def match_labels(
    prices: DataFrame, places: DataFrame, exhaustive: bool = True
) -> DataFrame:
    """Match each distinct label to its most similar place, with no minimum ``jw`` score."""
    labels = prices.select("city").distinct()
    return find_best_matches(labels, places, exhaustive=exhaustive).drop("match_rank")


def build_name_lookups(
    prices: DataFrame, gazetteer_files: DataFrame, region_files: DataFrame
) -> list[DataFrame]:
    """Build and checkpoint the label matches and state names that ``resolve_names`` takes.

    The scan that finds the distinct labels also computes ``n_rows`` for each.
    """
    labels = prices.groupBy("city").agg(F.count("*").alias("n_rows"))
    places = parse_gazetteer_entries(gazetteer_files)
    return run_concurrently(
        prices.sparkSession,
        lambda: checkpoint(find_best_matches(labels, places).drop("match_rank")),
        lambda: checkpoint(build_state_names(region_files)),
    )


def match_labels_by_area(prices: DataFrame, places: DataFrame) -> DataFrame:
    """Match each distinct (area, label) pair to the most similar place in the same area."""
    labels = prices.select("area", "city").distinct()
    return find_best_matches(labels, places, within=["area"]).drop("match_rank")


def build_label_dictionary(matches: DataFrame, states: DataFrame) -> DataFrame:
    """Map each raw label to its title-cased ``label`` and ``city_name``, state and state name.

    Matching uses the raw labels; title-casing is applied only here.
    """
    return matches.join(states, "state", "left").select(
        "city",
        title_case("city").alias("label"),
        title_case("city_name").alias("city_name"),
        "state",
        "state_name",
    )


def resolve_names(
    prices: DataFrame, matches: DataFrame, states: DataFrame
) -> DataFrame:
    """Add canonical names to every price row. String processing runs once per label.

    If ``matches`` includes ``n_rows``, ``prices`` is scanned only once, even in a shuffle join.
    """
    return (
        Lookup.of(build_label_dictionary(matches, states))
        .join(prices, ["city"], counts=matches if "n_rows" in matches.columns else None)
        .selectExpr(
            *(
                "area",
                "yr",
                "price_date",
                "city_name",
                "label AS city",
                "state",
                "state_name",
            ),
            *("grade", "market", "price"),
        )
    )


def worst_matches(matches: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` lowest-scoring inexact matches, worst first, numbered by ``review_rank``."""
    worst = (
        matches.filter("jw < 1")
        .select(round_score("jw").alias("score"), "city", *CITY, "jw")
        .orderBy("score", "city")
        .limit(n)
    )
    return (
        worst.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("matches"))
        .select(F.posexplode("matches"))
        .selectExpr("pos + 1 AS review_rank", "col.*")
        .drop("score")
    )


def find_spelling_variants(matches: DataFrame) -> DataFrame:
    """Return the places that two or more labels resolve to, with an array of those labels."""
    return (
        matches.filter("city_name IS NOT NULL")
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("n_spellings"),
            F.sort_array(F.collect_list("city")).alias("spellings"),
        )
        .filter("n_spellings > 1")
    )


def variant_spellings(matches: DataFrame) -> DataFrame:
    """Like ``find_spelling_variants``, but with one row per label to avoid collecting arrays."""
    counts = (
        matches.groupBy(*CITY)
        .agg(F.count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    return matches.join(counts, list(CITY)).select(*CITY, "n_spellings", "city")


def find_candidate_places(
    prices: DataFrame, places: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` candidate places for each label without a unique exact match."""
    places = checkpoint(places.select(*CITY).distinct())
    unique_names = (
        places.groupBy(F.col("city_name").alias("city")).count().filter("count = 1")
    )
    unresolved_labels = (
        prices.select("city").distinct().join(unique_names, "city", "left_anti")
    )
    return (
        find_best_matches(unresolved_labels, places, k=k)
        .filter("match_rank IS NOT NULL")
        .selectExpr("city", "match_rank AS candidate_rank", *CITY, "jw")
    )


def find_similar_places(
    places: DataFrame, threshold: float = HIGH_SIMILARITY
) -> DataFrame:
    """Return pairs of distinct places with identical names or a similarity >= ``threshold``."""
    lookup_a = Lookup.of(places.select(*CITY).distinct().toDF("a", "state_a"))
    lookup_b = lookup_a.narrowed(lambda df: df.toDF("b", "state_b"))
    similar_pairs = checkpoint(
        find_similar_names(lookup_a.table.select("a"), threshold)
    )
    return (
        lookup_b.join(lookup_a.join(similar_pairs, ["a"]), ["b"])
        .filter("a < b OR state_a < state_b")
        .selectExpr("a AS city_name_a", "state_a", "b AS city_name_b", "state_b", "jw")
    )


def cluster_spellings(
    quotes: DataFrame, threshold: float = HIGH_SIMILARITY
) -> DataFrame:
    """Cluster labels by transitive similarity; each cluster's most quoted label is ``leader``."""
    labels = checkpoint(
        quotes.groupBy("city").agg(F.count_distinct("quote_id").alias("n_quotes"))
    )
    assignments = cluster_similar_names(labels.select("city"), threshold).toDF(
        "city", "family"
    )
    members = labels.join(assignments, "city", "left").withColumn(
        "family", F.ifnull("family", "city")
    )
    clusters = members.groupBy("family").agg(
        F.min(F.struct(-F.col("n_quotes"), "city"))["city"].alias("leader"),
        F.count("*").alias("cluster_size"),
    )
    return (
        Lookup.of(clusters)
        .join(members, ["family"])
        .select("city", "leader", "cluster_size")
    )
