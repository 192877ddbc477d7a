"""Incrementally update name matches as new labels and gazetteer files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.conventions import CITY
from pricepanel.functions.similarity import round_score
from pricepanel.operators.matching import find_best_matches
from pricepanel.runtime import checkpoint
from pricepanel.sources.tables import Table

_MATCHES_SCHEMA = (
    "city string, city_name string, state string, jw double, outcome string"
)


class MatchTable:
    """Manages the ``matches`` and ``places`` (candidates already processed) tables.

    A match's ``outcome`` is ``new`` or ``rematched`` once a later refresh inserts or updates it,
    and ``kept`` while it is unchanged since the initial load.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.matches = Table(spark, f"{base_dir}/matches", _MATCHES_SCHEMA, ["city"])
        self.places = Table(
            spark, f"{base_dir}/places", "city_name string, state string"
        )

    def refresh(self, prices: DataFrame, places: DataFrame) -> None:
        """Update matches from the labels in ``prices`` and from ``places``, new or already known.

        New labels are compared with all places. Known labels are compared only with new places
        that could reach their current score.
        """
        is_initial_load = not self.matches.exists()
        known_places = self.places.read()
        new_places = checkpoint(places.select(*CITY).subtract(known_places))
        candidates = known_places.union(new_places).withColumn("is_known", F.lit(False))
        if not is_initial_load:
            candidates = candidates.union(
                new_places.withColumn("is_known", F.lit(True))
            )

        existing_matches = self.matches.read().select(
            "city", _match_sort_key().alias("stored")
        )
        labels = (
            prices.select("city")
            .distinct()
            .join(existing_matches, "city", "full")
            .withColumn("is_known", F.col("stored").isNotNull())
        )
        outcome = F.when(F.col("is_known"), "rematched").otherwise(
            "kept" if is_initial_load else "new"
        )
        updates = (
            find_best_matches(
                labels, candidates, within=["is_known"], at_least=-F.col("stored.order")
            )
            .filter(~F.col("is_known") | (_match_sort_key() < F.col("stored")))
            .select("city", *CITY, "jw", outcome.alias("outcome"))
        )
        # Write places last so that a retry after a failure still treats them as new.
        self.matches.append(updates)
        self.places.append(new_places)


def _match_sort_key() -> Column:
    """Build a sort key that orders the best matches first and unmatched labels last."""
    return F.struct(F.ifnull(-round_score("jw"), F.lit(1.0)).alias("order"), *CITY)
