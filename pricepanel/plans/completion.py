"""Completion job: estimate missing road distances from shortest paths over the known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import DESTINATION_KEY, ORIGIN_KEY, CITY_PAIR_KEY
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.neighbours import (
    city_struct,
    unpack_city_struct,
    city_pairs_within_group,
)
from pricepanel.operators.routes import shortest_distances
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import store


def run_completion_job(
    panel: DataFrame, distances: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write ``completed_distances`` for the merge job and return the rows with their outcomes."""
    completed = store(complete_distances(panel, distances))
    outputs.completed_distances().replace(completed)
    return completed


def complete_distances(panel: DataFrame, distances: DataFrame) -> DataFrame:
    """Return a distance for each city pair that shares an area or appears in ``distances``.

    The city that sorts first is the origin. Each non-null, non-negative distance is an undirected
    edge. ``outcome`` is ``measured`` for a pair with a direct edge, which uses its minimum length
    even if an indirect path is shorter; ``estimated`` for a pair that uses the shortest path
    through any other cities; and ``unreachable`` otherwise.
    """
    endpoints = city_struct(ORIGIN_KEY), city_struct(DESTINATION_KEY)
    pairs = store(
        distances.unionByName(
            city_pairs_within_group(panel, "area"), allowMissingColumns=True
        )
        .groupBy(
            F.least(*endpoints).alias("origin"),
            F.greatest(*endpoints).alias("destination"),
        )
        .agg(F.expr("min(if(road_distance >= 0, road_distance, NULL)) AS length"))
        .filter("origin != destination")
    )
    pairs = store(_with_node_ids(pairs))
    measured = pairs.filter("length IS NOT NULL")
    edges = measured.select("a", "b", "length").union(
        measured.select("b", "a", "length")
    )
    estimates = shortest_distances(
        edges, pairs.filter("length IS NULL").select("a", "b")
    )
    outcome = "nvl2(length, 'measured', nvl2(distance, 'estimated', 'unreachable')) AS outcome"
    return pairs.join(estimates, ["a", "b"], "left").selectExpr(
        *CITY_PAIR_KEY, "ifnull(length, distance) AS road_distance", outcome
    )


def _with_node_ids(pairs: DataFrame) -> DataFrame:
    """Add integer node IDs ``a`` and ``b``, which make the path search much cheaper."""
    cities = pairs.select(F.explode(F.array("origin", "destination"))).distinct()
    node_ids = cities.select("col", F.monotonically_increasing_id()).toDF("origin", "a")
    origin_ids = Lookup.of(node_ids, store)
    destination_ids = origin_ids.narrowed(lambda df: df.toDF("destination", "b"))
    pairs_with_ids = destination_ids.join(
        origin_ids.join(pairs, ["origin"]), ["destination"]
    )
    city_cols = [
        *unpack_city_struct("origin", ORIGIN_KEY),
        *unpack_city_struct("destination", DESTINATION_KEY),
    ]
    return pairs_with_ids.select(*city_cols, "a", "b", "length")
