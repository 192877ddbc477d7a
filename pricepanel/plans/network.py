"""Reachability of wholesale markets over the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import CITY, DESTINATION_KEY, ORIGIN_KEY, WHOLESALE
from pricepanel.operators.graph import connected_components, find_nearest_sources
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.neighbours import (
    city_struct,
    symmetrize_distances,
    unpack_city_struct,
    find_nearest_cities,
)
from pricepanel.runtime import checkpoint, run_concurrently


def find_donor_components(panel: DataFrame, distances: DataFrame) -> DataFrame:
    """Assign each city to its connected component in the nearest-neighbour graph.

    A component is named after its first city in sort order. ``n_priced`` of its ``n_cities`` have
    a wholesale price. If none has, repeated neighbour imputation cannot fill its missing prices.
    """
    edges = find_nearest_cities(distances).select(
        F.to_json(city_struct(ORIGIN_KEY)).alias("a"),
        F.to_json(city_struct(DESTINATION_KEY)).alias("b"),
    )
    endpoints = distances.select(
        F.inline(F.array(city_struct(ORIGIN_KEY), city_struct(DESTINATION_KEY)))
    )
    components, cities = run_concurrently(
        panel.sparkSession,
        lambda: connected_components(edges),
        lambda: _cities_with_market_flag(
            panel.unionByName(endpoints, allowMissingColumns=True)
        ),
    )
    members = (
        cities.withColumn("node", F.to_json(city_struct()))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(
        F.min(city_struct()).alias("least"),
        F.count("*").alias("n_cities"),
        F.count_if("is_market").alias("n_priced"),
    )
    group_name_cols = unpack_city_struct("least", ("group_city_name", "group_state"))
    members_with_stats = Lookup.of(component_stats).join(members, ["component"])
    return members_with_stats.select(*CITY, *group_name_cols, "n_cities", "n_priced")


def find_nearest_markets(panel: DataFrame, distances: DataFrame) -> DataFrame:
    """Find the nearest city with wholesale prices for each panel city; null if unreachable."""
    cities = _cities_with_market_flag(panel).withColumn("node", city_struct())
    edges = symmetrize_distances(distances.filter("road_distance >= 0")).select(
        city_struct(ORIGIN_KEY).alias("a"),
        city_struct(DESTINATION_KEY).alias("b"),
        F.col("road_distance").alias("length"),
    )
    routes = find_nearest_sources(edges, cities.filter("is_market").select("node"))
    return cities.join(routes, "node", "left").select(
        *CITY,
        F.col("distance").alias("route_distance"),
        *unpack_city_struct("source", ("market_city_name", "market_state")),
    )


def _cities_with_market_flag(panel: DataFrame) -> DataFrame:
    is_market = F.expr(f"max(market <=> '{WHOLESALE}' AND price IS NOT NULL)")
    return checkpoint(panel.groupBy(*CITY).agg(is_market.alias("is_market")))
