"""Queries for road distances between cities and the resulting road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.neighbours import (
    symmetrize_distances,
    audit_edges,
    find_nearest_cities,
    city_pairs_within_group,
)
from pricepanel.plans import completion, distances, network
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import repartition_payloads
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.fetch_log import succeeded


def json_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the status, distance and distance unit from each successful route response."""
    responses = load(spark, folder, "route_responses").filter(succeeded())
    return distances.parse_route_fields(
        repartition_payloads(responses.select("response_id", "body"))
    ).drop("body")


def route_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return distances reported in a unit other than miles, with their value in miles."""
    return distances.find_unit_mismatches(load(spark, folder, "route_responses"))


def unordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct same-area city pairs that the distance table must cover."""
    return city_pairs_within_group(load(spark, folder, "panel_prices"), "area")


def distance_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pair the cities in each area, parse their distances from the responses, and write them."""
    panel, responses = load_all(spark, folder, "panel_prices", "route_responses")
    return distances.run_distance_job(panel, responses, Outputs.at(spark, output))


def distance_completion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate failed or unrequested pairs from known distances and write the full table."""
    tables = load_all(spark, folder, "panel_prices", "city_distances")
    return completion.run_completion_job(*tables, Outputs.at(spark, output))


def pending_route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city pairs still to be requested from the distance service, with their URLs."""
    panel, responses = load_all(spark, folder, "panel_prices", "route_responses")
    return distances.find_unanswered_pairs(panel, responses).drop("last_attempt")


def symmetrize_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned edge table: each pair in both directions, with its minimum distance."""
    return symmetrize_distances(load(spark, folder, "city_distances"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's 10 nearest neighbours, ranked by road distance."""
    return find_nearest_cities(load(spark, folder, "city_distances"))


def distance_edge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report self-loops and pairs with missing, conflicting or duplicate distances."""
    return audit_edges(load(spark, folder, "city_distances"))


def neighbour_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of imputation donors and count each one's priced cities."""
    return network.find_donor_components(
        *load_all(spark, folder, "panel_prices", "city_distances")
    )


def route_to_wholesale_market(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's shortest road path, possibly multi-hop, to a city with wholesale prices."""
    return network.find_nearest_markets(
        *load_all(spark, folder, "panel_prices", "city_distances")
    )
