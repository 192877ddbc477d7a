"""Pairs of cities and the road distances between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import (
    CITY,
    DESTINATION_KEY,
    NEIGHBOUR_COUNT,
    ORIGIN_KEY,
    CITY_PAIR_KEY,
)
from pricepanel.operators.ranking import top_k_per_group
from pricepanel.operators.tiles import cogroup_tiles
from pricepanel.runtime import checkpoint, measured


def city_struct(columns: Sequence[str] = CITY) -> Column:
    """Combine a name and a state column into a struct that sorts by name, then state."""
    return F.struct(
        *[F.col(column).alias(field) for column, field in zip(columns, CITY)]
    )


def unpack_city_struct(struct_col: str, aliases: Sequence[str] = CITY) -> list[Column]:
    """Split a ``city_struct`` column into its name and state, named by ``aliases``."""
    return [
        F.col(f"{struct_col}.{field}").alias(alias)
        for field, alias in zip(CITY, aliases)
    ]


def city_pairs_within_group(
    df: DataFrame, group_col: str, tile_rows: int = 1024
) -> DataFrame:
    """Return the distinct pairs of cities that share a ``group_col``, with origin < destination.

    Every pair is part of the output, so none can be pruned. Cities are deduplicated first, and
    large groups are split into tiles to distribute the self-join across the cluster.
    """
    members = df.select(group_col, *CITY).dropna().distinct()
    members, stats = measured(checkpoint, members, n_members=F.count("*"))
    return (
        cogroup_tiles(members, members, [group_col], tile_rows, stats["n_members"])
        .selectExpr("explode(lefts) AS origin", "rights")
        .selectExpr("origin", "explode(rights) AS destination")
        .filter("origin < destination")
        .select(
            *unpack_city_struct("origin", ORIGIN_KEY),
            *unpack_city_struct("destination", DESTINATION_KEY),
        )
        .distinct()
    )


def symmetrize_distances(distances: DataFrame) -> DataFrame:
    """Return each pair of different cities in both directions, with its minimum known distance."""
    swapped = [
        F.col(column).alias(name)
        for column, name in zip((*DESTINATION_KEY, *ORIGIN_KEY), CITY_PAIR_KEY)
    ]
    directions = F.array(F.struct(*CITY_PAIR_KEY), F.struct(*swapped))
    is_valid = F.col("road_distance").isNotNull() & (
        city_struct(ORIGIN_KEY) != city_struct(DESTINATION_KEY)
    )
    return (
        distances.filter(is_valid)
        .select(F.inline(directions), "road_distance")
        .groupBy(*CITY_PAIR_KEY)
        .agg(F.min("road_distance").alias("road_distance"))
    )


def rank_neighbours(edges: DataFrame, k: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Return each origin's ``k`` shortest edges, breaking ties by destination name and state.

    ``edges`` must already be deduplicated.
    """
    ranked = top_k_per_group(
        edges, ORIGIN_KEY, ["road_distance", *DESTINATION_KEY], k, "neighbour_rank"
    )
    return ranked.select(*CITY_PAIR_KEY, "neighbour_rank", "road_distance")


def find_nearest_cities(distances: DataFrame, k: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Return each city's ``k`` nearest neighbours, treating distances as symmetric."""
    return rank_neighbours(symmetrize_distances(distances), k)


def audit_edges(distances: DataFrame) -> DataFrame:
    """Report city pairs that are self-loops or have missing, conflicting or duplicate distances."""
    endpoints = (city_struct(ORIGIN_KEY), city_struct(DESTINATION_KEY))
    problem = (
        F.when(F.col("lesser") == F.col("greater"), "self")
        .when(F.col("min_distance").isNull(), "missing")
        .when(F.col("min_distance") != F.col("max_distance"), "conflict")
        .when(F.col("n_rows") > 1, "repeated")
    )
    return (
        distances.groupBy(
            F.least(*endpoints).alias("lesser"), F.greatest(*endpoints).alias("greater")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("road_distance").alias("min_distance"),
            F.max("road_distance").alias("max_distance"),
        )
        .select(
            *unpack_city_struct("lesser", ORIGIN_KEY),
            *unpack_city_struct("greater", DESTINATION_KEY),
            problem.alias("problem"),
            "n_rows",
            "min_distance",
            "max_distance",
        )
        .filter("problem IS NOT NULL")
    )
