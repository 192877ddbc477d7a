"""Shortest-path distances for given node pairs, without computing all-pairs shortest paths.

A search from every node would reach a *hub*, such as a capital with a road to nearly every city,
and from there the whole graph. Instead, one search runs from each hub, giving every pair its
shortest distance via a hub. All other searches exclude hubs and are bounded by the known distance
to their farthest target. That radius shrinks as shorter paths are found, so searches stay local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.graph import connected_components
from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import measured, run_concurrently, store

# A hub's degree exceeds this multiple of the mean. The choice of hubs does not affect results.
HUB_FACTOR = 4.0
_MAX_HUBS = 16

_UNREACHABLE = float("inf")


def shortest_distances(
    edges: DataFrame, pairs: DataFrame, hub_factor: float = HUB_FACTOR
) -> DataFrame:
    """Return the shortest ``distance`` for each connected pair among the distinct ``pairs``.

    Both inputs have integer node IDs in ``a`` and ``b``. ``edges`` must be listed in both directions
    and have a non-negative ``length``. The search takes one iteration per edge of the longest path.
    """
    spark, edges = edges.sparkSession, store(edges)
    degrees, stats = measured(
        store,
        edges.groupBy("a").agg(F.count("*").alias("n_rows")),
        mean=F.avg("n_rows"),
    )
    hub_candidates = degrees.filter(F.col("n_rows") > hub_factor * (stats["mean"] or 0))
    hubs = [
        row.a for row in hub_candidates.orderBy(F.desc("n_rows"), "a").take(_MAX_HUBS)
    ]
    non_hub_edges = edges.filter(~F.col("a").isin(hubs) & ~F.col("b").isin(hubs))
    # A null target is never reached, which forces the search to visit every reachable node.
    sentinel_targets = degrees.filter(F.col("a").isin(hubs)).select(
        "a", F.lit(None).cast("long").alias("b"), F.lit(_UNREACHABLE).alias("distance")
    )
    hub_distances, components = run_concurrently(
        spark,
        lambda: _search_shortest_paths(edges, degrees, sentinel_targets).filter(
            "b IS NOT NULL"
        ),
        lambda: connected_components(non_hub_edges.filter("a < b")),
    )
    hub_distance_map = F.map_from_entries(
        F.collect_list(F.struct("a", "distance"))
    ).alias("to_hubs")
    nodes = hub_distances.groupBy(F.col("b").alias("node")).agg(hub_distance_map)
    upper_bounds = store(
        _distances_via_hubs(
            pairs, Lookup.of(nodes.join(components, "node", "full"), store)
        )
    )
    refined = _search_shortest_paths(
        non_hub_edges, degrees, upper_bounds.filter("by_byways")
    ).filter("is_target")
    return (
        upper_bounds.filter("NOT by_byways")
        .unionByName(refined, allowMissingColumns=True)
        .filter(F.col("distance") < _UNREACHABLE)
        .select("a", "b", "distance")
    )


def _distances_via_hubs(pairs: DataFrame, nodes: Lookup) -> DataFrame:
    """Return each pair's ``distance`` via a hub, with ``by_byways`` true if a hub-free path exists."""
    for endpoint in "ab":
        endpoint_lookup = nodes.narrowed(
            lambda df: df.toDF(endpoint, f"{endpoint}_hubs", f"{endpoint}_component")
        )
        pairs = endpoint_lookup.join(pairs, [endpoint])
    distance_via_hub = F.array_min(
        F.map_values(F.map_zip_with("a_hubs", "b_hubs", lambda _, a, b: a + b))
    )
    return pairs.select(
        "a",
        "b",
        F.ifnull(distance_via_hub, F.lit(_UNREACHABLE)).alias("distance"),
        F.expr("(a_component = b_component) IS TRUE AS by_byways"),
    )


def _search_shortest_paths(
    edges: DataFrame, degrees: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the ``distance`` from each source ``a`` to its targets and to all nearer nodes.

    ``targets`` holds the best distances known so far. Each iteration relaxes only the edges of
    nodes whose distance just improved, and drops the searches that have finished.
    """
    sources = targets.selectExpr(
        "a", "a AS b", "0D AS distance", "false AS is_target"
    ).distinct()
    results = reached = sources.withColumn("closer", F.lit(True)).union(
        targets.selectExpr("a", "b", "distance", "true", "false")
    )
    while (frontier := _build_frontier(reached)).measures["n_rows"]:
        candidates = (
            frontier.join(edges, ["a"], "inner", counts=degrees)
            .filter("distance + length < radius")
            .selectExpr("start AS a", "b", "distance + length AS offered")
        )
        reached = store(
            reached.join(
                frontier.table.selectExpr("start AS a").distinct(), "a", "left_semi"
            )
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("a", "b")
            .agg(
                F.expr("least(min(distance), min(offered)) AS distance"),
                F.expr("max(is_target) IS TRUE AS is_target"),
                F.expr("min(offered) < ifnull(min(distance), double('inf')) AS closer"),
            )
        )
        results = results.union(reached.filter("closer"))
    return results.groupBy("a", "b").agg(
        F.min("distance").alias("distance"), F.max("is_target").alias("is_target")
    )


def _build_frontier(reached: DataFrame) -> Lookup:
    """Return the nodes to expand next, with ``radius``, their search's largest target distance."""
    radii = (
        reached.filter("is_target").groupBy("a").agg(F.max("distance").alias("radius"))
    )
    within_radius = (
        reached.filter("closer").join(radii, "a").filter("distance < radius")
    )
    frontier = within_radius.selectExpr("a AS start", "b AS a", "distance", "radius")
    return Lookup.of(frontier, store, n_rows=F.count("*"))
