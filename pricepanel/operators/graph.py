"""Connected components and shortest paths. Both run to convergence, regardless of graph depth."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint, slice_batches, measured

MAX_EDGES_PER_BATCH = 1 << 20


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH, level: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a ``component``, identified by one member.

    Each task contracts its local edges into star graphs, in chunks of bounded size. A node that
    belongs to several stars connects their centres, and this much smaller graph is solved
    recursively. Centres are chosen by a hash that is reseeded at each level, so even a long chain
    needs only logarithmically many levels, and no task has to hold all of a node's edges.
    """
    stars = _contract_edges(edges, links_at_once, seed=level)
    memberships, metrics = measured(
        checkpoint,
        stars.groupBy("node").agg(
            F.min_by("centre", F.xxhash64("centre", F.lit(level))).alias("component"),
            F.collect_set("centre").alias("centres"),
        ),
        n_links=F.sum(F.size("centres") - 1),
    )
    components = memberships.select("node", "component")
    if not metrics["n_links"]:
        return components
    centre_edges = memberships.selectExpr(
        "component AS a", "explode(centres) AS b"
    ).filter("a != b")
    # Coalesce, since full chunks contract much further than the same edges spread over all tasks.
    n_partitions = math.ceil(metrics["n_links"] / links_at_once)
    merged = connected_components(
        centre_edges.distinct().coalesce(n_partitions), links_at_once, level + 1
    )
    return (
        Lookup.of(merged.toDF("component", "merged"))
        .join(components, ["component"])
        .selectExpr("node", "ifnull(merged, component) AS component")
    )


def _contract_edges(edges: DataFrame, links_at_once: int, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, links_at_once):
            chunk.append(batch)
            if sum(map(len, chunk)) >= links_at_once:
                yield _local_components(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _local_components(pa.concat_batches(chunk))

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) a_draw", f"xxhash64(b, {seed}) b_draw"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    # Sorting keeps chunk boundaries deterministic when a task is retried. Stars from two different
    # chunkings would not connect the same nodes.
    return hashed.sortWithinPartitions("a", "b").mapInArrow(
        contract_partition, f"node {node_type}, centre {node_type}"
    )


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the node with the lowest hash in its component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.zeros(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["a_draw"], edges["b_draw"]])
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    edge_index = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
    labels = merge_components(np.arange(len(nodes)), edge_index)
    return pa.record_batch([nodes, nodes.take(labels)], ["node", "centre"])


def merge_components(labels: np.ndarray, edge_index: np.ndarray) -> np.ndarray:
    """Return the component ``labels`` after adding the edges in the 2 x n array ``edge_index``.

    A node's label is the smallest node index in its component.
    """
    labels = labels.copy()
    while edge_index.size:
        edge_index = labels[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
        np.minimum.at(labels, edge_index.max(0), edge_index.min(0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and shortest-path ``distance``.

    ``edges`` are directed from ``a`` to ``b`` and have a non-negative ``length``; ``sources`` has
    one row per ``node``. Each iteration relaxes only the outgoing edges of nodes whose distance
    has just improved.
    """
    best_routes = _build_route_lookup(
        sources.selectExpr("node AS a", "0D distance", "true closer", "node source")
    )
    source_nodes = best_routes.narrowed(lambda table: table.selectExpr("a AS b"))
    edges = checkpoint(source_nodes.join(edges, ["b"], "left_anti"))
    while best_routes.measures["n_closer"]:
        frontier = best_routes.narrowed(lambda table: table.filter("closer"))
        candidate_routes = frontier.join(edges, ["a"], "inner").selectExpr(
            "b AS a", "distance + length AS distance", "closer", "source"
        )
        # On a tie the existing route sorts first and is kept, which guarantees termination.
        best_routes = _build_route_lookup(
            best_routes.table.withColumn("closer", F.lit(False))
            .unionByName(candidate_routes)
            .groupBy("a")
            .agg(F.min(F.struct("distance", "closer", "source")).alias("route"))
            .select("a", "route.*")
        )
    return best_routes.table.selectExpr("a AS node", "distance", "source")


def _build_route_lookup(table: DataFrame) -> Lookup:
    return Lookup.of(table, n_closer=F.count_if("closer"))
