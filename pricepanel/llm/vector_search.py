"""Exact top-k search over integer vectors, with coarse-to-fine pruning on segment statistics.

If two vectors are split into segments of length ``l``, their squared distance is at least the sum
over the segments of ``l * (difference of means ** 2 + difference of standard deviations ** 2)``,
and finer segments give a tighter bound (Hwang, Han and Ahn, 2012). Given the norms, a lower bound
on the distance is also an upper bound on the inner product. A candidate is pruned at the coarsest
level where its upper bound falls below the query's current k-th best score, and only the remaining
candidates are scored exactly.

Queries and candidates are partitioned into blocks. Each pair of blocks forms a task-sized tile,
which contributes at most k rows per query to the final ranking.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.frames import materialize_and_count
from pricepanel.llm.vectors import is_finite, to_matrix
from pricepanel.operators.ranking import top_k_per_group
from pricepanel.runtime import cpu_bound_task_count

BLOCK_ROWS = 8192

# Below this squared norm, no product or distance of two vectors overflows a long.
_MAX_SQUARED_NORM = 2.0**60

# A score that overflows a long is clamped, with the remainder in ``excess`` as sortable bytes.
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "excess": pa.binary(),
    }
)
_EXCESS_BYTES = 264

# If more than one in this many pairs remain, a dense matrix product is cheaper than gathering them.
_DENSE_SCORING_RATIO = 16

_QUERIES_PER_BATCH = 256
_MAX_CANDIDATES_PER_BATCH = 1024
_SENTINEL_SCORE = np.iinfo(np.int64).min


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    by_distance: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer-valued ``vector`` of any size and numeric type.
    The score is the inner product or, with ``by_distance``, the negative squared distance. Ranks
    start at 1 and ties are broken by the smaller id. A query never matches its own id, and gets
    fewer than ``k`` rows if there are too few candidates. A score that overflows a long is ranked
    correctly but returned as null.

    Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Duplicate ids are deduplicated by keeping the minimum vector. If either
    input is empty, so is the result. ``block_rows`` sets the tile size and doesn't affect results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        materialize_and_count(_select_valid_vectors(df)) for df in (queries, candidates)
    ]
    (queries, n_query_blocks), (candidates, n_candidate_blocks) = (
        (rows, max(math.ceil(n_rows / block_rows), 1)) for rows, n_rows in inputs
    )
    block_id_sql = "int(pmod(xxhash64(vec_id), {}))"
    all_blocks_sql = "explode(sequence(0, {} - 1))"
    tiled = (
        queries.selectExpr(
            "*",
            "true",
            block_id_sql.format(n_query_blocks),
            all_blocks_sql.format(n_candidate_blocks),
        )
        .union(
            candidates.selectExpr(
                "*",
                "false",
                all_blocks_sql.format(n_query_blocks),
                block_id_sql.format(n_candidate_blocks),
            )
        )
        .toDF("vec_id", "vector", "is_query", "down", "across")
    )
    tile_results = (
        tiled.repartition(cpu_bound_task_count(tiled.sparkSession), "down", "across")
        .groupBy("down", "across")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, by_distance),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )
    order_by = [
        F.desc("score"),
        F.desc(F.ifnull("excess", F.lit(_to_sortable_bytes(0)))),
        "vec_id",
    ]
    ranked = top_k_per_group(tile_results, ["query_id"], order_by, k, "rank")
    return ranked.selectExpr(
        "query_id", "rank", "vec_id", "nvl2(excess, NULL, score) AS score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(F.col("vec_id").cast("long"), "vector")
        .where(F.col("vec_id").isNotNull() & is_finite(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


class VectorBlock:
    """A block of vectors sorted by id, with segment statistics ordered from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self.levels = [
            self._statistics(length) for length in _segment_lengths(vectors.shape[1])
        ]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> VectorBlock:
        """Build a block from ``rows``, zero-padding the vectors to ``width``."""
        rows = rows.sort_by("vec_id")
        vectors = to_matrix(rows["vector"].combine_chunks(), width, np.int64)
        return cls(rows["vec_id"].to_numpy(), vectors)

    def _statistics(self, length: int) -> np.ndarray:
        """Return the mean and standard deviation of each segment.

        They are scaled so that their inner product is an upper bound on that of the vectors.
        """
        padded = np.pad(self.vectors, [(0, 0), (0, -self.vectors.shape[1] % length)])
        segments = padded.reshape(len(padded), padded.shape[1] // length, length)
        return math.sqrt(length) * np.hstack([segments.mean(2), segments.std(2)])


def _segment_lengths(width: int) -> list[int]:
    lengths = [2]
    while 8 * lengths[-1] <= width:
        lengths.append(4 * lengths[-1])
    return lengths[::-1]


def _search_tile(tile: pa.Table, k: int, by_distance: bool) -> pa.Table:
    vectors = tile["vector"].combine_chunks()
    width = max(int(vectors.value_lengths().to_numpy().max()), 1)
    may_overflow = np.square(to_matrix(vectors, width)).sum(1) >= _MAX_SQUARED_NORM
    is_query = tile["is_query"].to_numpy()
    query_rows = tile.filter(is_query & ~may_overflow)
    candidates = VectorBlock.of(tile.filter(~is_query & ~may_overflow), width)
    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(query_rows), _QUERIES_PER_BATCH):
        queries = VectorBlock.of(query_rows.slice(offset, _QUERIES_PER_BATCH), width)
        scores, ids = _search_block(queries, candidates, k, by_distance)
        query, rank = np.nonzero(scores != _SENTINEL_SCORE)
        results.append(
            np.stack([queries.ids[query], ids[query, rank], scores[query, rank]])
        )
    query_ids, ids, scores = np.concatenate(results, 1)
    tables = [
        pa.table(
            [query_ids, ids, scores, pa.nulls(len(ids), pa.binary())], _RESULT_SCHEMA
        )
    ]
    for query_mask, candidate_mask in (
        (may_overflow, True),
        (~may_overflow, may_overflow),
    ):
        query_mask = query_mask & is_query
        candidate_mask = candidate_mask & ~is_query
        if query_mask.any() and candidate_mask.any():
            rows = _search_bigint(
                tile.filter(query_mask),
                tile.filter(candidate_mask),
                width,
                k,
                by_distance,
            )
            tables.append(
                pa.Table.from_struct_array(pa.array(rows, pa.struct(_RESULT_SCHEMA)))
            )
    return pa.concat_tables(tables)


def _search_bigint(
    queries: pa.Table, candidates: pa.Table, width: int, k: int, by_distance: bool
) -> Iterator[tuple]:
    """Search the rare pairs that might overflow a long, using arbitrary-precision integers."""
    query_vectors, candidate_vectors = (
        np.frompyfunc(int, 1, 1)(
            to_matrix(table["vector"].combine_chunks(), width, object)
        )
        for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_pylist()
    for query_id, vector in zip(queries["vec_id"].to_pylist(), query_vectors):
        scores = (
            -np.square(candidate_vectors - vector).sum(1)
            if by_distance
            else candidate_vectors @ vector
        )
        sort_keys = (
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )
        for neg_score, vec_id in heapq.nsmallest(k, sort_keys):
            score = min(max(-neg_score, -(2**63)), 2**63 - 1)
            yield query_id, vec_id, score, (
                None if score == -neg_score else _to_sortable_bytes(-neg_score - score)
            )


def _to_sortable_bytes(number: int) -> bytes:
    return (number + 256**_EXCESS_BYTES // 2).to_bytes(_EXCESS_BYTES)


def _search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int, by_distance: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores and their candidate ids, best first."""
    n_queries = len(queries.ids)
    scores, ids = np.full((2, n_queries, k), _SENTINEL_SCORE)
    score_fn = partial(_score, queries, candidates, by_distance)
    for batch_slice in _growing_slices(len(candidates.ids), k):
        query, candidate = prune_candidates(
            queries, candidates, batch_slice, scores[:, -1], by_distance
        )
        products = _exact_inner_products(
            queries, candidates, batch_slice, query, candidate
        )
        batch_scores = score_fn(query, candidate, products)
        # Candidates are processed in id order, so a tie never displaces an existing result.
        improved_idx = np.flatnonzero(batch_scores > scores[query, -1])
        all_queries = np.append(np.repeat(np.arange(n_queries), k), query[improved_idx])
        all_scores = np.append(scores, batch_scores[improved_idx])
        all_ids = np.append(ids, candidates.ids[candidate[improved_idx]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_k_idx = order[
            np.searchsorted(all_queries[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        scores = all_scores[top_k_idx]
        ids = all_ids[top_k_idx]
    return scores, ids


def _growing_slices(n_rows: int, k: int) -> Iterator[slice]:
    """Yield slices of increasing size, so a k-th best score is available early for pruning."""
    start = 0
    while start < n_rows:
        stop = start + min(max(start, k + 1), _MAX_CANDIDATES_PER_BATCH)
        yield slice(start, stop)
        start = stop


def prune_candidates(
    queries: VectorBlock,
    candidates: VectorBlock,
    batch_slice: slice,
    thresholds: np.ndarray,
    by_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs in ``batch_slice`` that pass all pruning levels."""
    active_mask = queries.ids[:, None] != candidates.ids[batch_slice]
    # Generous tolerance for floating-point rounding error in the upper bounds.
    tolerance = 1e-9 * (
        queries.squared_norms + float(candidates.squared_norms[batch_slice].max())
    )
    thresholds = thresholds - tolerance
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        if _DENSE_SCORING_RATIO * np.count_nonzero(active_mask) > active_mask.size:
            query, candidate = np.indices(active_mask.shape, sparse=True)
            pair_idx = ...
            products = query_stats @ candidate_stats[batch_slice].T
        else:
            query, candidate = pair_idx = np.nonzero(active_mask)
            products = np.einsum(
                "ij,ij->i", query_stats[query], candidate_stats[batch_slice][candidate]
            )
        upper_bound = _score(
            queries,
            candidates,
            by_distance,
            query,
            candidate + batch_slice.start,
            products,
        )
        active_mask[pair_idx] &= upper_bound >= thresholds[query]
    query, candidate = np.nonzero(active_mask)
    return query, candidate + batch_slice.start


def _exact_inner_products(
    queries: VectorBlock,
    candidates: VectorBlock,
    batch_slice: slice,
    query: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    query_vectors = queries.vectors
    batch_vectors = candidates.vectors[batch_slice]
    fits_in_double = (
        max(queries.squared_norms.max(), candidates.squared_norms[batch_slice].max())
        < 2**53
    )
    if fits_in_double and _DENSE_SCORING_RATIO * len(query) > len(query_vectors) * len(
        batch_vectors
    ):
        return (query_vectors.astype(float) @ batch_vectors.T)[
            query, candidate - batch_slice.start
        ].astype(np.int64)
    return np.einsum("ij,ij->i", query_vectors[query], candidates.vectors[candidate])


def _score(
    queries: VectorBlock,
    candidates: VectorBlock,
    by_distance: bool,
    query: np.ndarray,
    candidate: np.ndarray,
    products: np.ndarray,
) -> np.ndarray:
    if by_distance:
        return (
            2 * products
            - queries.squared_norms[query]
            - candidates.squared_norms[candidate]
        )
    return products
