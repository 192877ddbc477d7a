"""Test the pruned top-k vector search against a brute-force reference that scores every pair."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.llm.queries import nearest_vectors
from pricepanel.llm.queries_sql import NEAREST_VECTORS_SQL
from pricepanel.llm.vector_search import VectorBlock, prune_candidates, search_top_k
from pricepanel.llm.vectors import quantise
from tests.llm.samples import run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k, by_distance=False):
    def score(a, b):
        pairs = zip_longest(a, b, fillvalue=0)
        return sum(-((x - y) ** 2) if by_distance else x * y for x, y in pairs)

    for query_id, vector in queries:
        ranked = sorted(
            (-score(vector, other), vec_id)
            for vec_id, other in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.together
def test_sample_embeddings_match_reference_sql(spark, sample_folder):
    actual = collect_rows(nearest_vectors(spark, sample_folder))
    assert_same_rows(actual, run_reference_sql(sample_folder, NEAREST_VECTORS_SQL))


@pytest.mark.together
@pytest.mark.parametrize("by_distance", [False, True])
@pytest.mark.parametrize("scale", [1, 40_000_001])
def test_handles_ties_ragged_lengths_and_skewed_vectors(spark, by_distance, scale):
    rng = random.Random(1)
    random_vectors = [
        [scale * rng.randint(-2, 2) for _ in range(rng.randrange(20))]
        for _ in range(400)
    ]
    rows = list(enumerate(rng.sample(random_vectors + [[scale] * 9] * 200, 600), -30))
    queries_df, candidates_df = (
        create_df(spark, VECTORS_SCHEMA, data) for data in (rows[::7], rows)
    )
    result_df = search_top_k(queries_df, candidates_df, 4, by_distance, block_rows=70)
    assert_same_rows(
        collect_rows(result_df), reference_top_k(rows[::7], rows, 4, by_distance)
    )


def test_bounds_prune_most_candidates_for_smooth_vectors():
    walks = np.random.default_rng(0).integers(-9, 10, (1000, 64)).cumsum(1)
    queries = VectorBlock(-1 - np.arange(20), walks[:20])
    candidates = VectorBlock(np.arange(1000), walks)
    scores = walks[:20] @ walks.T
    thresholds = np.sort(scores)[:, -5]
    remaining = set(
        zip(
            *prune_candidates(
                queries, candidates, slice(0, 1000), thresholds, by_distance=False
            )
        )
    )
    assert (
        set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= remaining
        and len(remaining) < 200
    )


@pytest.mark.together
def test_excludes_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [2.0]),
        (2, []),
        (2, []),
        (None, [1.0]),
    ]
    df = create_df(
        spark,
        "vec_id long, vector array<float>",
        [*rows, *enumerate(invalid_vectors, 10)],
    )
    df = with_clashing_columns(df.withColumn("vector", quantise(F.col("vector"), 256)))
    valid_rows = [(0, [128, -1]), (1, [256, 256]), (2, [])]
    assert_same_rows(
        collect_rows(search_top_k(df, df, 5)),
        reference_top_k(valid_rows, valid_rows, 5),
    )


@pytest.mark.together
@pytest.mark.parametrize("by_distance", [False, True])
def test_handles_very_large_finite_values(spark, by_distance):
    vectors = [
        [1.0, 0.0],
        [5e6, 0.0],
        [0.5, 2.0],
        [0.0, 2.0**120],
        [-(2.0**70), 3.0],
        [2.0**40],
    ]
    df = create_df(spark, "vec_id long, vector array<float>", enumerate(vectors))
    df = df.withColumn("vector", quantise(F.col("vector"), 256))
    quantised = [
        (vec_id, [int(256 * x) for x in vector])
        for vec_id, vector in enumerate(vectors)
    ]
    expected = [
        (*keys, score if abs(score) < 2**63 else None)
        for *keys, score in reference_top_k(quantised, quantised, 3, by_distance)
    ]
    assert by_distance or (0, 2, 1, 327_680_000_000) in expected
    assert_same_rows(collect_rows(search_top_k(df, df, 3, by_distance)), expected)


@pytest.mark.together
def test_returns_empty_without_queries_or_candidates(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    assert all(
        search_top_k(*dfs, 5).isEmpty()
        for dfs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
