"""Test whitening against a dense in-memory SVD of the full dataset."""

import math

import numpy as np
import pytest

from pricepanel.llm import whitening
from pricepanel.llm.bidiagonal import Bidiagonal
from pricepanel.llm.queries import whitened_embeddings
from pricepanel.llm.queries_sql import WHITENING_DEVIATIONS_SQL
from pricepanel.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    run_reference_sql,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, create_df, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<double>"


def matrix_with_singular_values(values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2)
    )
    return left * values @ right


EDGE_CASE_MATRICES = {
    "random": np.random.default_rng(1).normal(size=(64, 64)),
    "one number": np.array([[-3.0]]),
    "identity": np.eye(9),
    "all tied": matrix_with_singular_values(np.ones(40)),
    "tied in groups": matrix_with_singular_values(np.repeat([5, 2, 1e-3, 0], 8)),
    "nearly tied": matrix_with_singular_values(1 + 1e-14 * np.arange(30) ** 2),
    "graded": matrix_with_singular_values(10.0 ** -np.arange(12)),
    "close pairs": np.diag(np.abs(np.arange(-15.0, 16)) + 2)
    + np.eye(31, k=1)
    + np.eye(31, k=-1),
    "zero diagonal": np.eye(6, k=1),
    "rank one": np.ones((7, 7)),
}


@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_singular_values_and_vectors_are_accurate_to_double_precision(name):
    matrix = EDGE_CASE_MATRICES[name] / np.linalg.norm(EDGE_CASE_MATRICES[name], 2)
    bidiagonal = Bidiagonal.of(matrix)
    squared_values = bidiagonal.squared_values()
    assert np.sqrt(squared_values) == pytest.approx(
        np.linalg.svdvals(matrix), abs=1e-14
    )
    squared_values = squared_values[squared_values > 1e-26]
    vectors = bidiagonal.right_vectors(squared_values)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(squared_values)), abs=1e-13)
    assert matrix.T @ matrix @ vectors == pytest.approx(
        vectors * squared_values, abs=1e-12
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = np.ones(20)
    superdiagonal = np.full(19, 100.0)
    squared_values = Bidiagonal(diagonal, superdiagonal, np.eye(20)).squared_values()
    assert squared_values[-1] < 1e-75 and squared_values.prod() == pytest.approx(
        1, rel=1e-13
    )


def assert_whitened(result_df, embeddings):
    """Assert that the query result matches exact integer arithmetic and a dense SVD."""
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in embeddings
    }
    n_dims = max(map(len, quantised.values()))
    quantised = {
        vec_id: (*vector, *[0] * (n_dims - len(vector)))
        for vec_id, vector in quantised.items()
    }
    distinct_vectors = sorted(set(quantised.values()))
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def mean_centre(vector):
        return [(n * x - total) / n for x, total in zip(vector, sums)]

    _, singular_values, components = np.linalg.svd(
        [mean_centre(v) for v in distinct_vectors], full_matrices=False
    )
    n_components = min(4, (singular_values > 1e-13 * singular_values[0]).sum())
    rows = sorted(collect_rows(result_df))
    assert [row[:3] for row in rows] == [
        (vec_id, component, n)
        for vec_id in sorted(quantised)
        for component in range(1, n_components + 1)
    ]
    for vec_id, _, _, deviation, *_, wide_deviation in rows:
        exact_deviation = sum(
            (n * x - total) ** 2 for x, total in zip(quantised[vec_id], sums)
        )
        assert deviation == (exact_deviation if exact_deviation < 2**63 else None)
        assert wide_deviation == (exact_deviation if exact_deviation < 10**38 else None)
    for i in range(n_components):
        actual, explained, error = np.array(
            [row[4:7] for row in rows[i::n_components]]
        ).T
        expected = [
            mean_centre(quantised[vec_id]) for vec_id in sorted(quantised)
        ] @ components[i]
        expected *= np.sign(expected @ actual) * math.sqrt(n) / singular_values[i]
        assert actual == pytest.approx(expected, abs=1e-9)
        assert explained == pytest.approx(
            singular_values[i] ** 2 / (singular_values**2).sum(), rel=1e-9
        )
        assert error.max() < 1e-9


@pytest.mark.together
def test_sample_embeddings_match_reference(spark, sample_folder):
    result_df = whitened_embeddings(spark, sample_folder)
    assert_whitened(
        result_df,
        run_reference_sql(sample_folder, "SELECT vec_id, embedding FROM embeddings"),
    )
    deviations_df = result_df.filter("component = 1").select("vec_id", "n", "deviation")
    assert_same_rows(
        collect_rows(deviations_df),
        run_reference_sql(sample_folder, WHITENING_DEVIATIONS_SQL),
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "vectors",
    [
        [[1.0, 2.0, 0.5]] * 40
        + [[-0.0, 1.0, 3.0], [0.0, 1.0, 3.0], [2.0], [], [0.25, 9.0, 1.0]],
        [
            [2.0**40, x, 3 * x, y]
            for x, y in [(1.0, 0.0), (2.0, 7.0), (4.0, 1.0), (5.0, 1.5)]
        ],
        [[2.0**100, 1.0], [-(2.0**99), 2.0], [0.0, 2.0**98]],
        [[3e4 * i + 0.5, 1e5 * (i % 7)] for i in range(-40, 41)],
        [[2.0**45, 1.0], [-(2.0**44), 2.0], [0.0, 2.0**43], [0.5, 0.25]],
    ],
    ids=[
        "copies and ragged",
        "flat and far out",
        "beyond longs",
        "wide by count",
        "wide by size",
    ],
)
def test_edge_case_embeddings_match_reference(spark, tmp_path, vectors):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    folder = write_tables(
        tmp_path, embeddings=list(enumerate([*vectors, *invalid_vectors]))
    )
    assert_whitened(whitened_embeddings(spark, folder), enumerate(vectors))


@pytest.mark.together
@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 1.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    folder = write_tables(tmp_path, embeddings=list(enumerate(vectors)))
    assert whitened_embeddings(spark, folder).collect() == []


def test_tree_reduction_resolves_variances_too_small_for_covariance_matrix(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(600, 6))
        @ matrix_with_singular_values(10.0 ** np.arange(0, -12, -2))
        + 3
    )
    df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())).repartition(7)
    model = fit_whitening(df, block_rows=25)
    expected = np.linalg.svdvals(vectors - vectors.mean(0)) ** 2 / 600
    assert model.variances == pytest.approx(expected, rel=1e-4, abs=0)
    assert (
        model.explained.sum() == pytest.approx(1) and identity_error(df, model) < 1e-4
    )
    assert (
        identity_error(df.selectExpr("transform(vector, x -> 2 * x) vector"), model)
        > 2.9
    )


@pytest.mark.together
def test_whiten_accepts_unseen_vectors_of_any_length_and_preserves_rows(spark):
    training_vectors = [[x, y] for x in (-2.0, 2.0) for y in (9.0, 11.0)]
    model = fit_whitening(create_df(spark, VECTORS_SCHEMA, enumerate(training_vectors)))
    rows = [
        (1, [4.0, 13.0]),
        (1, [4.0, 13.0]),
        (None, [2.0]),
        (2, [0.0, 10.0, 7.0]),
        (3, None),
    ]
    whitened_df = whiten(
        with_clashing_columns(create_df(spark, VECTORS_SCHEMA, rows), "whitened"), model
    )
    rounded_df = whitened_df.selectExpr(
        "vec_id", "transform(whitened, x -> round(x, 9))"
    )
    expected = [(1, [2, 3]), (1, [2, 3]), (None, [1, -10]), (2, [0, 0]), (3, None)]
    assert_same_rows(collect_rows(rounded_df), expected)
    assert_clashing_columns_preserved(whitened_df)


@pytest.mark.together
def test_fit_skips_invalid_vectors_and_rejects_too_many_dimensions(spark):
    def fit(*vectors):
        return fit_whitening(
            create_df(spark, VECTORS_SCHEMA, enumerate(vectors)), block_rows=2
        )

    invalid_vectors = [None, [1.0, None, 3.0], [math.inf] * 5]
    model = fit([1.0], *invalid_vectors, [3.0])
    assert (model.n, *model.mean, *model.variances) == pytest.approx((2, 2, 1))
    assert fit(*invalid_vectors).n == 0
    with pytest.raises(ValueError, match="dimensions"):
        fit([1.0], [0.5] * 5000)
