"""Validate query results against reference SQL, plain Python versions or documented tolerances."""

import math
import pkgutil
from importlib import import_module
from statistics import fmean, median

import numpy as np
import pytest

from pricepanel import queries
from pricepanel.queries.economics_sql import QUARTERLY_MARGINS_SQL
from tests.plain import queries as plain
from tests.plain.formats import jaro_winkler
from tests.support import assert_same_rows, connect_duckdb, arrow_to_tuples

SQL = {
    name.removesuffix("_SQL").lower(): sql
    for module in pkgutil.iter_modules(queries.__path__)
    if module.name.endswith("_sql")
    for name, sql in vars(import_module(f"{queries.__name__}.{module.name}")).items()
    if name.endswith("_SQL")
}


def assert_query_result(name, result, folder):
    """Assert that the Arrow table ``result`` is correct for the query ``name`` on ``folder``."""
    db = connect_duckdb(folder)
    rows = arrow_to_tuples(result)
    if name in SQL:
        expected = db.sql(SQL[name])
        assert result.column_names == expected.columns
        assert db.from_arrow(result).types == expected.types
        assert_same_rows(rows, expected.fetchall())
    if name in _TOLERANCE_CHECKS:
        _TOLERANCE_CHECKS[name](rows, db)
    elif name not in SQL or hasattr(plain, name):
        assert_same_rows(rows, getattr(plain, name)(db))


def _approximate_matches(rows, db):
    expected_matches = {row[0]: row for row in plain.fuzzy_best_match(db)}
    places = {entry[2:] for entry in plain.json_pairs_scan(db)}
    assert sorted(row[0] for row in rows) == sorted(expected_matches)
    misses = []
    for label, name, state, score in rows:
        best_score = expected_matches[label][3] or 0
        if name is not None:
            assert (name, state) in places and score == pytest.approx(
                jaro_winkler(label, name)
            )
        if best_score == 1:
            assert (label, name, state, score) == expected_matches[label]
        elif best_score >= 0.9:
            misses.append(score != pytest.approx(best_score))
    assert sum(misses) <= math.ceil(0.05 * len(misses))


def _market_routes(rows, db):
    reachable_markets = plain.market_distances(db)
    assert sorted(row[:2] for row in rows) == sorted(reachable_markets)
    for row in rows:
        city, distance, market = row[:2], row[2], row[3:]
        if not reachable_markets[city]:
            assert row[2:] == (None, None, None)
            continue
        assert distance == pytest.approx(min(reachable_markets[city].values()))
        assert distance == pytest.approx(reachable_markets[city][market])
        assert city not in reachable_markets[city] or market == city


def _quantiles(rows, db):
    groups = db.sql(
        """SELECT state, yr, grade, market, list(price ORDER BY price) FROM panel_prices
           WHERE price IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    groups = {group[:4]: group[4] for group in groups}
    assert sorted(row[:4] for row in rows) == sorted(groups)
    for row in rows:
        prices, n = groups[row[:4]], row[4]
        assert n == len(prices) and list(row[5:]) == sorted(row[5:])
        for quantile, value in zip((0.05, 0.5, 0.95), row[5:]):
            allowed_values = [
                p
                for rank, p in enumerate(prices, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
            assert value in allowed_values


def _coverage_estimates(rows, db):
    exact_counts = db.sql(
        """SELECT state, coalesce(yr, 0), count(*), count(DISTINCT city_name), count(DISTINCT city),
                  count(DISTINCT (city_name, price_date))
           FROM panel_prices WHERE price IS NOT NULL AND price_date IS NOT NULL
           GROUP BY GROUPING SETS ((state, yr), (state))"""
    ).fetchall()
    for row, expected in zip(sorted(rows), sorted(exact_counts), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def _match_probabilities(rows, db):
    reviews = {
        review[0]: review[1:] for review in db.sql("FROM name_reviews").fetchall()
    }
    assert sorted(row[0] for row in rows) == sorted(reviews)
    scores, is_correct = {}, []
    for review_id, held_out, probability, predicted in rows:
        *names, verdict = reviews[review_id]
        assert held_out == (review_id % 5 == 0)
        assert scores.setdefault(tuple(names), probability) == probability
        if None in names:
            assert probability is None and predicted is None
            continue
        assert 0 <= probability <= 1 and predicted == (probability >= 0.5)
        if held_out and verdict is not None:
            is_correct.append(predicted == verdict)
    assert len(is_correct) < 100 or fmean(is_correct) >= 0.9


def _wholesale_predictions(rows, db):
    expected = db.sql(
        """SELECT city_name, state, price_date, grade, min(price), day(price_date) % 5 = 0
           FROM panel_prices WHERE market = 'wholesale' AND price_date IS NOT NULL GROUP BY ALL"""
    )
    assert_same_rows([row[:-1] for row in rows], expected.fetchall())
    assert all(math.isfinite(row[-1]) for row in rows)
    labeled_rows = [row[3:] for row in rows if row[4] is not None]
    test_rows = [
        (grade, price, predicted)
        for grade, price, held_out, predicted in labeled_rows
        if held_out
    ]
    if len(test_rows) >= 500:
        train_means = {
            grade: fmean(
                price
                for row_grade, price, held_out, _ in labeled_rows
                if row_grade == grade and not held_out
            )
            for grade in {row[0] for row in labeled_rows}
        }
        baseline_error = median(
            abs(train_means[grade] - price) for grade, price, _ in test_rows
        )
        assert (
            median(abs(predicted - price) for _, price, predicted in test_rows)
            <= baseline_error / 3
        )


def _margin_clusters(rows, db):
    assert_same_rows(
        [row[:-1] for row in rows], db.sql(QUARTERLY_MARGINS_SQL).fetchall()
    )
    clusters = np.array([row[-1] for row in rows])
    assert set(clusters) == set(range(min(4, len({row[2:6] for row in rows}))))
    if rows:
        vectors = np.array([row[2:6] for row in rows])
        centroids = np.array(
            [
                vectors[clusters == cluster_id].mean(0)
                for cluster_id in sorted(set(clusters))
            ]
        )
        nearest_clusters = np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(
            1
        )
        assert (nearest_clusters != clusters).sum() <= math.ceil(0.01 * len(rows))


_TOLERANCE_CHECKS = {
    "approx_best_match": _approximate_matches,
    "route_to_wholesale_market": _market_routes,
    "price_quantiles_approx": _quantiles,
    "coverage_counts_approx": _coverage_estimates,
    "name_match_model": _match_probabilities,
    "wholesale_price_model": _wholesale_predictions,
    "city_margin_clusters": _margin_clusters,
}
