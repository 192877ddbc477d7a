"""Tests for price outliers, the chained index and retail pass-through on synthetic panels."""

import random
from datetime import date, datetime, timedelta

import pytest

from pricepanel.plans.audits import find_price_outliers
from pricepanel.plans.dynamics import compute_chained_index, estimate_retail_response
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together


def panel(spark, prices):
    """Build a price panel from (city, week, price) tuples with an optional trailing market."""
    rows = [
        (
            city,
            "VK",
            None,
            city,
            "north",
            2016,
            date(2016, 1, 5) + timedelta(weeks=week),
            "Premium",
        )
        + (*(market or ["wholesale"]), price, datetime(2018, 1, 1))
        for city, week, price, *market in prices
    ]
    return create_df(spark, "panel_prices", rows)


def test_flags_only_the_outlier_on_days_with_few_prices(spark):
    prices = [
        ("A", 0, 61.0),
        ("B", 0, 6200.0),
        ("A", 1, 6.3),
        ("A", 2, 62.0),
        ("B", 2, 0.0),
    ]
    outliers = find_price_outliers(panel(spark, prices)).select("price", "places")
    assert_same_rows(collect_rows(outliers), [(6200.0, 2), (6.3, -1), (0.0, None)])


def test_chained_index_uses_matched_cities_and_resets_when_none_match(spark):
    prices = [
        ("A", 0, 50.0),
        ("A", 1, 55.0),
        ("B", 1, 90.0),
        ("B", 3, 45.0),
        ("A", 4, 70.0),
    ]
    index = compute_chained_index(panel(spark, prices)).orderBy("week_start").collect()
    assert [row.price_index for row in index] == pytest.approx([100, 110, 55, 100])


def test_retail_response_detects_immediate_increases_and_decreases_lagged_two_weeks(
    spark,
):
    rng = random.Random(1)
    cost = 60.0
    price = 70.0
    pending_decreases = [0, 0]
    prices = []
    for week in range(60):
        change = rng.uniform(-2, 2)
        pending_decreases.append(min(change, 0))
        cost = cost + change
        price = price + max(change, 0) + 0.5 * pending_decreases.pop(0)
        prices += [("A", week, cost), ("A", week, price, "retail_exc_tax")]
    actual = estimate_retail_response(
        panel(spark, prices), create_df(spark, "city_distances", [])
    )
    expected = [
        (0, 56, 1.0, 0.0),
        (1, 56, 0.0, 0.0),
        (2, 56, 0.0, 0.5),
        (3, 56, 0.0, 0.0),
    ]
    assert_same_rows(collect_rows(actual.drop("state", "grade")), expected)
