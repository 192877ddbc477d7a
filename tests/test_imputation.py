"""Tests for nearest-neighbour price imputation and tax rate joins with hand-computed results."""

from datetime import date

import pytest

from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.plans.taxes import TaxSchedule, conflicting_rates, build_daily_calendar
from tests.support import assert_same_rows, create_df, collect_rows

PANEL_SCHEMA = "city_name string, state string, price_date date, grade string, market string, price double"

ROAD_DISTANCES = {
    "AB": 10.0,
    "AC": 20.0,
    "AD": 30.0,
    "BC": 15.0,
    "BD": 25.0,
    "CD": 12.0,
}
WEEKLY_PRICES = {
    5: [None, 50.0, 60.0, 70.0],
    12: [None, None, 61.0, 71.0],
    19: [None, None, None, 72.0],
}


def january_date(day):
    return date(2016, 1, day)


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        (city, "VK", january_date(day), "Premium", "wholesale", price)
        for day, prices in WEEKLY_PRICES.items()
        for city, price in zip("ABCD", prices)
    ]
    rows += [
        ("B", "VK", january_date(5), "Premium", "wholesale", 55.0),
        ("B", "TL", january_date(12), "Premium", "wholesale", 1.0),
        ("B", "VK", january_date(12), "Unleaded", "wholesale", 2.0),
        ("B", "VK", january_date(12), "Premium", "retail_exc_tax", 3.0),
        ("D", "VK", None, "Premium", "wholesale", None),
    ]
    return wholesale_cells(create_df(spark, PANEL_SCHEMA, rows))


@pytest.fixture(scope="module")
def two_nearest(spark):
    distances = [
        (a, "VK", b, "VK", distance) for (a, b), distance in ROAD_DISTANCES.items()
    ]
    return NeighbourImputer(create_df(spark, "city_distances", distances), k=2)


def test_imputes_only_from_observed_prices_of_nearest_cities(cells, two_nearest):
    imputed = two_nearest.fills(cells).selectExpr(
        "day(price_date)",
        "city_name",
        "city_name_destination",
        "rank_imputed",
        "price_imputed",
    )
    expected = [
        (5, "A", "B", 1, 50.0),
        (12, "A", "C", 2, 61.0),
        (12, "B", "C", 2, 61.0),
        (19, "A", None, None, None),
        (19, "B", None, None, None),
        (19, "C", "D", 1, 72.0),
    ]
    assert_same_rows(collect_rows(imputed), expected)


@pytest.mark.together
def test_imputed_prices_propagate_across_many_hops(spark):
    names = [f"Stop {i:02}" for i in range(27)]
    distances = [(a, "VK", b, "VK", 1.0) for a, b in zip(names, names[1:])]
    prices = [
        (name, "VK", january_date(5), "Premium", "wholesale", None)
        for name in [*names, "Island"]
    ]
    prices.append((names[0], "VK", january_date(5), "Premium", "wholesale", 50.0))
    propagated = NeighbourImputer(
        create_df(spark, "city_distances", distances), k=2
    ).relay(wholesale_cells(create_df(spark, PANEL_SCHEMA, prices)))
    expected = [(name, hops, 50.0, names[0]) for hops, name in enumerate(names) if hops]
    assert_same_rows(
        collect_rows(
            propagated.select("city_name", "hops", "price_imputed", "city_name_source")
        ),
        [*expected, ("Island", None, None, None)],
    )


@pytest.fixture(scope="module")
def rates(spark):
    rate_changes = [
        ("VK", 1, 13.0),
        ("VK", 1, 13.0),
        ("VK", 2, 1.0),
        ("VK", 2, 2.0),
        ("VK", 4, 17.5),
    ]
    rate_changes += [("TL", 3, 21.0), ("TL", 4, None)]
    rows = [(state, state, january_date(day), tax) for state, day, tax in rate_changes]
    return create_df(spark, "tax_rates", rows)


@pytest.mark.parametrize(("expires", "afterwards"), [(True, None), (False, 21.0)])
def test_attaches_tax_rate_effective_on_price_date(spark, rates, expires, afterwards):
    expected = [
        ("VK", date(2015, 12, 31), None),
        ("VK", january_date(3), 13.0),
        ("VK", january_date(4), 17.5),
        ("VK", None, None),
        ("TL", january_date(2), None),
        ("TL", january_date(4), 21.0),
        ("TL", january_date(5), afterwards),
        ("TL", date(9999, 1, 1), afterwards),
        ("JN", january_date(3), None),
    ]
    prices = create_df(
        spark, "state string, price_date date", [row[:2] for row in expected]
    )
    assert_same_rows(
        collect_rows(TaxSchedule(rates).attach(prices, expires).drop("tax_date")),
        expected,
    )


def test_conflicting_rates_are_reported_and_excluded_from_calendar(rates):
    assert collect_rows(conflicting_rates(rates)) == [("VK", january_date(2), 1.0, 2.0)]
    calendar = sorted(collect_rows(build_daily_calendar(rates)))
    assert [row[2] for row in calendar] == [
        None,
        None,
        21.0,
        21.0,
        13.0,
        13.0,
        13.0,
        17.5,
    ]
