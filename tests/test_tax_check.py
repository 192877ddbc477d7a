"""Test exact medians and tax schedule validation against retail prices."""

import random
from datetime import date, timedelta
from statistics import median

import pytest

from pricepanel.operators.medians import exact_medians
from pricepanel.plans.tax_check import validate_tax_schedule
from pricepanel.plans.taxes import TaxSchedule
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together


def test_exact_medians_for_groups_spanning_range_partitions(shuffling_spark):
    rng = random.Random(1)
    groups = {
        "busy": [rng.random() for _ in range(3000)],
        None: [2.0] * 500 + [7.0] * 500,
    }
    groups |= {
        f"{n}": [float(rng.randrange(4)) for _ in range(n)] for n in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(
        shuffling_spark, "key string, value double", [*rows, ("nulls", None)]
    )
    expected = [(key, len(values), median(values)) for key, values in groups.items()]
    assert_same_rows(collect_rows(exact_medians(df, ["key"], "value")), expected)


def test_detects_missing_misdated_and_incorrect_rate_changes(spark):
    weeks = [date(2016, 1, 5) + timedelta(7 * i) for i in range(8)]
    charged_taxes = [10.0, 10.0, 13.0, 16.0, 16.0, 20.0, 21.0, 25.0]
    rates = [
        ("VK", "", weeks[i], tax)
        for i, tax in [(1, 10.0), (2, 13.0), (4, 16.0), (7, 18.0)]
    ]
    panel = [
        (city, "VK", None, city, "north", 2016, week, "Premium", market, price, None)
        for city, scale in (("A", 1), ("B", 1), ("Slipped", 10))
        for week, tax in zip(weeks, charged_taxes)
        for market, price in (
            ("retail_exc_tax", 80.0),
            ("retail_inc_tax", scale * (85 + tax)),
        )
    ]
    schedule = TaxSchedule(create_df(spark, "tax_rates", rates))
    actual_df = validate_tax_schedule(
        create_df(spark, "panel_prices", panel), schedule
    ).orderBy("price_date")
    outcomes = [
        "no_rate",
        "agrees",
        "unscheduled",
        "differs",
        "unscheduled",
        "agrees",
        "differs",
    ]
    assert collect_rows(actual_df.select("n_series", "outcome")) == [
        (2, outcome) for outcome in outcomes
    ]
