"""Test that two versions of a stage table are diffed exactly, without a row-level shuffle."""

from datetime import date, timedelta
from itertools import product

import pytest

from pricepanel.conventions import GRADES, MARKET_CODES
from pricepanel.operators.editions import BUCKET_ROWS, count_changes
from pricepanel.plans.handover import export_stage_tables, republish
from pricepanel.plans.outputs import STAGE_SCHEMAS, Outputs
from tests.support import (
    assert_same_rows,
    create_df,
    count_shuffled_records,
    collect_rows,
)

pytestmark = pytest.mark.together

BASE_ROW = {
    **{"area": "north", "yr": 2016, "price_date": date(2016, 1, 5), "city_name": "Orm"},
    **{"city": "ORM", "state": "VK", "state_name": None, "grade": "Premium"},
    **{"market": "wholesale", "price": 0.3},
}


def diff_published_versions(spark, folder, before, after):
    """Publish two versions and return their change counts. Rows are overrides of ``BASE_ROW``."""

    def build_stage_tables(row_overrides):
        rows = [tuple((BASE_ROW | overrides).values()) for overrides in row_overrides]
        return {"prices": create_df(spark, STAGE_SCHEMAS["prices"], rows).coalesce(1)}

    outputs = Outputs(spark, str(folder))
    export_stage_tables(build_stage_tables(before), outputs)
    return republish(build_stage_tables(after), outputs)


def test_rows_are_shuffled_in_batches(spark, tmp_path):
    days = [date(2016, 1, 5) + timedelta(weeks=week) for week in range(100)]
    rows = [
        {"price_date": day, "city": city, "grade": grade, "market": market}
        for day, city, grade, market in product(
            days, "ABC", GRADES, MARKET_CODES.values()
        )
    ]
    diff_df = diff_published_versions(spark, tmp_path, rows[::2], rows)
    assert 0 < count_shuffled_records(diff_df) < len(rows) / 50
    assert collect_rows(diff_df) == [("prices", "VK", 900, 1800, 900)]


def test_row_counts_as_new_when_any_value_differs(spark, tmp_path):
    unchanged = [
        {},
        {"price": None},
        {"price": float("nan")},
        {"price_date": None, "price": 5.0},
    ]
    unchanged += [{"grade": "a,b", "market": "c"}, {"grade": None, "market": "d"}]
    new = [
        {"grade": "a", "market": "b,c"},
        {"grade": "d", "market": None},
        {"price": 0.1 + 0.2},
    ]
    new += [{"price_date": day} for day in (date(2017, 1, 5), date(2016, 1, 6), None)]
    new += [{name: "other"} for name in ("area", "city_name", "city", "state_name")]
    new += [{"yr": 2017}, {"city": "a\nb"}, {"city": "a\\nb"}, {"city": "a\tb"}]
    before = [*unchanged, {"price": 0.0}]
    after = [*unchanged, {"price": -0.0}, *new, *new]
    diff_df = diff_published_versions(
        spark, tmp_path, [*before, {"state": "TL"}], after
    )
    assert collect_rows(diff_df) == [
        ("prices", "VK", len(before), len(after), len(new))
    ]


@pytest.mark.parametrize("n_buckets", [1, 50])
def test_new_rows_are_deduplicated_across_batches_and_tasks(shuffling_spark, n_buckets):
    def make_version(n_rows, n_distinct):
        return shuffling_spark.range(0, n_rows, 1, 2).selectExpr(
            r"if(id % 2 = 0, NULL, 'É\t\n') AS state", f"id % {n_distinct} AS city"
        )

    before = make_version(600, 200)
    after = make_version(440_000, 1000)
    diff_df = count_changes(
        before, after, "state", ["city"], (n_buckets - 1) * BUCKET_ROWS
    )
    assert_same_rows(
        collect_rows(diff_df), [(state, 300, 220_000, 400) for state in (None, "É\t\n")]
    )


def test_first_version_counts_all_distinct_rows_as_new(spark, tmp_path):
    prices = create_df(spark, STAGE_SCHEMAS["prices"], [tuple(BASE_ROW.values())] * 2)
    diff_df = republish({"prices": prices}, Outputs(spark, str(tmp_path)))
    assert collect_rows(diff_df) == [("prices", "VK", 0, 2, 1)]
