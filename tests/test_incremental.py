"""Tests that incremental merges are order-independent, idempotent and safe to interrupt."""

from datetime import date, datetime

import pytest

from pricepanel.incremental.current_prices import CurrentPrices
from pricepanel.incremental.match_table import MatchTable
from pricepanel.incremental.merged_schedule import MergedSchedule
from pricepanel.incremental.stored_panel import StoredPanel
from pricepanel.sources.catalog import load, load_all
from tests.expected import assert_query_result
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together


def test_price_upsert_is_atomic_and_idempotent(
    spark, awkward_folder, tmp_path, stopped_before_commit
):
    quotes = load(spark, awkward_folder, "raw_prices")
    newer = quotes.filter("quote_id >= 300")
    older = quotes.filter("quote_id < 500")
    store = CurrentPrices(spark, str(tmp_path))
    store.merge(newer)
    before = collect_rows(store.current.read())
    with stopped_before_commit(store.current.path):
        store.merge(older)
    assert_same_rows(collect_rows(store.current.read()), before)

    for batch in (older, newer):
        store.merge(batch)
        assert_query_result(
            "price_upsert", store.current.read().toArrow(), awkward_folder
        )
    undated = quotes.filter("price_date IS NULL").distinct()
    assert_same_rows(collect_rows(store.undated.read()), collect_rows(undated))


def test_schedule_merge_handles_out_of_order_and_repeated_loads(
    spark, awkward_folder, tmp_path
):
    reports, region_files = load_all(
        spark, awkward_folder, "tax_reports", "region_files"
    )
    store = MergedSchedule(spark, str(tmp_path))
    store.merge(reports.filter("edition > 2016"), region_files)
    store.merge(reports.filter("edition = 2016"), region_files)
    conflicts = collect_rows(store.conflicts.read())
    assert conflicts

    store.merge(reports, region_files)
    assert_query_result(
        "tax_schedule_merge", store.schedule.read().toArrow(), awkward_folder
    )
    assert_same_rows(collect_rows(store.conflicts.read()), conflicts)


def test_new_place_replaces_match_on_higher_score_or_tiebreak(
    spark, tmp_path, stopped_before_commit
):
    def refresh(labels, places):
        prices = create_df(spark, "city string", zip(labels))
        store.refresh(
            prices, create_df(spark, "city_name string, state string", places)
        )

    store = MatchTable(spark, str(tmp_path))
    refresh(
        ["ORM", "ALDERVIK", "DENHM"],
        [("ORM", "VK"), ("ALDERNEY", "VK"), ("DENHAM", "TL")],
    )
    second_batch = ["DENHAMM", "ORM"], [
        ("ORM", "HX"),
        ("ALDERVIKK", "RM"),
        ("DENHAM", "ZO"),
    ]
    with stopped_before_commit(store.places.path):
        refresh(*second_batch)
    expected = [
        ("ORM", "ORM", "HX", "rematched"),
        ("ALDERVIK", "ALDERVIKK", "RM", "rematched"),
        ("DENHM", "DENHAM", "TL", "kept"),
        ("DENHAMM", "DENHAM", "TL", "new"),
    ]
    for _ in range(2):
        refresh(*second_batch)
        assert_same_rows(collect_rows(store.matches.read().drop("jw")), expected)


def test_late_arriving_row_rewrites_only_its_year(spark, tmp_path):
    def create_prices_df(*prices):
        return create_df(
            spark,
            "panel_prices",
            [
                (
                    city,
                    "VK",
                    None,
                    city,
                    "north",
                    year,
                    date(year, 1, 5),
                    "Premium",
                    "wholesale",
                )
                + (price, datetime(2018, 1, 1))
                for city, year, price in prices
            ],
        )

    distances = [("A", "VK", "B", "VK", 1.0), ("A", "VK", "C", "VK", 2.0)]
    store = StoredPanel(
        spark,
        str(tmp_path),
        create_df(spark, "city_distances", distances),
        create_df(spark, "tax_rates", []),
    )
    first_batch = [
        ("A", 2015, None),
        ("C", 2015, 50.0),
        ("A", 2016, None),
        ("C", 2016, 60.0),
    ]
    store.add(create_prices_df(*first_batch, ("A", 2016, 99.0)), "first")
    for _ in range(2):
        store.add(create_prices_df(("B", 2016, 61.0), ("A", 2017, None)), "second")
    _, second_load_dir = sorted(tmp_path.glob("load-*"))
    written = collect_rows(
        spark.read.parquet(str(second_load_dir)).select("city_name", "yr").distinct()
    )
    assert sorted(written) == [("A", 2016), ("A", 2017), ("B", 2016)]
    stored = store.table.read()
    assert_same_rows(
        collect_rows(
            stored.filter("city_name = 'A'").select("yr", "price_imputed", "outcome")
        ),
        [
            (2015, 50.0, "kept"),
            (2016, 61.0, "updated"),
            (2016, None, "kept"),
            (2017, None, "inserted"),
        ],
    )
