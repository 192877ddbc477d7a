"""Test report cleaning on hand-written examples, in both whole-grid and row-by-row formats."""

from datetime import date

import pytest

from pricepanel.operators import grids, sheets
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

PRICE_PAGE = [
    ["Weekly prices", "", "", ""],
    ["Cents per litre", "", "", ""],
    ["2016 DATE", "1/5", "1/12", "Average"],
    ["WEST", "WEST", "WEST", "WEST"],
    ["ALDERVIK", "61.5", "", "61.5"],
    ["NEW ORM", "62.0", "60.4*", "61.2"],
    ["ALDERVIK", "99", "Average", "99"],
    ["Western Ave(S)", "61.8", "60.4", "61.1"],
    ["", "", "", ""],
    ["NATIONAL AVERAGE", "63", "62", "62.5"],
    ["S-Simple average", "", "", ""],
]

TAX_REPORT = [
    *[["Title", None, None]] * 3,
    [None, "2016-01-01", "2016/4/1"],
    ["Gasoline", "1", None],
    [None, None, None],
    ["Veskara", None, None],
    ["Gasoline", "13", "17.5"],
    ["Diesel", "13", "18"],
    ["", "", ""],
    ["Jurnavik", "", ""],
    ["Gasoline", "", "9.5%"],
    ["Aviation Gasoline", "n/a", ""],
]


def make_grid_df(spark, grid):
    return create_df(spark, "sheet_id bigint, grid array<array<string>>", [(1, grid)])


def make_sheet_rows_df(spark, grid):
    rows = [(1, row_idx, cells) for row_idx, cells in enumerate(grid, start=1)]
    return create_df(
        spark, "sheet_id bigint, row_idx bigint, cells array<string>", reversed(rows)
    )


def test_extracts_prices_from_page(spark):
    expected = [
        (1, date(2016, 1, 5), "ALDERVIK", 61.5),
        (1, date(2016, 1, 12), "ALDERVIK", None),
        (1, date(2016, 1, 5), "NEW ORM", 62.0),
        (1, date(2016, 1, 12), "NEW ORM", 60.4),
    ]
    assert_same_rows(
        collect_rows(grids.extract_page_prices(make_grid_df(spark, PRICE_PAGE))),
        expected,
    )
    assert_same_rows(
        collect_rows(sheets.page_prices(make_sheet_rows_df(spark, PRICE_PAGE))),
        expected,
    )


def test_workbook_keeps_columns_with_invalid_dates(spark):
    grid = [
        ["Title"],
        ["Unit"],
        [None, "1/3", "2/29"],
        ["ORM", "110.5", None],
        ["(V)", "1", "1"],
    ]
    prices_df = grids.workbook_prices(
        make_grid_df(spark, grid).selectExpr("2017 AS yr", "grid")
    )
    expected = [(2017, date(2017, 1, 3), "ORM", 110.5), (2017, None, "ORM", None)]
    assert_same_rows(collect_rows(prices_df), expected)


def test_extracts_rates_from_tax_report(spark):
    expected = [
        (1, None, date(2016, 1, 1), 1.0),
        (1, "Veskara", date(2016, 1, 1), 13.0),
        (1, "Veskara", date(2016, 4, 1), 17.5),
        (1, "Jurnavik", date(2016, 4, 1), 9.5),
        (1, "Jurnavik", date(2016, 1, 1), None),
    ]
    assert_same_rows(
        collect_rows(grids.extract_levy_rates(make_grid_df(spark, TAX_REPORT))),
        expected,
    )
    assert_same_rows(
        collect_rows(sheets.levy_rates(make_sheet_rows_df(spark, TAX_REPORT))), expected
    )


def test_long_reports_are_not_truncated(spark):
    page = PRICE_PAGE[:3] + [[f"CITY {i // 2}", "1", "2", "3"] for i in range(60_000)]
    assert (
        grids.extract_page_prices(make_grid_df(spark, page).repartition(1)).count()
        == 60_000
    )
    report = TAX_REPORT[:4] + TAX_REPORT[5:9] * 15_000
    assert (
        grids.extract_levy_rates(make_grid_df(spark, report).repartition(1)).count()
        == 30_000
    )
