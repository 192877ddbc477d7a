"""Test the HTML, workbook, CSV and JSON readers. All corrupt files are synthetic."""

import random

import pytest

from pricepanel.functions.markup import has_table
from pricepanel.operators.grids import explode_grid_rows
from pricepanel.plans.names import build_state_names
from pricepanel.plans.prices import tidy_pages, tidy_workbooks
from pricepanel.plans.taxes import extract_report_rates
from pricepanel.sources.csv_reports import parse_csv_grids, csv_records, read_csv_folder
from pricepanel.sources.json_files import (
    parse_gazetteer_entries,
    malformed_gazetteers,
    read_json_folder,
)
from pricepanel.sources.pages import first_table, first_table_runs
from pricepanel.sources.workbooks import (
    first_sheet,
    read_workbook_folder,
    unreadable_workbooks,
    parse_workbook_grids,
)
from tests import awkward
from tests.plain import formats
from tests.support import evaluate_column_function, create_df, collect_rows


@pytest.mark.parametrize(
    ("page", "grid"),
    [
        ("<p>no table</p><tr><td>stray", []),
        ("<table></table><table><tr><td>second", []),
        ("<table><tr><tr><td>a", [[""], ["a"]]),
        (
            "<TABLE><TR><TH>a&nbsp;<td> <b>b</b>&amp;c </td>lost<tr><td>d",
            [["a", "b&c"], ["d", ""]],
        ),
        (
            "<table><tr><td colspan=2>a<td COLSPAN = '0'>b<td colspan=x>c",
            [["a", "a", "b", "c"]],
        ),
        (
            "<table><tr><td colspan=000002>a<td colspan=100000>b",
            [["a"] * 2 + ["b"] * 100_000],
        ),
        ("<table><tr><td title='colspan=3 > 2'>a<td class=it's>b", [["a", "b"]]),
        (
            "<!-- <table> --><style><table></style><table><tr><td>a<!-- <td> -->b",
            [["ab"]],
        ),
        ("<table><tr><td>a<table><tr><td>b</table>c<td>d</table>", [["abc", "d"]]),
        ("<table><tr><td>1 < 2<td>cut<font title='a > b", [["1 < 2", "cut"]]),
    ],
)
def test_first_table(page, grid):
    assert first_table(page) == grid


def test_run_length_encoded_table_matches_reference_parser():
    rng = random.Random(6)
    for _ in range(500):
        cells = [f"<td colspan={rng.choice([1, 1, 2, 3, 9])}>{i}" for i in range(9)]
        page = "<table><tr>" + "".join(
            rng.sample([*cells, *["<tr>"] * 4], rng.randint(0, 13))
        )
        assert first_table(page) == formats.html_grid(page)
        assert len(first_table_runs(page)[1]) <= page.count("<td") + 1


def test_huge_colspan_is_expanded_only_for_retained_columns(spark):
    wide_cell = "<td colspan=2000000000>"
    titles = f"<table><tr>{wide_cell}Title<tr>{wide_cell}Unit{wide_cell}More"
    page = f"{titles}<tr><td>2016 DATE<td colspan=2>1/5<td>1/12{wide_cell}Notes<tr>{wide_cell}West"
    page += f"<tr><td>ORM<td>60.4{wide_cell}61.5"
    prices = tidy_pages(create_df(spark, "body string", [(page,)]))
    expected = [(5, "ORM", 60.4), (5, "ORM", 61.5), (12, "ORM", 61.5)]
    assert (
        sorted(collect_rows(prices.selectExpr("day(price_date)", "city", "price")))
        == expected
    )

    report = (
        f"{titles}<tr><tr><td><td colspan=3>2016-01-01<tr><td><tr>{wide_cell}Veskara"
    )
    reports = [("html", f"{report}<tr><td>Gasoline{wide_cell}13")]
    rates = extract_report_rates(
        create_df(spark, "file_type string, body string", reports),
        create_df(spark, "region_files", []),
    )
    assert collect_rows(rates.select("state_name", "tax")) == [("Veskara", 13.0)] * 3


def test_has_table_matches_parser(spark):
    rng = random.Random(1)
    fragments = [
        "<table>",
        "</TABLE>",
        "<tr>",
        "<tr",
        "<td>",
        "<!--",
        "-->",
        "<script>",
        "</script>",
    ]
    fragments += ["<track>", "<a b='", "'>", "<", "text", "<table ", ">", "<tables>"]
    pages = {"".join(rng.choices(fragments, k=6)) for _ in range(3000)}
    assert evaluate_column_function(spark, has_table, pages) == {
        page: bool(first_table(page)) for page in pages
    }


def test_grids_round_trip_through_html_and_workbooks():
    rng = random.Random(2)
    for _ in range(20):
        grid = [
            rng.choices([*awkward.LABELS, "61.5", "<td>", "&amp;"], k=5)
            for _ in range(4)
        ]
        assert first_table(awkward.page(grid, rng)) == grid
        assert first_sheet(awkward.workbook(grid, rng)) == grid


def test_sheet_range_spans_a1_to_last_populated_cell(spark):
    grid = [[], ["", "99", "n/a"], [], ["x"], ["", "", "", ""]]
    expected = [[None, None], [None, "99"], [None, None], ["x", None]]
    files = create_df(
        spark, "payload binary", [(awkward.workbook(grid, random.Random(3)),)]
    )
    assert collect_rows(explode_grid_rows(parse_workbook_grids(files))) == list(
        enumerate(expected, start=1)
    )


def test_sparse_sheet_does_not_pad_empty_rows():
    grid = [["a"], *[[]] * 100_000, [""] * 599 + ["stray"]]
    actual = first_sheet(awkward.workbook(grid, random.Random(3)))
    assert len(actual) == len(grid) and sum(map(len, actual)) == 2 * 600
    assert actual[-1][-1] == "stray"


def test_corrupt_workbook_does_not_raise():
    rng = random.Random(4)
    payload = awkward.workbook([["a", "1"]], rng)
    for offset in range(len(payload)):
        assert first_sheet(payload[:offset]) is None
        corrupted = payload[:offset] + rng.randbytes(1) + payload[offset + 1 :]
        assert first_sheet(corrupted) in (None, [["a", "1"]])


def test_csv_records_preserve_quoted_delimiters_and_skip_empty_lines():
    text = '\N{BYTE ORDER MARK}"a,""b""\r\nc", NA ,d\r\n\r\n,,\n' + "e" * 200_000
    expected = [
        ['a,"b"\r\nc', None, "d"],
        [None, None, None],
        ["e" * 200_000, None, None],
    ]
    assert csv_records(text) == expected


def test_reads_workbooks_from_folder(spark, tmp_path):
    area_dir = tmp_path / "lake side"
    area_dir.mkdir()
    grid = [["Title"], ["Unit"], ["", "1/3"], ["ALDERVIK", "110.5"]]
    name = "Premium_Retail (Incl. Tax)_WEEKLY_2017.xlsx"
    (area_dir / name).write_bytes(awkward.workbook(grid, random.Random(5)))
    (area_dir / "Premium_Wholesale_WEEKLY_2018.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "notes.txt").write_text("passed over")

    grids = parse_workbook_grids(read_workbook_folder(spark, str(tmp_path)))
    prices = tidy_workbooks(grids).drop("price_date")
    assert collect_rows(prices) == [
        ("lake side", 2017, "Premium", "retail_inc_tax", "ALDERVIK", 110.5)
    ]
    assert collect_rows(unreadable_workbooks(grids).select("market", "yr")) == [
        ("Wholesale", 2018)
    ]


def test_reads_flat_folder_with_misnamed_and_empty_files(spark, tmp_path):
    folder = tmp_path / "100% flat+é"
    folder.mkdir()
    workbook = awkward.workbook([["a"]], random.Random(5))
    names = [f"Premium_Wholesale_WEEKLY_{year}.xlsx" for year in (2017, 2018)] + [
        "notes.xlsx"
    ]
    for name, content in zip(names, [workbook, b"", workbook]):
        (folder / name).write_bytes(content)

    files = read_workbook_folder(spark, str(folder), area="north").orderBy("file_name")
    expected = [
        ("north", 2017, None),
        ("north", 2018, None),
        ("north", None, "misnamed"),
    ]
    assert collect_rows(files.select("area", "yr", "problem")) == expected
    assert collect_rows(
        unreadable_workbooks(parse_workbook_grids(files)).select("file_name")
    ) == [(names[1],)]
    assert (
        read_workbook_folder(spark, str(folder)).filter("problem = 'no_area'").count()
        == 2
    )


def test_reads_csv_and_json_files_from_folder(spark, tmp_path):
    (tmp_path / "levies.csv").write_text("É,b\n\n,\n", encoding="utf-8-sig")
    (tmp_path / "empty.json").touch()
    (tmp_path / "places.json").write_text('[[], ["ALDERVIK", "VK"]]')
    (tmp_path / "provinces.json").write_text('{"VK": "OLD", "VK": "VESKARA"}')

    grids = parse_csv_grids(read_csv_folder(spark, str(tmp_path))).select(
        "file_name", "grid"
    )
    assert collect_rows(grids) == [("levies.csv", [["É", "b"], [None, None]])]
    files = read_json_folder(spark, str(tmp_path)).select("file_name", "body")
    assert collect_rows(parse_gazetteer_entries(files)) == [
        ("places.json", 2, "ALDERVIK", "VK")
    ]
    assert sorted(collect_rows(malformed_gazetteers(files))) == [
        ("empty.json",),
        ("provinces.json",),
    ]
    assert collect_rows(build_state_names(files)) == [
        ("VK", "Veskara", "provinces.json")
    ]
