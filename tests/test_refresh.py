"""Test that an incremental snapshot refresh writes only the partitions that changed."""

from datetime import datetime
from pathlib import Path

import pytest

from pricepanel.plans.distances import update_route_archive, get_route_archive
from pricepanel.plans.outputs import Outputs
from pricepanel.plans.runs import Run
from pricepanel.queries import landing, prices
from pricepanel.sources.fingerprints import partition_fingerprints
from pricepanel.sources.published import Published
from tests import awkward
from tests.expected import assert_query_result
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

SCHEMA = "yr int, key string, value string"
ROWS = [
    (2016, "a", "1"),
    (2016, "b", None),
    (2017, "c", "3"),
    (None, "d", "4"),
    (-5, "e", "5"),
]

_BODY = "<table><tr><tr><tr><td>2016 DATE<td>1/5<tr><td>ORM<td>60.4"
LATE_PAGE = (
    10**6,
    "north",
    "WEEKLY",
    2016,
    "Premium",
    "Wholesale",
    "late",
    1,
    200,
    None,
    _BODY,
)


def list_files_by_year(folder):
    """Map each year partition to its Parquet files, whose names change on every write."""
    year_dirs = (year_dir for year_dir in Path(folder).glob("[!_]*/yr=*"))
    return {
        f"{year_dir.parent.name}/{year_dir.name}": set(year_dir.glob("*.parquet"))
        for year_dir in year_dirs
    }


def get_rewritten_years(files_before, folder):
    return {
        year
        for year, files in list_files_by_year(folder).items()
        if files != files_before.get(year)
    }


def test_refresh_updates_only_changed_partitions(spark, tmp_path):
    table = Published(spark, f"{tmp_path}/values", partition="yr")
    steps = [
        (ROWS, dict.fromkeys([2016, 2017, None, -5], "added")),
        (ROWS[::-1], {}),
        ([*ROWS, ROWS[2], ROWS[2]], {2017: "rewritten"}),
        ([*ROWS[:2], (None, "d", "5"), ROWS[4]], {2017: "dropped", None: "rewritten"}),
        (
            [*ROWS[:2], (2018, "f", "6")],
            {None: "dropped", -5: "dropped", 2018: "added"},
        ),
        ([], {2016: "dropped", 2018: "dropped"}),
        (ROWS[:1], {2016: "added"}),
    ]
    for rows, changes in steps:
        files_before = list_files_by_year(tmp_path)
        outcomes = table.refresh(
            create_df(spark, SCHEMA, rows).repartition(len(rows) + 1)
        )
        assert outcomes == {row[0]: "kept" for row in rows} | changes
        n_written = sum(outcome != "dropped" for outcome in changes.values())
        assert len(get_rewritten_years(files_before, tmp_path)) == n_written
        assert_same_rows(collect_rows(table.read()), rows)


def test_refresh_skips_unchanged_data_and_repairs_corrupt_partition(spark, tmp_path):
    table = Published(spark, f"{tmp_path}/values", partition="yr")
    df = create_df(spark, SCHEMA, ROWS)
    for _ in range(2):
        table.refresh(df)
    version = table.edition()
    assert set(table.refresh(df).values()) == {"kept"} and table.edition() == version
    list_files_by_year(tmp_path)["values/yr=2016"].pop().unlink()
    assert [
        year for year, outcome in table.refresh(df).items() if outcome != "kept"
    ] == [2016]
    assert_same_rows(collect_rows(table.read()), ROWS)
    assert set(table.refresh(df.toDF("yr", "key", "other")).values()) == {"rewritten"}


def test_fingerprint_is_sensitive_to_null_position(spark):
    cases = [
        ("a", None, []),
        (None, "a", []),
        ("a", "", ["b", None]),
        ("a", "", [None, "b"]),
    ]
    dfs = (
        create_df(spark, f"{SCHEMA}, cells array<string>", [(1, *values)])
        for values in cases
    )
    assert len({partition_fingerprints(df, "yr")[1] for df in dfs}) == len(cases)
    with pytest.raises(TypeError):
        partition_fingerprints(create_df(spark, SCHEMA, ROWS), "key")


def test_derive_recomputes_only_partitions_with_changed_sources(spark, tmp_path):
    table = Published(spark, f"{tmp_path}/values", partition="yr")
    computed_years = []

    def transform(source_df):
        computed_years.append({row.yr for row in source_df.collect()})
        return source_df.filter("key != 'e'").selectExpr("yr", "upper(key) AS key")

    for rows, reuse in [
        (ROWS, True),
        (ROWS, True),
        (ROWS[1:], True),
        (ROWS[1:], False),
    ]:
        table.derive(create_df(spark, SCHEMA, rows), transform, reuse)
        assert_same_rows(
            collect_rows(table.read()), [(yr, key.upper()) for yr, key, _ in rows[:-1]]
        )
    all_years = {row[0] for row in ROWS}
    assert computed_years == [all_years, set(), {2016}, all_years]


@pytest.mark.parametrize(
    ("query", "snapshots"),
    [
        (landing.stage_snapshot, ["price_pages"]),
        (prices.weekly_price_job, ["weekly_pages", "long_prices"]),
    ],
)
def test_rerun_with_new_page_rewrites_only_its_partition(
    spark, tmp_path, query, snapshots
):
    tables = awkward.tables()
    output = tmp_path / "output"
    for pages in (tables["price_pages"], [*tables["price_pages"], LATE_PAGE]):
        awkward.write(tmp_path, tables | {"price_pages": pages})
        files_before = list_files_by_year(output / "snapshots")
        assert_query_result(
            query.__name__, query(spark, str(tmp_path), str(output)).toArrow(), tmp_path
        )
    assert f"{snapshots[0]}/yr=2009" in files_before
    assert get_rewritten_years(files_before, output / "snapshots") == {
        f"{name}/yr=2016" for name in snapshots
    }


def test_pipeline_rerun_rewrites_only_changed_partition_of_combined_panel(
    spark, tmp_path
):
    tables = awkward.tables()
    output = tmp_path / "output"
    for pages in (tables["price_pages"], [*tables["price_pages"], LATE_PAGE]):
        awkward.write(tmp_path, tables | {"price_pages": pages})
        files_before = list_files_by_year(output)
        panel = Run(str(tmp_path), Outputs(spark, str(output))).build()
    assert_query_result("raw_to_combined", panel.toArrow(), tmp_path)
    assert len(files_before) > 1 and get_rewritten_years(files_before, output) == {
        "combined/yr=2016"
    }


def test_route_response_updates_only_affected_month_partitions(spark, tmp_path):
    def make_response(response_id, origin, destination, attempt, month):
        body = f'{{"rows": [{{"elements": [{{"distance": {{"text": "{response_id} mi"}}}}]}}]}}'
        endpoints = (origin, "VK", destination, "VK")
        return (
            response_id,
            *endpoints,
            "link",
            attempt,
            200,
            datetime(2019, month, 1),
            body,
        )

    cities = [("north", name, "VK") for name in "ABC"]
    panel = create_df(spark, "area string, city_name string, state string", cities)
    steps = [
        ((1, "A", "B", 2, 1), {201901: "added", None: "added"}, {1, None}),
        ((2, "A", "C", 1, 2), {201902: "added", None: "rewritten"}, {1, 2, None}),
        ((3, "A", "C", 2, 3), {}, {1, 2, None}),
        ((4, "A", "B", 1, 3), {201901: "dropped", 201903: "added"}, {2, 4, None}),
        ((5, "B", "C", 1, 3), {201903: "rewritten", None: "dropped"}, {2, 4, 5}),
    ]
    outputs = Outputs(spark, str(tmp_path))
    responses = []
    for response_args, changes, expected_miles in steps:
        responses.append(make_response(*response_args))
        outcomes = update_route_archive(
            panel, create_df(spark, "route_responses", responses), outputs
        )
        assert {
            month: outcome for month, outcome in outcomes.items() if outcome != "kept"
        } == changes
        stored = get_route_archive(outputs).read().collect()
        assert (
            len(stored) == 3 and {row.road_distance for row in stored} == expected_miles
        )
