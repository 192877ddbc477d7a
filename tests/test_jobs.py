"""Tests for job outputs and for resuming interrupted pipeline runs."""

import os
import random
import shutil
from datetime import date
from unittest.mock import patch

import pytest

from pricepanel import cli
from pricepanel.conventions import ReportYearRanges
from pricepanel.plans.distances import get_route_archive
from pricepanel.plans.outputs import STAGE_SCHEMAS, Outputs
from pricepanel.plans.runs import Run
from pricepanel.plans.workbook_folders import run_folder_job
from pricepanel.queries import landing, panel
from pricepanel.sources.storage import Location
from tests import awkward
from tests.expected import SQL, assert_query_result
from tests.plain import formats
from tests.plain import queries as plain
from tests.support import assert_same_rows, connect_duckdb, create_df, collect_rows


@pytest.fixture(scope="module")
def finished(spark, awkward_folder, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("finished")))
    cli.main(["build", "--inputs", awkward_folder, "--output", outputs.folder])
    return outputs


def versions(outputs):
    stage_versions = {name: outputs.stage(name).edition() for name in STAGE_SCHEMAS}
    return stage_versions | {"combined": outputs.combined().edition()}


def rewritten(outputs, previous_versions):
    return {
        name
        for name, version in versions(outputs).items()
        if version != previous_versions[name]
    }


def test_run_writes_stage_tables(finished, awkward_folder):
    rates = finished.stage("tax_html").read().union(finished.stage("tax_csv").read())
    assert_query_result(
        "weekly_price_job", finished.stage("prices").read().toArrow(), awkward_folder
    )
    assert_query_result("tax_schedule_job", rates.toArrow(), awkward_folder)
    assert_query_result(
        "raw_to_combined", finished.combined().read().toArrow(), awkward_folder
    )


def test_run_archives_raw_payloads(finished, awkward_folder):
    db = connect_duckdb(awkward_folder)
    weekly = db.sql("FROM price_pages WHERE frequency = 'WEEKLY'").fetchall()
    workbooks = db.sql("FROM price_workbooks").fetchall()
    assert_same_rows(
        collect_rows(finished.snapshot("weekly_pages", "yr").read()), weekly
    )
    assert_same_rows(
        collect_rows(finished.snapshot("workbooks", "yr").read()), workbooks
    )
    assert_query_result(
        "union_sources",
        finished.snapshot("long_prices", "yr").read().toArrow(),
        awkward_folder,
    )
    routes = collect_rows(
        get_route_archive(finished).read().select("response_id", "body").dropna()
    )
    assert routes
    assert set(routes) < set(
        db.sql("SELECT response_id, body FROM route_responses").fetchall()
    )


def test_run_reports_empty_and_unreadable_sources(finished, awkward_folder):
    db = connect_duckdb(awkward_folder)
    daily, weekly = (
        finished.report(f"empty_{freq}_sources").read() for freq in ("daily", "weekly")
    )
    assert_same_rows(collect_rows(daily.union(weekly)), plain.empty_source_audit(db))
    files = db.sql("SELECT file_id, payload FROM price_workbooks").fetchall()
    assert_same_rows(
        collect_rows(finished.report("unreadable_workbooks").read().select("file_id")),
        [
            (file_id,)
            for file_id, payload in files
            if formats.xlsx_grid(payload) is None
        ],
    )


def test_run_reports_match_quality_and_coverage(finished, awkward_folder):
    db = connect_duckdb(awkward_folder)
    for name, rows in {
        "raw_prices": finished.snapshot("long_prices", "yr").read(),
        "panel_prices": finished.stage("prices").read(),
        "combined": finished.combined().read(),
    }.items():
        db.from_arrow(rows.toArrow()).create_view(name, replace=True)
    expected = {
        "imperfect_matches": list(plain.imperfect_matches(db)),
        "spelling_variants": [
            (*place, label)
            for *place, labels in plain.spelling_variants(db)
            for label in labels
        ],
        "western_coverage": db.sql(SQL["western_coverage"]).fetchall(),
        "residual_missing": db.sql(
            """SELECT yr, city_name, state, market, grade, count(*) FROM combined
               WHERE price IS NULL AND price_imputed IS NULL GROUP BY ALL"""
        ).fetchall(),
    }
    for name, rows in expected.items():
        assert rows, name
        assert_same_rows(collect_rows(finished.report(name).read()), rows)


def test_fingerprint_changes_when_file_is_rewritten_with_same_size(spark, tmp_path):
    file = tmp_path / "part.parquet"
    folder = Location(spark, str(tmp_path))
    file.write_text("before")
    os.utime(file, (0, 0))
    before = folder.fingerprint()
    assert folder.fingerprint() == before
    file.write_text("after!")
    assert folder.fingerprint() != before


@pytest.mark.together
def test_run_resumes_and_rebuilds_only_stale_stages(
    spark, awkward_folder, tmp_path, stopped_before_commit
):
    inputs = str(shutil.copytree(awkward_folder, tmp_path / "inputs"))
    outputs = Outputs(spark, f"{tmp_path}/output")
    with stopped_before_commit(outputs.stage("distances").path):
        Run(inputs, outputs).build()
    assert outputs.stage("distances").edition() is None

    before = versions(outputs)
    assert_query_result(
        "raw_to_combined", Run(inputs, outputs).build().toArrow(), inputs
    )
    assert rewritten(outputs, before) == {"distances", "tax_rates", "combined"}

    before = versions(outputs)
    Run(inputs, outputs).build()
    assert rewritten(outputs, before) == set()

    awkward.write(inputs, {"tax_reports": awkward.tables(seed=8)["tax_reports"]})
    assert_query_result(
        "raw_to_combined", Run(inputs, outputs).build().toArrow(), inputs
    )
    assert rewritten(outputs, before) == {
        "tax_html",
        "tax_csv",
        "tax_rates",
        "combined",
    }

    before = versions(outputs)
    Run(inputs, outputs, ReportYearRanges(panel=(2017, 2018))).clean()
    assert rewritten(outputs, before) == {"prices"}
    assert collect_rows(outputs.stage("prices").read().select("yr").distinct()) == [
        (2017,)
    ]


@pytest.mark.together
def test_merge_and_distance_jobs_accept_csv_inputs(spark, awkward_folder, tmp_path):
    csv_inputs = Outputs(spark, f"{tmp_path}/given")
    outputs = Outputs(spark, f"{tmp_path}/output")
    for _ in range(2):
        changes = panel.stage_republish(spark, awkward_folder, csv_inputs.folder)
        assert_query_result("stage_republish", changes.toArrow(), awkward_folder)
    prices_arg, distances_arg, rates_arg = (
        f"--{name.replace('_', '-')}={csv_inputs.folder}/{name}"
        for name in ("prices", "distances", "tax_rates")
    )
    cli.main(
        ["merge", prices_arg, distances_arg, rates_arg, "--output", outputs.folder]
    )
    cli.main(
        [
            "distances",
            prices_arg,
            "--inputs",
            awkward_folder,
            "--output",
            outputs.folder,
        ]
    )
    output_tables = {
        "combined_panel": outputs.combined(),
        "distance_job": outputs.stage("distances"),
        "missing_by_year": outputs.report("missing_by_year"),
        "no_donor_audit": outputs.report("no_donor"),
        "residual_missing": outputs.report("residual_missing"),
    }
    for name, table in output_tables.items():
        assert_query_result(name, table.read().toArrow(), awkward_folder)
    conflicts = connect_duckdb(awkward_folder).sql(
        """SELECT state, tax_date, min(tax), max(tax) FROM tax_rates WHERE tax_date IS NOT NULL
           GROUP BY ALL HAVING min(tax) != max(tax)"""
    )
    assert len(conflicts)
    assert_same_rows(
        collect_rows(outputs.report("conflicting_rates").read()), conflicts.fetchall()
    )


@pytest.mark.together
def test_builds_panel_end_to_end_from_raw_files_and_downloads(spark, tmp_path):
    # The input files and the responses from both services are synthetic.
    def mock_service(link):
        if "origins=Aldervik,VK&destinations=Orm,VK" in link:
            return 200, '{"rows": [{"elements": [{"distance": {"text": "12 mi"}}]}]}'
        if link.endswith("Premium_Wholesale_WEEKLY_2016.htm"):
            return 200, "<table><tr><tr><tr><td>2016 DATE<td>1/5<tr><td>ORM*<td>60.4"
        return 404, "No such report."

    grid = [["Title"], ["Unit"], ["", "1/3"], ["ALDERVK", "70.5"], ["ORM"]]
    workbook = awkward.workbook(grid, random.Random(1))
    files = {
        "workbooks/Premium_Wholesale_WEEKLY_2017.xlsx": workbook,
        "workbooks/notes.xlsx": workbook,
        "taxes/levies_2019.csv": b"a\nb\nc\n,2016-01-01,2017-01-03\n,\nVeskara\nGasoline,13,17\n",
        "gazetteer/north.json": b'[["ALDERVIK", "VK"], ["ORM", "VK"]]',
        "regions/provinces.json": b'{"VK": "VESKARA"}',
        "regions/tax_headings.json": b'{"Veskara": "VK"}',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    folder_args = {
        f"--{kind}={tmp_path}/{kind}" for kind in (name.split("/")[0] for name in files)
    }
    inputs_arg = f"--inputs={tmp_path}/inputs"
    output = f"{tmp_path}/output"

    with patch.object(cli, "http_get", mock_service):
        for _ in range(2):
            cli.main(["land", inputs_arg, *folder_args, "--area=north"])
            cli.main(["fetch-pages", inputs_arg, f"--log={tmp_path}/pages", "--land"])
            cli.main(["clean", inputs_arg, "--output", output])
        assert not list(tmp_path.glob("output/_superseded/prices*"))
        cli.main(
            [
                "fetch-routes",
                inputs_arg,
                f"--log={tmp_path}/roads",
                "--cleaned",
                output,
                "--land",
            ]
        )
    cli.main(["build", inputs_arg, "--output", output])

    combined = Outputs(spark, output).combined().read()
    assert_same_rows(
        collect_rows(
            combined.select("price_date", "city_name", "tax", "price", "price_imputed")
        ),
        [
            (date(2016, 1, 5), "Orm", 13.0, 60.4, None),
            (date(2017, 1, 3), "Aldervik", 17.0, 70.5, None),
            (date(2017, 1, 3), "Orm", 17.0, None, 70.5),
        ],
    )


@pytest.mark.together
def test_snapshot_year_partition_can_be_read_independently(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        snapshot_stats = landing.stage_snapshot(spark, awkward_folder, str(tmp_path))
        assert_query_result("stage_snapshot", snapshot_stats.toArrow(), awkward_folder)
    pages = spark.read.parquet(f"{tmp_path}/snapshots/price_pages/yr=2009")
    expected = connect_duckdb(awkward_folder).sql(
        "SELECT * EXCLUDE yr FROM price_pages WHERE yr = 2009"
    )
    assert_same_rows(collect_rows(pages), expected.fetchall())


def test_cli_lists_and_runs_queries(spark, awkward_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "json_pairs_scan" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "json_pairs_scan",
            "--inputs",
            awkward_folder,
            "--output",
            str(tmp_path),
        ]
    )
    stored = spark.read.parquet(f"{tmp_path}/json_pairs_scan")
    assert_query_result("json_pairs_scan", stored.toArrow(), awkward_folder)
    assert (
        Outputs(spark, str(tmp_path)).report("malformed_gazetteers").read().count() == 7
    )


@pytest.mark.together
def test_folder_job_reports_outcome_for_every_file(spark, tmp_path):
    grid = [["Title"], ["Unit"], ["", "1/3", "1/10"], ["ORM", "70.5"]]
    files = {
        "Premium_Wholesale_WEEKLY_2017.xlsx": (
            "loaded",
            awkward.workbook(grid, random.Random(1)),
        ),
        "Premium_Wholesale_WEEKLY_2018.xlsx": ("unreadable", b""),
        "Premium_Wholesale_WEEKLY_2031.xlsx": ("unexpected", b"stray"),
        "_notes.gz": ("unexpected", b"stray"),
    }
    (folder := tmp_path / "any name").mkdir()
    for name, (_, content) in files.items():
        (folder / name).write_bytes(content)
    folders = [("north", str(folder)), ("south", f"{tmp_path}/none")]
    outputs = Outputs(spark, f"{tmp_path}/output")
    for _ in range(2):
        load_report = run_folder_job(
            create_df(spark, "area string, folder string", folders), outputs
        )
    outcomes = collect_rows(
        load_report.filter("outcome != 'absent'").select("base_name", "outcome")
    )
    assert dict(outcomes) == {name: outcome for name, (outcome, _) in files.items()}
    assert load_report.count() == 2 * 12 + 2
    prices = (
        outputs.snapshot("workbook_prices", "yr")
        .read()
        .select("area", "price_date", "price")
    )
    expected = [("north", date(2017, 1, 3), 70.5), ("north", date(2017, 1, 10), None)]
    assert_same_rows(collect_rows(prices), expected)
