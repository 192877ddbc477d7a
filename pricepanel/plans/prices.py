"""Price jobs that transform landed pages and workbooks into the cleaned panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel import __version__
from pricepanel.conventions import ReportYearRanges
from pricepanel.operators.grids import extract_page_prices, workbook_prices
from pricepanel.operators.lookup import disable_broadcast
from pricepanel.operators.ranking import first_per_group_by_id
from pricepanel.plans import audits, names
from pricepanel.plans.coverage import empty_sources, get_latest_readable_workbooks
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import checkpoint, run_concurrently, repartition_payloads
from pricepanel.sources.fetch_log import get_first_successes, succeeded
from pricepanel.sources.manifest import expected_reports, known_areas, market_code
from pricepanel.sources.pages import parse_page_grids, parse_run_length_grids
from pricepanel.sources.workbooks import unreadable_workbooks, parse_workbook_grids


def is_panel_year(years: ReportYearRanges) -> Column:
    """Return a predicate for reports whose ``yr`` is in the panel's year range, if one is set."""
    return F.col("yr").between(*years.panel) if years.panel else F.lit(True)


def is_panel_page(years: ReportYearRanges = ReportYearRanges()) -> Column:
    """Return a predicate for fetches of the weekly pages included in the panel."""
    is_recent = F.col("yr") >= years.clean_pages_from
    return (F.col("frequency") == "WEEKLY") & is_recent & is_panel_year(years)


def report_columns() -> list[Column | str]:
    """Return the report-level columns carried onto each price row."""
    return ["area", "yr", "grade", market_code("market").alias("market")]


def select_first_successful_pages(pages: DataFrame) -> DataFrame:
    """Return the ``report_columns`` and ``body`` of the first successful fetch of each link."""
    first_successes = first_per_group_by_id(
        pages.filter(succeeded()), ["link"], ["attempt", "fetch_id"], "fetch_id"
    )
    return first_successes.select(*report_columns(), "body")


def tidy_pages(chosen: DataFrame) -> DataFrame:
    """Extract long-format prices from the output of ``select_first_successful_pages``."""
    return extract_page_prices(parse_run_length_grids(repartition_payloads(chosen)))


def tidy_workbooks(grids: DataFrame) -> DataFrame:
    """Extract long-format prices from the latest readable workbook for each file name.

    ``grids`` is the output of ``parse_workbook_grids``.
    """
    return workbook_prices(_select_latest_workbooks(grids))


def _select_latest_workbooks(grids: DataFrame) -> DataFrame:
    return get_latest_readable_workbooks(grids).select(*report_columns(), "grid")


def _tidy_reports(chosen: DataFrame) -> DataFrame:
    """Extract long-format prices from the union of the selected pages and workbooks."""
    pages = chosen.filter("body IS NOT NULL").drop("grid", "version")
    workbooks = chosen.filter("grid IS NOT NULL").drop("body", "version")
    return tidy_pages(pages).unionByName(workbook_prices(workbooks))


def run_weekly_job(
    pages: DataFrame,
    workbooks: DataFrame,
    gazetteer_files: DataFrame,
    region_files: DataFrame,
    outputs: Outputs,
    years: ReportYearRanges = ReportYearRanges(),
    reuse: bool = True,
) -> DataFrame:
    """Clean the weekly reports, resolve their names, write the ``prices`` stage and return it.

    Rows are not deduplicated. Payloads are parsed once into the ``long_prices`` snapshot, which
    all later steps read. Reruns are incremental: payloads are stored and cleaned only for changed
    years. With ``reuse=False`` or a new library version, all years are cleaned again.
    """
    spark = outputs.spark
    manifest = expected_reports(known_areas(pages, workbooks), years).filter(
        "frequency = 'WEEKLY'"
    )
    weekly_pages = pages.filter("frequency = 'WEEKLY'")
    long_prices = outputs.snapshot("long_prices", "yr")

    def parse_workbooks() -> tuple[DataFrame, DataFrame]:
        grids = checkpoint(parse_workbook_grids(repartition_payloads(workbooks)))
        return grids, _select_latest_workbooks(grids.filter(is_panel_year(years)))

    def update_long_prices() -> DataFrame:
        (grids, selected_workbooks), selected_pages = run_concurrently(
            spark,
            parse_workbooks,
            lambda: select_first_successful_pages(pages.filter(is_panel_page(years))),
        )
        selected_reports = selected_pages.unionByName(
            selected_workbooks, allowMissingColumns=True
        )
        long_prices.derive(
            selected_reports.withColumn("version", F.lit(__version__)),
            _tidy_reports,
            reuse,
        )
        return grids

    grids, *_ = run_concurrently(
        spark,
        update_long_prices,
        lambda: outputs.snapshot("weekly_pages", "yr").refresh(weekly_pages),
        lambda: outputs.snapshot("workbooks", "yr").refresh(workbooks),
    )
    prices = long_prices.read()
    (matches, states), *_ = run_concurrently(
        spark,
        lambda: names.build_name_lookups(prices, gazetteer_files, region_files),
        outputs.reporting(
            "empty_weekly_sources", empty_sources, manifest, pages, grids
        ),
        outputs.reporting("unreadable_workbooks", unreadable_workbooks, grids),
    )
    panel = names.resolve_names(prices, matches, states)
    run_concurrently(
        spark,
        lambda: outputs.stage("prices").replace(panel),
        outputs.reporting("imperfect_matches", names.worst_matches, matches),
        outputs.reporting("spelling_variants", names.variant_spellings, matches),
        outputs.reporting("western_coverage", audits.coverage_by_city, panel),
    )
    return panel


def build_daily_manifest(
    pages: DataFrame, workbooks: DataFrame, years: ReportYearRanges = ReportYearRanges()
) -> DataFrame:
    """List the daily pages expected for the known areas."""
    return expected_reports(known_areas(pages, workbooks), years).filter(
        "frequency = 'DAILY'"
    )


def run_daily_job(
    pages: DataFrame,
    workbooks: DataFrame,
    outputs: Outputs,
    years: ReportYearRanges = ReportYearRanges(),
) -> DataFrame:
    """Return every expected daily page with its raw grid, and report the pages without one."""
    manifest = build_daily_manifest(pages, workbooks, years)
    outputs.report("empty_daily_sources").replace(empty_sources(manifest, pages))
    first_successes = get_first_successes(
        pages.filter("contains(link, '/DAILY/')"), ["link"], "fetch_id"
    )
    grids = parse_page_grids(
        repartition_payloads(
            first_successes.selectExpr("link AS locator", "fetch_id", "body")
        )
    )
    return manifest.join(disable_broadcast(grids), "locator", "left").selectExpr(
        "area",
        "yr",
        "grade",
        "market",
        "fetch_id",
        "if(size(grid) > 0, grid, NULL) AS grid",
    )
