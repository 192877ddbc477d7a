"""Landing zone queries: the source manifest, completeness audits and raw file scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.grids import explode_grid_rows
from pricepanel.plans import coverage, handover
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import checkpoint, repartition_payloads
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.csv_reports import parse_csv_grids
from pricepanel.sources.fetch_log import succeeded
from pricepanel.sources.json_files import parse_gazetteer_entries, malformed_gazetteers
from pricepanel.sources.manifest import expected_reports, known_areas
from pricepanel.sources.pages import parse_page_grids, parse_page_paragraphs
from pricepanel.sources.workbooks import unreadable_workbooks, parse_workbook_grids


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every expected price report for the known areas, with its URL or path."""
    return expected_reports(
        known_areas(*load_all(spark, folder, "price_pages", "price_workbooks"))
    )


def attach_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Join each expected page to its first successful response, or null if there is none."""
    pages = load(spark, folder, "price_pages")
    return coverage.attach_page_payloads(source_manifest(spark, folder), pages)


def empty_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List expected reports that yielded no table, with the reason, so they can be refetched."""
    pages, workbooks = load_all(spark, folder, "price_pages", "price_workbooks")
    grids = parse_workbook_grids(repartition_payloads(workbooks))
    return coverage.empty_sources(source_manifest(spark, folder), pages, grids)


def html_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the first table of each successfully fetched page into numbered rows of cells."""
    pages = (
        load(spark, folder, "price_pages")
        .filter(succeeded())
        .select("fetch_id", "body")
    )
    return explode_grid_rows(parse_page_grids(repartition_payloads(pages)))


def html_paragraph_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fetched page's paragraphs, which contain any notices and error messages."""
    pages = (
        load(spark, folder, "price_pages")
        .filter("body IS NOT NULL")
        .select("fetch_id", "body")
    )
    return parse_page_paragraphs(repartition_payloads(pages))


def workbook_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the first sheet of each workbook into numbered rows, and report unreadable files."""
    workbooks = load(spark, folder, "price_workbooks").select(
        "file_id", "file_name", "payload"
    )
    grids = checkpoint(parse_workbook_grids(repartition_payloads(workbooks)))
    Outputs.at(spark, output).report("unreadable_workbooks").replace(
        unreadable_workbooks(grids)
    )
    return explode_grid_rows(grids.drop("file_name"))


def csv_grid_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each CSV tax report into numbered rows of cells."""
    reports = load(spark, folder, "tax_reports").filter("file_type = 'csv'")
    return explode_grid_rows(
        parse_csv_grids(repartition_payloads(reports.select("report_id", "body")))
    )


def json_pairs_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the name and state of each gazetteer entry, and report malformed files."""
    files = load(spark, folder, "gazetteer_files")
    Outputs.at(spark, output).report("malformed_gazetteers").replace(
        malformed_gazetteers(files)
    )
    return parse_gazetteer_entries(files.select("file_id", "body"))


def stage_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive pages, workbooks and long-format prices; return row and byte counts per year."""
    tables = {name: load(spark, folder, name) for name in handover.ARCHIVED_TABLES}
    return handover.archive_tables(tables, Outputs.at(spark, output)).drop("outcome")
