"""Queries that unpivot wide price reports to long format and run the end-to-end pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.plans import prices, reconciliation, revisions
from pricepanel.plans.outputs import Outputs
from pricepanel.plans.runs import Run
from pricepanel.runtime import checkpoint, repartition_payloads
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.workbooks import unreadable_workbooks, parse_workbook_grids


def tidy_html_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the weekly pages from 2010 onward to one row per label and date."""
    pages = load(spark, folder, "price_pages").filter(prices.is_panel_page())
    return prices.tidy_pages(prices.select_first_successful_pages(pages))


def tidy_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the daily pages to one row per label and date."""
    pages = load(spark, folder, "price_pages").filter("frequency = 'DAILY'")
    return prices.tidy_pages(prices.select_first_successful_pages(pages))


def tidy_workbook_prices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Unpivot the weekly workbooks to one row per label and column, and report unreadable files."""
    grids = checkpoint(
        parse_workbook_grids(
            repartition_payloads(load(spark, folder, "price_workbooks"))
        )
    )
    Outputs.at(spark, output).report("unreadable_workbooks").replace(
        unreadable_workbooks(grids)
    )
    return prices.tidy_workbooks(grids)


def union_sources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Union the weekly prices from pages and workbooks, keeping their raw labels."""
    return tidy_html_prices(spark, folder).unionByName(
        tidy_workbook_prices(spark, folder, output)
    )


def daily_weekly_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weekly mean of each label's daily prices with the weekly report's price."""
    return reconciliation.reconcile_daily_with_weekly(
        load(spark, folder, "price_pages")
    )


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that changed when a page was refetched or a workbook was redelivered."""
    return revisions.find_price_revisions(
        *load_all(spark, folder, "price_pages", "price_workbooks")
    )


def weekly_price_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the clean panel from weekly pages and workbooks, and write it with its reports."""
    tables = ("price_pages", "price_workbooks", "gazetteer_files", "region_files")
    return prices.run_weekly_job(
        *load_all(spark, folder, *tables), Outputs.at(spark, output)
    )


def daily_page_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each expected daily page with its table as a nested column, or null if it has none."""
    pages, workbooks = load_all(spark, folder, "price_pages", "price_workbooks")
    return prices.run_daily_job(pages, workbooks, Outputs.at(spark, output))


def main_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run or resume the price and tax jobs, and summarize their output tables."""
    return Run(folder, Outputs.at(spark, output)).clean()


def raw_to_combined(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run or resume all four stages, from the raw files to the combined panel."""
    return Run(folder, Outputs.at(spark, output)).build()
