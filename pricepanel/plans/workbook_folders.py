"""Ingest flat folders of weekly workbooks, identified only by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import ReportYearRanges
from pricepanel.operators.grids import workbook_prices
from pricepanel.plans.outputs import Outputs
from pricepanel.plans.prices import report_columns
from pricepanel.runtime import checkpoint, create_local_dataframe
from pricepanel.sources.listing import list_files, with_payloads
from pricepanel.sources.manifest import expected_reports
from pricepanel.sources.workbooks import parse_workbook_grids

_FILE_KEY = ["area", "base_name"]


def run_folder_job(
    folders: DataFrame, outputs: Outputs, years: ReportYearRanges = ReportYearRanges()
) -> DataFrame:
    """Load the workbooks in each ``area``'s ``folder`` and write their prices in long format.

    Also write and return an audit report with one row per expected or present file. Each row has
    an ``outcome`` (``absent``, ``unexpected``, ``unreadable`` or ``loaded``) and summary
    statistics for the file's prices.
    """
    # All areas share the same dozen or so expected file names.
    placeholder_area = create_local_dataframe(outputs.spark, [("",)], "area string")
    expected_files = F.broadcast(
        expected_reports(placeholder_area, years)
        .filter("file_type = 'xlsx'")
        .selectExpr(
            "substring_index(locator, '/', -1) AS base_name", "yr", "grade", "market"
        )
    )
    listed_files = list_files(folders.select("area", "folder"), recursive=False)
    files = listed_files.withColumnRenamed("file_name", "base_name").join(
        expected_files, "base_name", "left"
    )
    grids = checkpoint(
        parse_workbook_grids(with_payloads(files.filter("yr IS NOT NULL")))
    )
    prices = outputs.snapshot("workbook_prices", "yr").replace(
        workbook_prices(grids.select("base_name", *report_columns(), "grid"))
    )
    file_outcomes = grids.selectExpr(
        *_FILE_KEY, "nvl2(grid, 'loaded', 'unreadable') AS outcome"
    ).union(files.filter("yr IS NULL").selectExpr(*_FILE_KEY, "'unexpected'"))
    expected_names = F.explode(
        F.lit([row.base_name for row in expected_files.collect()]).cast("array<string>")
    )
    price_stats = prices.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("price")).alias("n_missing"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.avg("price").alias("mean_price"),
    )
    file_audit = (
        folders.select("area", expected_names.alias("base_name"))
        .join(file_outcomes, _FILE_KEY, "full")
        .join(price_stats, _FILE_KEY, "left")
        .fillna({"outcome": "absent", "n_rows": 0, "n_missing": 0})
    )
    return outputs.report("workbook_files").replace(file_audit)
