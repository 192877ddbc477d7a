"""Queries that reshape and audit the saved report sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.conventions import PRICE_HEADER_ROW, TAX_HEADER_ROW, TITLE_ROWS
from pricepanel.operators import sheets
from pricepanel.plans.taxes import with_state_codes
from pricepanel.sources.catalog import load

_TAIL_ROWS = 15


def unpivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each sheet to one row per body cell, with its row label and column header."""
    header_row = F.when(F.col("layout") == "tax", TAX_HEADER_ROW).otherwise(
        PRICE_HEADER_ROW
    )
    return sheets.unpivot(load(spark, folder, "sheet_rows"), header_row)


def header_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price page cell with the date from its sheet's ``DATE`` row."""
    body = _filter_rows_after(TITLE_ROWS, _load_sheet_rows(spark, folder, "page"))
    return sheets.explode_dated_cells(body.select(*sheets.ROW_KEY, "cells"))


def header_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the price page headers to show which columns are dropped during cleaning."""
    date_columns = sheets.find_date_columns(
        _filter_rows_after(TITLE_ROWS, _load_sheet_rows(spark, folder, "page"))
    )
    return date_columns.select("sheet_id", F.inline("columns"))


def block_heading(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tax sheet body row with its block number and state heading."""
    body = _filter_rows_after(TAX_HEADER_ROW, _load_sheet_rows(spark, folder, "tax"))
    return sheets.with_block_headings(sheets.with_block_numbers(body))


def dropped_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each price page row as data or by the reason it is dropped."""
    return sheets.classify_rows(_load_sheet_rows(spark, folder, "page"))


def sheet_layout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each price page for the single date row and ``Average`` column cleaning expects."""
    return sheets.audit_layouts(_load_sheet_rows(spark, folder, "page"))


def sheet_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last rows of each sheet, where new footnotes and summary rows appear."""
    return sheets.get_last_rows(
        _filter_rows_after(TITLE_ROWS, load(spark, folder, "sheet_rows")), _TAIL_ROWS
    )


def cell_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct cell value leniently as a price and strictly as a tax rate."""
    return sheets.profile_cell_values(load(spark, folder, "sheet_rows"))


def published_average_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each row's published average with the mean of its cells to catch parsing errors."""
    return sheets.compare_averages(
        _filter_rows_after(TITLE_ROWS, _load_sheet_rows(spark, folder, "page"))
    )


def repeated_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows dropped as duplicate labels whose values differ from the retained row."""
    return sheets.find_conflicting_duplicates(_load_sheet_rows(spark, folder, "page"))


def tidy_saved_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Extract long-format prices from saved price pages, to reprocess without the raw files."""
    return sheets.page_prices(_load_sheet_rows(spark, folder, "page").drop("layout"))


def rate_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Extract gasoline tax rates by state and date from the saved tax sheets."""
    rates = sheets.levy_rates(_load_sheet_rows(spark, folder, "tax"))
    rates_with_codes = with_state_codes(rates, load(spark, folder, "region_files"))
    return rates_with_codes.select("sheet_id", "state", "state_name", "tax_date", "tax")


def _load_sheet_rows(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    return load(spark, folder, "sheet_rows").filter(F.col("layout") == layout)


def _filter_rows_after(row_idx: int, df: DataFrame) -> DataFrame:
    return df.filter(F.col("row_idx") > row_idx)
