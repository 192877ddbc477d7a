"""The manifest of expected reports, and URL builders for reports and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.conventions import (
    DESTINATION_KEY,
    GRADES,
    MARKET_CODES,
    ORIGIN_KEY,
    REPORT_BASE_URL,
    ROUTE_SERVICE_URL,
    TAX_FORMAT_BY_EDITION,
    ReportYearRanges,
)
from pricepanel.functions.text import map_labels
from pricepanel.runtime import create_local_dataframe


def known_areas(pages_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
    """Return each distinct ``area`` that has a landed page or workbook."""
    return pages_df.select("area").union(workbooks_df.select("area")).distinct()


def expected_reports(
    areas_df: DataFrame,
    year_ranges: ReportYearRanges = ReportYearRanges(),
    base_url: str = REPORT_BASE_URL,
) -> DataFrame:
    """Return one row per area, report type, year, grade and market, with its ``locator``.

    For pages, the locator is a URL and spaces in ``market`` are percent-encoded. For workbooks, it
    is a relative path.
    """
    report_types = [
        F.struct(
            F.lit(file_type).alias("file_type"),
            F.lit(frequency).alias("frequency"),
            F.expr(f"sequence({first_year:d}, {last_year:d}, 1)").alias("years"),
        )
        for file_type, frequency, (first_year, last_year) in (
            ("html", "DAILY", year_ranges.daily_pages),
            ("html", "WEEKLY", year_ranges.weekly_pages),
            ("xlsx", "WEEKLY", year_ranges.workbooks),
        )
    ]
    is_page = F.col("file_type") == "html"
    name_parts = ("grade", "market", "frequency", F.col("yr").cast("string"))
    file_stem = F.concat_ws("_", *name_parts)
    url = F.concat_ws(
        "/", F.lit(base_url), "area", *name_parts, F.concat(file_stem, F.lit(".htm"))
    )
    path = F.concat_ws("/", "area", F.concat(file_stem, F.lit(".xlsx")))
    return (
        areas_df.select("area", F.inline(F.array(*report_types)))
        .withColumn("yr", F.explode("years"))
        .withColumn("grade", F.explode(F.lit(list(GRADES))))
        .withColumn("label", F.explode(F.lit(list(MARKET_CODES))))
        .withColumn(
            "market", F.when(is_page, _escape_spaces("label")).otherwise(F.col("label"))
        )
        .withColumn("locator", F.when(is_page, url).otherwise(path))
        .drop("years", "label")
    )


def expected_tax_reports(
    spark: SparkSession, base_url: str = REPORT_BASE_URL
) -> DataFrame:
    """Return one row per tax history edition, with the applicable ``expected_reports`` columns."""
    editions = [
        (file_type, "TAX", year, f"{base_url}/taxes/history_{year}.{file_type}")
        for year, file_type in TAX_FORMAT_BY_EDITION.items()
    ]
    schema = "file_type string, frequency string, yr int, locator string"
    return create_local_dataframe(spark, editions, schema)


def market_code(label: Column | str) -> Column:
    """Map a market label, with plain or percent-encoded spaces, to its code; null if unknown."""
    return map_labels(F.replace(label, F.lit("%20"), F.lit(" ")), MARKET_CODES)


def build_route_url(service_url: str = ROUTE_SERVICE_URL) -> Column:
    """Build a city pair's road distance URL. It contains no access key, so it is safe to store."""
    url = F.concat(
        F.lit(f"{service_url}?units=imperial&origins="),
        F.concat_ws(",", *ORIGIN_KEY),
        F.lit("&destinations="),
        F.concat_ws(",", *DESTINATION_KEY),
    )
    return F.replace(url, F.lit(" "), F.lit("+"))


def _escape_spaces(text: Column | str) -> Column:
    """Percent-encode only spaces, as the site does; ``url_encode`` would produce different URLs."""
    return F.replace(text, F.lit(" "), F.lit("%20"))
