"""Download jobs: fetch the report pages and road distances that are still missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import REPORT_BASE_URL, ROUTE_SERVICE_URL, ReportYearRanges
from pricepanel.plans.distances import find_unanswered_pairs
from pricepanel.runtime import create_local_dataframe
from pricepanel.sources.download import Downloader
from pricepanel.sources.fetch_log import count_attempts, succeeded
from pricepanel.sources.manifest import (
    expected_reports,
    expected_tax_reports,
    known_areas,
)


def download_reports(
    pages: DataFrame,
    workbooks: DataFrame,
    log_path: str,
    downloader: Downloader = Downloader(),
    years: ReportYearRanges = ReportYearRanges(),
    base_url: str = REPORT_BASE_URL,
    new_areas: Sequence[str] = (),
) -> DataFrame:
    """Fetch the tax reports and every expected price page with no successful fetch in ``pages``.

    Returns the log of all attempts, with ``frequency`` set to ``TAX`` for tax reports.
    """
    spark = pages.sparkSession
    areas = known_areas(pages, workbooks)
    if new_areas:
        areas = areas.union(
            create_local_dataframe(spark, zip(new_areas), "area string")
        ).distinct()
    requests = (
        expected_reports(areas, years, base_url)
        .filter("file_type = 'html'")
        .unionByName(expected_tax_reports(spark, base_url), allowMissingColumns=True)
        .withColumnRenamed("locator", "link")
        .join(count_attempts(pages, ["link"]), "link", "left")
        .filter("answered IS NOT TRUE")
        .select(
            "area",
            "file_type",
            "frequency",
            "yr",
            "grade",
            "market",
            "link",
            "last_attempt",
        )
    )
    return _with_stable_id(downloader.download(requests, log_path), "fetch_id")


def extract_landed_pages(log: DataFrame) -> DataFrame:
    """Extract rows for the ``price_pages`` table from the ``download_reports`` log."""
    return log.filter("frequency != 'TAX'").drop("file_type")


def extract_landed_tax_reports(log: DataFrame) -> DataFrame:
    """Extract successful fetches for ``tax_reports`` from the ``download_reports`` log."""
    return log.filter((F.col("frequency") == "TAX") & succeeded()).selectExpr(
        "fetch_id AS report_id", "file_type", "yr AS edition", "landed_at", "body"
    )


def download_routes(
    panel: DataFrame,
    responses: DataFrame,
    log_path: str,
    downloader: Downloader,
    service_url: str = ROUTE_SERVICE_URL,
) -> DataFrame:
    """Request a route for every city pair with no successful response in ``responses``.

    Returns the log of all attempts as rows for ``route_responses``. If the service requires an API
    key, pass a downloader that uses an ``AccessKeyTransport``.
    """
    requests = find_unanswered_pairs(panel, responses, service_url).drop("n_attempts")
    return _with_stable_id(downloader.download(requests, log_path), "response_id")


def _with_stable_id(log: DataFrame, id_col: str) -> DataFrame:
    """Prepend a deterministic ID column, hashed from the request so it is stable across reads."""
    request_cols = log.drop("status", "landed_at", "body").columns
    return log.select(
        F.shiftrightunsigned(F.xxhash64(*request_cols), 1).alias(id_col), "*"
    )
