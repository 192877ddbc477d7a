"""Queries that extract gasoline tax rates from reports and apply them by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.conventions import PANEL_KEY
from pricepanel.plans import charts, tax_check, taxes
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import run_concurrently
from pricepanel.sources.catalog import load, load_all


def tax_schedule_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse all HTML and CSV tax reports into gasoline rates by state and date, and write them."""
    reports, region_files = load_all(spark, folder, "tax_reports", "region_files")
    return taxes.run_tax_job(reports, region_files, Outputs.at(spark, output))


def tax_step_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return step chart data for each report: the western states' rates and their end dates."""
    reports, region_files = load_all(spark, folder, "tax_reports", "region_files")
    rates = taxes.extract_report_rates(
        reports.select("report_id", "file_type", "body"), region_files
    )
    return charts.tax_steps(rates)


def daily_tax_calendar(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the rate in effect per state and day. Conflicting rates are reported and ignored."""
    rates = load(spark, folder, "tax_rates")
    report_conflicts = taxes.make_conflict_reporter(rates, Outputs.at(spark, output))
    calendar, _ = run_concurrently(
        spark, lambda: taxes.build_daily_calendar(rates), report_conflicts
    )
    return calendar


def tax_schedule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's weekly change in tax charged at the pump with the scheduled change."""
    panel, rates = load_all(spark, folder, "panel_prices", "tax_rates")
    return tax_check.validate_tax_schedule(panel, taxes.TaxSchedule(rates))


def asof_rate_join(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """As-of join each price to the latest tax rate on or before its date.

    The last rate applies indefinitely. Conflicting rates are reported and ignored.
    """
    panel, rates = load_all(spark, folder, "panel_prices", "tax_rates")
    report_conflicts = taxes.make_conflict_reporter(rates, Outputs.at(spark, output))
    schedule, _ = run_concurrently(
        spark, lambda: taxes.TaxSchedule(rates), report_conflicts
    )
    past_schedule = schedule.is_outrun().alias("past_schedule")
    return schedule.attach(panel).select(
        *PANEL_KEY, "market", "price", "tax", "tax_date", past_schedule
    )
