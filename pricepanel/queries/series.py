"""Coverage, gap and chart queries over the panel's time series (one per city, grade and market)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.conventions import SERIES_KEY
from pricepanel.functions.dates import week_start
from pricepanel.operators import timeseries
from pricepanel.plans import audits, charts
from pricepanel.sources.catalog import load


def western_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per city and cities per state in the four western states."""
    return audits.coverage_by_city(load(spark, folder, "panel_prices"))


def entities_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count the panel's distinct cities per state."""
    return audits.count_cities_per_state(
        audits.count_rows_per_city(load(spark, folder, "panel_prices"))
    )


def price_slip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero prices and misplaced decimal points before neighbour imputation propagates them."""
    return audits.find_price_outliers(load(spark, folder, "panel_prices"))


def coverage_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct cities, labels and priced city-dates per state, by year and overall."""
    return audits.estimate_coverage(load(spark, folder, "panel_prices"))


def series_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' duplicate dates, its time step and whether all its prices are null."""
    panel = load(spark, folder, "panel_prices")
    return timeseries.audit_series(panel, SERIES_KEY, "price_date", "price")


def fill_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Build a balanced panel of minimum prices for every series and week in the table's range."""
    dated_prices = load(spark, folder, "panel_prices").filter("price_date IS NOT NULL")
    weekly_prices = dated_prices.groupBy(
        *SERIES_KEY, week_start("price_date").alias("week_start")
    ).agg(F.count("*").alias("n_rows"), F.min("price").alias("price"))
    date_range = timeseries.get_date_range(dated_prices, week_start("price_date"))
    return timeseries.fill_gaps(
        weekly_prices, SERIES_KEY, "week_start", date_range, step_days=7
    ).fillna(0, "n_rows")


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each series with its last known price and the date of that price."""
    points = _load_series_points(spark, folder)
    return timeseries.fill_forward(
        points,
        SERIES_KEY,
        "price_date",
        "price",
        filled="price_filled",
        since="filled_from",
    )


def missing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive null prices per series, to distinguish outages from single gaps."""
    return timeseries.find_missing_runs(
        _load_series_points(spark, folder), SERIES_KEY, "price_date", "price"
    )


def price_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered price chart points: one line per label, faceted by grade and market."""
    return charts.price_lines(load(spark, folder, "panel_prices"))


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles for charts too dense to plot as individual lines."""
    return charts.price_bands(load(spark, folder, "panel_prices"))


def _load_series_points(spark: SparkSession, folder: str) -> DataFrame:
    panel = load(spark, folder, "panel_prices")
    return timeseries.min_value_per_date(panel, SERIES_KEY, "price_date", "price")
