"""Data quality checks on the panel, including completeness before and after imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import CITY, WESTERN_STATES, WHOLESALE
from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

_IS_PRICE_OUTLIER = "price_date IS NOT NULL AND (price <= 0 OR places != 0)"


def select_unpriced_rows(panel: DataFrame) -> DataFrame:
    """Return rows with a null price, keeping only the columns the audits and combined panel use."""
    columns = ("yr", "price_date", *CITY, "state_name", "market", "grade", "price")
    return panel.filter("price IS NULL").select(*columns)


def missing_wholesale(panel: DataFrame) -> DataFrame:
    """Count null wholesale prices by calendar year (null if undated), city and grade."""
    return (
        panel.filter((F.col("market") == WHOLESALE) & F.isnull("price"))
        .groupBy(F.year("price_date").alias("yr"), *CITY, "grade")
        .agg(F.count("*").alias("n_missing"))
    )


def still_missing(combined: DataFrame) -> DataFrame:
    """Count rows with neither an observed nor an imputed price by year, city, market and grade."""
    return (
        combined.filter("price IS NULL AND price_imputed IS NULL")
        .groupBy("yr", *CITY, "market", "grade")
        .agg(F.count("*").alias("n_missing"))
    )


def find_price_outliers(panel: DataFrame) -> DataFrame:
    """Return dated rows whose price is non-positive or off the median by an order of magnitude.

    ``usual_price`` is the median per month, grade and market, so it is robust to outliers even on
    days with few prices. ``places`` is the apparent shift of the decimal point to the right.
    """
    outliers = _with_median_price(panel.filter("price IS NOT NULL")).filter(
        _IS_PRICE_OUTLIER
    )
    return outliers.select(
        *CITY, "city", "price_date", "grade", "market", "price", "usual_price", "places"
    )


def nullify_price_outliers(panel: DataFrame) -> DataFrame:
    """Replace the prices flagged by ``find_price_outliers`` with null."""
    cleaned_price = F.expr(f"if({_IS_PRICE_OUTLIER}, NULL, price)")
    return (
        _with_median_price(panel)
        .withColumn("price", cleaned_price)
        .select(*panel.columns)
    )


def _with_median_price(panel: DataFrame) -> DataFrame:
    """Add ``month``, the median price as ``usual_price``, and the decimal shift as ``places``.

    Log prices are rounded to bound the number of distinct values the exact median has to count.
    """
    group_keys = ["month", "grade", "market"]
    panel = panel.withColumn("month", F.trunc("price_date", "month"))
    median_price = F.expr(
        "pow(10, median(floor(1000 * log10(price) + 0.5)) / 1000) AS usual_price"
    )
    decimal_shift = F.expr("int(rint(log10(price) - log10(usual_price)))")
    return (
        Lookup.per_group(panel, group_keys, median_price)
        .join(panel, group_keys)
        .withColumn("places", decimal_shift)
    )


def count_rows_per_city(panel: DataFrame) -> DataFrame:
    """Count rows per state, state name and city, including duplicates and nulls."""
    return panel.groupBy("state", "state_name", "city_name").agg(
        F.count("*").alias("n_rows")
    )


def count_cities_per_state(city_counts: DataFrame) -> DataFrame:
    """Count cities per state and state name in the output of ``count_rows_per_city``."""
    return city_counts.groupBy("state", "state_name").agg(
        F.count("*").alias("n_cities")
    )


def coverage_by_city(
    panel: DataFrame, states: Sequence[str] = WESTERN_STATES
) -> DataFrame:
    """Return each city in ``states`` with its row count and its state's city count."""
    city_counts = checkpoint(
        count_rows_per_city(panel.filter(F.col("state").isin(*states)))
    )
    state_counts = Lookup.of(count_cities_per_state(city_counts))
    return state_counts.join(city_counts, ["state", "state_name"], nulls_match=True)


def estimate_coverage(panel: DataFrame) -> DataFrame:
    """Estimate distinct counts of cities, labels and priced city-dates per state and year.

    Year 0 is the rollup of all years. It merges the yearly HLL sketches to avoid a second scan.
    """
    columns_by_metric = {
        "n_cities": ["city_name"],
        "n_labels": ["city"],
        "n_city_dates": ["city_name", "price_date"],
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    return (
        panel.filter("price IS NOT NULL AND price_date IS NOT NULL")
        .groupBy("state", "yr")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("yr", F.expr("explode(array_distinct(array(yr, 0)))"))
        .groupBy("state", "yr")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
