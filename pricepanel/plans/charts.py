"""Datasets for the price and tax charts, which can be rendered with any plotting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.conventions import HIGHLIGHTED_STATE, SERIES_KEY, WESTERN_STATES
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.plans.taxes import get_valid_rates

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def price_lines(panel: DataFrame) -> DataFrame:
    """Return dated prices as numbered points on each label's line; null prices break the line."""
    line_keys = ["grade", "market", "city", "state"]
    points = panel.filter("price_date IS NOT NULL").select(
        *line_keys, "price_date", "price"
    )
    return add_row_numbers(
        points, line_keys, ["price_date", F.asc_nulls_last("price")], "point_no"
    ).select(
        *line_keys,
        "point_no",
        "price_date",
        "price",
        (F.col("state") == HIGHLIGHTED_STATE).alias("highlighted"),
        F.col("state").isin(*WESTERN_STATES).alias("western"),
    )


def city_lines(
    combined: DataFrame, states: Sequence[str] = WESTERN_STATES
) -> DataFrame:
    """Return one point per city series and date in ``states``: the minimum or imputed price."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("price_date")
    return (
        combined.filter(F.col("state").isin(*states) & F.col("price_date").isNotNull())
        .groupBy(*SERIES_KEY, "price_date")
        .agg(*[F.min(name).alias(name) for name in ("price", "price_imputed", "tax")])
        .select(
            *SERIES_KEY,
            F.row_number().over(window).alias("point_no"),
            "price_date",
            F.coalesce("price", "price_imputed").alias("price"),
            F.expr("price IS NULL AND price_imputed IS NOT NULL AS is_imputed"),
            "tax",
        )
    )


def price_bands(panel: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per state, year, grade and market."""
    quantiles = F.percentile_approx("price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        panel.filter("price IS NOT NULL")
        .groupBy("state", "yr", "grade", "market")
        .agg(F.count("*").alias("n_prices"), quantiles.alias("at"))
        .selectExpr("*", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
        .drop("at")
    )


def tax_steps(
    report_rates: DataFrame, states: Sequence[str] = WESTERN_STATES
) -> DataFrame:
    """Return each report's valid rates for ``states``, numbered by date, with their end dates."""
    line_keys = ["report_id", "state"]
    window = Window.partitionBy(*line_keys).orderBy("tax_date")
    return get_valid_rates(
        report_rates.filter(F.col("state").isin(*states)), line_keys
    ).select(
        *line_keys,
        F.row_number().over(window).alias("step_no"),
        "tax_date",
        F.lead("tax_date").over(window).alias("next_date"),
        "tax",
    )
