"""Queries for retail margins and the effect of taxes on retail prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.models import margin_clusters, wholesale
from pricepanel.plans import analysis, dynamics
from pricepanel.plans.outputs import Outputs
from pricepanel.sources.catalog import load, load_all


def price_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose retail prices into wholesale cost (imputed if missing), retail margin and taxes."""
    return analysis.compute_margins(
        *load_all(spark, folder, "panel_prices", "city_distances", "tax_rates")
    )


def tax_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare retail prices in the four weeks before and after each tax change.

    Results cover both the affected state and all other states.
    """
    return analysis.compute_tax_change_effects(
        *load_all(spark, folder, "panel_prices", "tax_rates")
    )


def border_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yearly retail prices and taxes of neighbouring cities across state borders."""
    tables = load_all(spark, folder, "panel_prices", "city_distances", "tax_rates")
    return analysis.compute_border_gaps(*tables)


def tax_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tax pass-through to retail prices, controlling for city and date fixed effects."""
    return analysis.pass_through(*load_all(spark, folder, "panel_prices", "tax_rates"))


def state_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weekly chained price index per state that is robust to changes in city coverage."""
    return dynamics.compute_chained_index(load(spark, folder, "panel_prices"))


def retail_price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how fast retail prices respond to wholesale increases and decreases, per state."""
    return dynamics.estimate_retail_response(
        *load_all(spark, folder, "panel_prices", "city_distances")
    )


def wholesale_price_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict a wholesale price for every panel cell, including those no neighbour can fill.

    Every fifth day of the month is held out from training, and the holdout error is reported.
    """
    is_holdout = F.dayofmonth("price_date") % 5 == 0
    predictions = wholesale.predict_wholesale(
        load(spark, folder, "panel_prices"), is_holdout
    )
    report = Outputs.at(spark, output).report("wholesale_model_error")
    report.replace(wholesale.summarize_prediction_errors(predictions))
    return predictions


def city_margin_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group cities into four clusters by their median retail margin in each quarter."""
    margins = margin_clusters.quarterly_margins(load(spark, folder, "panel_prices"))
    return margin_clusters.cluster_cities(margins)
