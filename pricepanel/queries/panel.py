"""Queries for the combined panel, wholesale price imputation and missing value audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.plans import audits, charts, combined, handover
from pricepanel.plans.outputs import Outputs
from pricepanel.plans.taxes import TaxSchedule
from pricepanel.sources.catalog import load, load_all

_STAGE_INPUTS = {
    "prices": "panel_prices",
    "distances": "city_distances",
    "tax_rates": "tax_rates",
}


def combined_panel(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join prices to effective taxes and impute missing wholesale prices from the nearest city.

    Also report conflicting rates and the prices missing before and after imputation.
    """
    panel, distances, rates = load_all(spark, folder, *_STAGE_INPUTS.values())
    return combined.run_merge_job(panel, distances, rates, Outputs.at(spark, output))


def stage_csv_roundtrip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the three stage tables as CSV for the downstream job, and read the panel back."""
    stages = {stage: load(spark, folder, name) for stage, name in _STAGE_INPUTS.items()}
    return handover.export_stage_tables(stages, Outputs.at(spark, output))["prices"]


def stage_republish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: str = "2018-01-01",
) -> DataFrame:
    """Publish the stage tables as of ``cutoff``, republish them in full, and count the changes."""
    outputs = Outputs.at(spark, output)
    cutoff_date = F.lit(cutoff).cast("date")
    stages = {stage: load(spark, folder, name) for stage, name in _STAGE_INPUTS.items()}
    as_of_cutoff = {
        "prices": stages["prices"].filter(
            F.col("loaded_at") < cutoff_date.cast("timestamp_ntz")
        ),
        "tax_rates": stages["tax_rates"].filter(F.col("tax_date") < cutoff_date),
    }
    handover.export_stage_tables(stages | as_of_cutoff, outputs)
    return handover.republish(stages, outputs)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build price and tax chart series for the western cities, filling gaps with imputed prices."""
    panel, rates = load_all(spark, folder, "panel_prices", "tax_rates")
    imputed = _neighbourhood(spark, folder).impute(wholesale_cells(panel))
    return charts.city_lines(
        combined.build_combined_panel(panel, imputed, TaxSchedule(rates))
    )


def neighbour_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wholesale prices imputed from the 10 nearest cities, each with its donor city."""
    imputed = _neighbourhood(spark, folder).fills(_load_wholesale_cells(spark, folder))
    return imputed.filter("price_imputed IS NOT NULL")


def donor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the 10 nearest cities' same-day prices for each missing wholesale price."""
    return _neighbourhood(spark, folder).candidates(
        _load_wholesale_cells(spark, folder)
    )


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the error of nearest-neighbour imputation against observed wholesale prices."""
    return _neighbourhood(spark, folder).backtest(_load_wholesale_cells(spark, folder))


def multi_hop_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate wholesale prices over multiple hops to cities that no direct neighbour can fill."""
    return _neighbourhood(spark, folder).relay(_load_wholesale_cells(spark, folder))


def missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing wholesale prices per year, city and grade."""
    return audits.missing_wholesale(load(spark, folder, "panel_prices"))


def no_donor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing wholesale prices that have no donor among the 10 nearest cities."""
    return (
        _neighbourhood(spark, folder)
        .impute(_load_wholesale_cells(spark, folder))
        .unfilled()
    )


def residual_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows in any market that have neither an observed nor an imputed price."""
    panel = load(spark, folder, "panel_prices")
    imputed = _neighbourhood(spark, folder).impute(wholesale_cells(panel))
    return audits.still_missing(imputed.attach(panel))


def _neighbourhood(spark: SparkSession, folder: str) -> NeighbourImputer:
    return NeighbourImputer(load(spark, folder, "city_distances"))


def _load_wholesale_cells(spark: SparkSession, folder: str) -> DataFrame:
    return wholesale_cells(load(spark, folder, "panel_prices"))
