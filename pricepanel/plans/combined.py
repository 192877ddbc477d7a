"""Merge job: join prices to tax rates and impute missing wholesale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricepanel.operators.imputation import (
    ImputedPrices,
    NeighbourImputer,
    wholesale_cells,
)
from pricepanel.plans import audits
from pricepanel.plans.outputs import Outputs
from pricepanel.plans.taxes import TaxSchedule, make_conflict_reporter
from pricepanel.runtime import checkpoint, run_concurrently

COMBINED_COLUMNS = (
    *("yr", "price_date", "city_name", "state", "state_name", "market", "grade"),
    *("tax", "price", "price_imputed"),
)


def build_combined_panel(
    panel: DataFrame,
    imputed: ImputedPrices,
    schedule: TaxSchedule,
    unpriced: DataFrame | None = None,
) -> DataFrame:
    """Add the imputed price and tax to each panel row. Tax is null after the schedule's last date.

    With materialised ``unpriced`` rows, the panel is scanned only once even if the joins shuffle.
    """
    imputed_panel = imputed.attach(panel, unpriced)
    return schedule.attach(imputed_panel, expires=True, like=unpriced).select(
        *COMBINED_COLUMNS
    )


def run_merge_job(
    panel: DataFrame, distances: DataFrame, rates: DataFrame, outputs: Outputs
) -> DataFrame:
    """Report conflicting rates and missing prices, then return the combined panel."""
    imputed, schedule, unpriced, _ = run_concurrently(
        outputs.spark,
        lambda: NeighbourImputer(distances).impute(wholesale_cells(panel)),
        lambda: TaxSchedule(rates),
        lambda: checkpoint(audits.select_unpriced_rows(panel)),
        make_conflict_reporter(rates, outputs),
    )
    run_concurrently(
        outputs.spark,
        outputs.reporting("no_donor", imputed.unfilled),
        outputs.reporting("missing_by_year", audits.missing_wholesale, unpriced),
        outputs.reporting(
            "residual_missing", audits.still_missing, imputed.attach(unpriced)
        ),
    )
    return build_combined_panel(panel, imputed, schedule, unpriced)


def merge_stage_tables(outputs: Outputs) -> DataFrame:
    """Run the merge job on the CSV stage tables in an output folder."""
    stages = ("prices", "distances", "tax_rates")
    panel, distances, rates = (outputs.stage(name).read() for name in stages)
    # Checkpoint the panel: it is read several times, and CSV scans can't skip columns or rows.
    return run_merge_job(checkpoint(panel), distances, rates, outputs)
