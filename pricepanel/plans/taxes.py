"""Extract gasoline tax rates from reports and build the tax schedule."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import TAX_HEADING_FILE
from pricepanel.operators.asof import AsOfSchedule
from pricepanel.operators.grids import extract_levy_rates
from pricepanel.operators.timeseries import (
    get_date_range,
    fill_forward,
    fill_gaps,
    min_value_per_date,
)
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import checkpoint, run_concurrently, repartition_payloads
from pricepanel.sources.csv_reports import parse_csv_grids
from pricepanel.sources.json_files import parse_dictionary_entries
from pricepanel.sources.pages import parse_run_length_grids

# Sort key that orders reports from oldest to newest.
RECENCY_COLUMNS = ("edition", "landed_at", "report_id")


def with_state_codes(rates: DataFrame, region_files: DataFrame) -> DataFrame:
    """Add a ``state`` code looked up by ``state_name``, falling back to the name if unmatched."""
    state_lookup = parse_dictionary_entries(
        region_files.filter(F.col("file_name") == TAX_HEADING_FILE)
    )
    joined = rates.join(
        state_lookup.selectExpr("key AS state_name", "value"), "state_name", "left"
    )
    return joined.withColumn("state", F.coalesce("value", "state_name")).drop("value")


def extract_report_rates(reports: DataFrame, region_files: DataFrame) -> DataFrame:
    """Parse each HTML or CSV report's ``body`` into rows of dated gasoline tax rates."""
    html_grids = parse_run_length_grids(
        repartition_payloads(reports.filter("file_type = 'html'"))
    )
    csv_grids = parse_csv_grids(
        repartition_payloads(reports.filter("file_type = 'csv'"))
    )
    grids = html_grids.unionByName(csv_grids, allowMissingColumns=True)
    rates = with_state_codes(extract_levy_rates(grids), region_files)
    return rates.select(
        *reports.drop("body").columns, "state", "state_name", "tax_date", "tax"
    )


def run_tax_job(
    reports: DataFrame, region_files: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write all reports' rates to the ``tax_html`` and ``tax_csv`` stages, and return them."""
    rates = checkpoint(
        extract_report_rates(
            reports.select("report_id", "file_type", "body"), region_files
        )
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.stage("tax_html").replace(rates.filter("file_type = 'html'")),
        lambda: outputs.stage("tax_csv").replace(rates.filter("file_type = 'csv'")),
    )
    return rates


def get_latest_report_rates(rates: DataFrame, reports: DataFrame) -> DataFrame:
    """Filter ``rates`` to the latest report that appears in it."""
    latest_report_id = (
        reports.join(rates.select("report_id").distinct(), "report_id")
        .agg(F.max(F.struct(*RECENCY_COLUMNS)).alias("report"))
        .select("report.report_id")
    )
    return rates.filter(F.col("report_id") == latest_report_id.scalar())


def get_valid_rates(rates: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Deduplicate to one ``tax`` per key and ``tax_date``, dropping nulls and conflicting rates."""
    consistent_rates = _min_max_rates(rates, keys).filter("min_tax = max_tax")
    return consistent_rates.selectExpr(*keys, "tax_date", "min_tax AS tax")


def conflicting_rates(rates: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Return the keys and dates that have conflicting rates, with the minimum and maximum rate."""
    return _min_max_rates(rates, keys).filter("min_tax != max_tax")


def make_conflict_reporter(rates: DataFrame, outputs: Outputs) -> Callable[[], None]:
    """Return a callable that reports the conflicting rates excluded from the schedule."""
    return outputs.reporting("conflicting_rates", conflicting_rates, rates)


def _min_max_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rates.filter("tax_date IS NOT NULL AND tax IS NOT NULL")
        .groupBy(*keys, "tax_date")
        .agg(F.min("tax").alias("min_tax"), F.max("tax").alias("max_tax"))
    )


class TaxSchedule:
    """Valid tax rates for all states, prepared for as-of joins to prices."""

    def __init__(self, rates: DataFrame):
        _, self._last_date = get_date_range(rates, "tax_date")
        self._steps = AsOfSchedule(
            get_valid_rates(rates), ["state"], "tax_date", self._last_date
        )

    def is_outrun(self) -> Column:
        """Return whether ``price_date`` is after the latest input ``tax_date``. Never null."""
        return (F.col("price_date") > self._last_date).eqNullSafe(True)

    def attach(
        self, prices: DataFrame, expires: bool = False, like: DataFrame | None = None
    ) -> DataFrame:
        """Add the effective ``tax`` and its ``tax_date`` by an as-of join on state and ``price_date``.

        Each state's latest rate applies indefinitely. If ``expires`` is set, both columns are
        instead null after the schedule's last date. See ``AsOfSchedule.attach`` for ``like``.
        """
        with_tax = self._steps.attach(prices, "price_date", like)
        if not expires:
            return with_tax
        is_covered = ~self.is_outrun()
        return with_tax.withColumns(
            {c: F.when(is_covered, F.col(c)) for c in ("tax_date", "tax")}
        )


def build_daily_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill each state's rate and effective date to every day in the schedule's range."""
    start_date, end_date = get_date_range(rates, "tax_date")
    seed_rows = rates.select(
        "state", start_date.alias("tax_date"), F.lit(None).alias("tax")
    )
    sparse_rates = min_value_per_date(
        get_valid_rates(rates).unionByName(seed_rows), ["state"], "tax_date", "tax"
    )
    daily_rates = fill_gaps(
        sparse_rates, ["state"], "tax_date", (start_date, end_date), step_days=1
    )
    filled = fill_forward(
        daily_rates, ["state"], "tax_date", "tax", "in_force", "effective_from"
    )
    return filled.selectExpr("state", "tax_date", "in_force AS tax", "effective_from")
