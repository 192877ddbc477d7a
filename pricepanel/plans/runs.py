"""Resumable end-to-end pipeline runs from a folder of landed tables to an output folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from pricepanel.conventions import ReportYearRanges
from pricepanel.plans import combined, distances, prices, taxes
from pricepanel.plans.coverage import empty_sources
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import run_concurrently
from pricepanel.sources.catalog import load_all, table_path
from pricepanel.sources.storage import Journal, Location

_log = logging.getLogger(__name__)

# Maps each table written by the cleaning run to its date and value columns.
_CLEANED_STAGE_COLUMNS = {
    "prices": ("price_date", "price"),
    "tax_html": ("tax_date", "tax"),
    "tax_csv": ("tax_date", "tax"),
}


@dataclass(frozen=True)
class Run:
    """Runs the pipeline stages in order, recording each completed stage's inputs in a journal.

    A stage is skipped if its input files, year ranges and upstream stage versions match its
    journal record. Only changed year partitions of the combined panel are rewritten.
    ``resume=False`` forces a full rebuild.
    """

    inputs: str
    outputs: Outputs
    years: ReportYearRanges = ReportYearRanges()
    resume: bool = True

    def clean(self) -> DataFrame:
        """Run the price job, then the tax job, and summarize the three tables as written."""
        self._price_stage()
        self._tax_stage()
        summaries = [
            self.outputs.stage(name)
            .read()
            .selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS n_rows",
                f"count_if({value_col} IS NULL) AS n_missing",
                f"min({date_col}) AS first_date",
                f"max({date_col}) AS last_date",
            )
            for name, (date_col, value_col) in _CLEANED_STAGE_COLUMNS.items()
        ]
        return reduce(DataFrame.unionByName, summaries)

    def build(self) -> DataFrame:
        """Run the price, tax, distance and merge jobs, and return the combined panel as written."""
        price_version = self._price_stage()
        tax_version, distance_version = run_concurrently(
            self.outputs.spark,
            self._tax_stage,
            lambda: self._stage(
                "distances", self._measure, ["route_responses"], [price_version]
            ),
        )
        self._stage(
            "merge",
            self._merge,
            ["tax_reports"],
            [price_version, tax_version, distance_version],
        )
        return self.outputs.combined().read()

    def _price_stage(self) -> str:
        tables = ["price_pages", "price_workbooks", "gazetteer_files", "region_files"]
        return self._stage("prices", self._clean_prices, tables, [repr(self.years)])

    def _tax_stage(self) -> str:
        return self._stage("taxes", self._clean_taxes, ["tax_reports", "region_files"])

    def _clean_prices(
        self, pages: DataFrame, workbooks: DataFrame, *lookups: DataFrame
    ) -> None:
        daily_manifest = prices.build_daily_manifest(pages, workbooks, self.years)
        inputs = pages, workbooks, *lookups
        run_concurrently(
            self.outputs.spark,
            lambda: prices.run_weekly_job(
                *inputs, self.outputs, self.years, reuse=self.resume
            ),
            self.outputs.reporting(
                "empty_daily_sources", empty_sources, daily_manifest, pages
            ),
        )

    def _clean_taxes(self, reports: DataFrame, region_files: DataFrame) -> None:
        taxes.run_tax_job(reports, region_files, self.outputs)

    def _measure(self, responses: DataFrame) -> None:
        distances.run_distance_job(
            self.outputs.stage("prices").read(), responses, self.outputs
        )

    def _merge(self, reports: DataFrame) -> None:
        rates = taxes.get_latest_report_rates(
            self.outputs.stage("tax_csv").read(), reports
        )
        self.outputs.stage("tax_rates").replace(rates)
        table = self.outputs.combined()
        publish = table.refresh if self.resume else table.replace
        publish(combined.merge_stage_tables(self.outputs))

    def _stage(
        self,
        name: str,
        job: Callable[..., None],
        tables: Sequence[str],
        dependencies: Sequence[str] = (),
    ) -> str:
        """Run ``job`` on the input ``tables`` unless up to date, and return the stage's version."""
        spark = self.outputs.spark
        fingerprints = [
            Location(spark, table_path(self.inputs, table)).fingerprint()
            for table in tables
        ]
        record = {"made_from": [*fingerprints, *dependencies], "finished": True}
        journal = Journal(spark, f"{self.outputs.folder}/_stages/{name}")
        version, latest_record = journal.latest()
        if self.resume and latest_record == record:
            _log.info("stage %s is up to date", name)
            return f"{name}:{version}"
        _log.info("stage %s starts", name)
        # Invalidate the previous record before the job starts overwriting the stage's tables.
        journal.add(version + 1, record | {"finished": False})
        job(*load_all(spark, self.inputs, *tables))
        journal.add(version + 2, record)
        return f"{name}:{version + 2}"
