"""Output folder layout: stage tables as CSV, everything else as Parquet."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricepanel.runtime import new_temp_path
from pricepanel.sources.catalog import SCHEMAS
from pricepanel.sources.published import Published

_REPORT_RATES_SCHEMA = f"report_id bigint, file_type string, {SCHEMAS['tax_rates']}"

STAGE_SCHEMAS = {
    "prices": (
        "area string, yr int, price_date date, city_name string, city string, state string, "
        "state_name string, grade string, market string, price double"
    ),
    "tax_html": _REPORT_RATES_SCHEMA,
    "tax_csv": _REPORT_RATES_SCHEMA,
    "tax_rates": SCHEMAS["tax_rates"],
    "distances": SCHEMAS["city_distances"],
}

COMBINED_SCHEMA = (
    "yr int, price_date date, city_name string, state string, state_name string, "
    "market string, grade string, tax double, price double, price_imputed double"
)


@dataclass(frozen=True)
class Outputs:
    """Accessors for the tables in an output folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Outputs:
        """Use the given output folder, defaulting to a new temporary path in the shared folder."""
        return cls(spark, folder or new_temp_path(spark, "output"))

    def stage(self, name: str) -> Published:
        """Return an intermediate table passed between jobs, with its declared schema."""
        return Published(
            self.spark, f"{self.folder}/{name}", STAGE_SCHEMAS[name], csv=True
        )

    def completed_distances(self) -> Published:
        """Return the ``distances`` table with gaps filled by estimates, in the stage's format."""
        path = f"{self.folder}/completed_distances"
        return Published(self.spark, path, STAGE_SCHEMAS["distances"], csv=True)

    def combined(self) -> Published:
        """Return the final panel table, partitioned by year."""
        return Published(self.spark, f"{self.folder}/combined", COMBINED_SCHEMA, "yr")

    def snapshot(self, name: str, partition_col: str | None = None) -> Published:
        """Return a lossless snapshot table, which lets cleaning be rerun without refetching."""
        return Published(
            self.spark, f"{self.folder}/snapshots/{name}", partition=partition_col
        )

    def report(self, name: str) -> Published:
        """Return a report table for manual review."""
        return Published(self.spark, f"{self.folder}/reports/{name}")

    def reporting(
        self, name: str, build_report: Callable[..., DataFrame], *inputs
    ) -> Callable[[], None]:
        """Return a ``run_concurrently`` action that writes ``build_report(*inputs)``."""
        return lambda: self.report(name).replace(build_report(*inputs))
