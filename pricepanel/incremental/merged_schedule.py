"""Merge all editions of the tax report into a single current tax schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.plans.taxes import (
    RECENCY_COLUMNS,
    conflicting_rates,
    extract_report_rates,
    get_valid_rates,
)
from pricepanel.runtime import checkpoint, run_concurrently
from pricepanel.sources.tables import Table

_SCHEDULE_KEY = ("state", "tax_date")
_STATEMENT_KEY = ("report_id", *_SCHEDULE_KEY)

_SCHEDULE_KEY_SCHEMA = "state string, tax_date date"
_SCHEDULE_SCHEMA = f"{_SCHEDULE_KEY_SCHEMA}, tax double, report_id bigint, n_reports bigint, n_rates bigint"
_STATEMENTS_SCHEMA = f"edition int, landed_at timestamp_ntz, report_id bigint, {_SCHEDULE_KEY_SCHEMA}, tax double"
_CONFLICTS_SCHEMA = (
    f"report_id bigint, {_SCHEDULE_KEY_SCHEMA}, min_tax double, max_tax double"
)


class MergedSchedule:
    """Manages the ``schedule``, ``statements`` (rates per report) and ``conflicts`` tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.schedule = Table(
            spark, f"{base_dir}/schedule", _SCHEDULE_SCHEMA, _SCHEDULE_KEY
        )
        self.statements = Table(spark, f"{base_dir}/statements", _STATEMENTS_SCHEMA)
        self.conflicts = Table(spark, f"{base_dir}/conflicts", _CONFLICTS_SCHEMA)

    def merge(self, reports: DataFrame, region_files: DataFrame) -> None:
        """Upsert rates from reports in any order. The latest report wins for each state and date.

        Dates omitted from a newer report are retained. If a report has conflicting rates for a
        state and date, they are written to ``conflicts`` instead.
        """
        rates = checkpoint(
            extract_report_rates(reports, region_files).filter("state IS NOT NULL")
        )
        conflicts = conflicting_rates(rates, ["report_id", "state"])
        run_concurrently(
            rates.sparkSession,
            lambda: self._merge_statements(
                get_valid_rates(rates, [*RECENCY_COLUMNS, "state"])
            ),
            lambda: self.conflicts.add_new(conflicts, _STATEMENT_KEY, _STATEMENT_KEY),
        )

    def _merge_statements(self, statements: DataFrame) -> None:
        updates = (
            self.statements.add_new(statements, _STATEMENT_KEY, _SCHEDULE_KEY)
            .groupBy(*_SCHEDULE_KEY)
            .agg(
                F.max(F.struct(*RECENCY_COLUMNS, "tax")).alias("newest"),
                F.count("*").alias("n_reports"),
                F.count_distinct("tax").alias("n_rates"),
            )
            .select(
                *_SCHEDULE_KEY, "newest.tax", "newest.report_id", "n_reports", "n_rates"
            )
        )
        self.schedule.append(updates)
