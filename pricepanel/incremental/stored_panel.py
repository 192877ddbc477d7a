"""Incrementally update the combined panel with new and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.conventions import WHOLESALE
from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.operators.lookup import Lookup
from pricepanel.plans.combined import build_combined_panel
from pricepanel.plans.outputs import COMBINED_SCHEMA
from pricepanel.plans.taxes import TaxSchedule
from pricepanel.sources.tables import Table, order_by_day, order_by_hash

# Prices are imputed only within this key, so a load cannot affect rows with other key values.
_DAY_KEY = ("price_date", "grade", "market")

# Rows have no primary key, so all rows that share these columns are rewritten together.
_GROUP_KEY = (*_DAY_KEY, "yr", "city_name", "state")


class StoredPanel:
    """A combined panel stored at ``path``, built with fixed distances and tax rates.

    A row's ``outcome`` is ``inserted`` or ``updated`` once a later load adds it or revises its
    imputed price, and ``kept`` while it is unchanged since the initial load.
    """

    def __init__(
        self, spark: SparkSession, path: str, distances: DataFrame, rates: DataFrame
    ):
        sort_order = [order_by_day("price_date"), order_by_hash("grade", "market")]
        self.table = Table(
            spark, path, f"{COMBINED_SCHEMA}, outcome string", _GROUP_KEY, sort_order
        )
        self._neighbourhood = NeighbourImputer(distances)
        self._schedule = TaxSchedule(rates)

    def add(self, panel: DataFrame, load_id: str) -> None:
        """Add panel rows, reading only the affected dates and writing only changed cities.

        Panel rows have no primary key and duplicates are preserved, so ``load_id`` serves as the
        idempotency key: a load that was already applied is skipped.
        """
        if self.table.has_load(load_id):
            return
        is_initial_load = not self.table.exists()
        existing = self.table.matching(panel, _DAY_KEY)
        imputation_input = existing.filter(F.col("market") == WHOLESALE).unionByName(
            panel, True
        )
        imputed = self._neighbourhood.impute(wholesale_cells(imputation_input))
        outcome = F.lit("kept" if is_initial_load else "inserted")
        updates = build_combined_panel(panel, imputed, self._schedule).withColumn(
            "outcome", outcome
        )
        if not is_initial_load:
            # Rows for a new day cannot share a group key with any existing row.
            existing_days = Lookup.of(existing.select(*_DAY_KEY).distinct())
            late_rows = existing_days.join(
                panel, _DAY_KEY, "left_semi", nulls_match=True
            )
            existing = imputed.attach(
                existing.withColumnRenamed("price_imputed", "before")
            )
            is_revised = F.expr("NOT price_imputed <=> before")
            changed_keys = (
                existing.filter(is_revised)
                .select(*_GROUP_KEY)
                .union(late_rows.select(*_GROUP_KEY))
            )
            changed_groups = Lookup.of(changed_keys.distinct())
            rows_to_rewrite = changed_groups.join(
                existing, _GROUP_KEY, "left_semi", nulls_match=True
            )
            outcome = F.when(is_revised, "updated").otherwise(F.col("outcome"))
            updates = updates.unionByName(
                rows_to_rewrite.withColumn("outcome", outcome).drop("before")
            )
        self.table.append(updates, load_id)
