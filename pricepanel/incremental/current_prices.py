"""Maintain the latest price per label and date as new quotes and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.runtime import run_concurrently
from pricepanel.sources.catalog import SCHEMAS
from pricepanel.sources.tables import Table, order_by_day, order_by_hash

_PRICE_KEY = ("area", "city", "grade", "market", "price_date")
_QUOTES_SCHEMA = SCHEMAS["raw_prices"]
_CURRENT_SCHEMA = (
    "area string, city string, grade string, market string, price_date date, "
    "quote_id bigint, price double, n_versions bigint"
)


class CurrentPrices:
    """Manages the ``current``, ``versions`` (deduplicated dated quotes) and ``undated`` tables.

    A load reads only the files containing its dates and areas, and never rewrites existing files.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        sort_order = [order_by_day("price_date"), order_by_hash("area")]
        self.current = Table(
            spark, f"{base_dir}/current", _CURRENT_SCHEMA, _PRICE_KEY, sort_order
        )
        self.versions = Table(
            spark, f"{base_dir}/versions", _QUOTES_SCHEMA, order=sort_order
        )
        self.undated = Table(
            spark, f"{base_dir}/undated", _QUOTES_SCHEMA, order=[order_by_hash("area")]
        )

    def merge(self, quotes: DataFrame) -> None:
        """Upsert a load of quotes. The most recently received wins, even if its price is null.

        Each affected key is recomputed from its full version history, so out-of-order loads and
        redelivered quotes do not change the result.
        """
        undated = quotes.filter("price_date IS NULL")
        run_concurrently(
            quotes.sparkSession,
            lambda: self._merge_dated(quotes.filter("price_date IS NOT NULL")),
            lambda: self.undated.add_new(undated, ["quote_id"], ["area", "quote_id"]),
        )

    def _merge_dated(self, quotes: DataFrame) -> None:
        updates = (
            self.versions.add_new(quotes, ["quote_id"], _PRICE_KEY)
            .groupBy(*_PRICE_KEY)
            .agg(
                F.max(F.struct("received_at", "quote_id", "price")).alias("last"),
                F.count("*").alias("n_versions"),
            )
            .select(*_PRICE_KEY, "last.quote_id", "last.price", "n_versions")
        )
        self.current.append(updates)
