"""Queries that update stored results incrementally, in batch loads or from a stream.

Queries with a ``cutoff`` first store the data that arrived before it, then merge in the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.incremental.current_prices import CurrentPrices
from pricepanel.incremental.match_table import MatchTable
from pricepanel.incremental.merged_schedule import MergedSchedule
from pricepanel.incremental.stored_panel import StoredPanel
from pricepanel.plans.outputs import Outputs
from pricepanel.sources.catalog import load, load_all, load_stream
from pricepanel.sources.json_files import parse_gazetteer_entries
from pricepanel.streaming import neighbours, pages, quotes

CUTOFF = "2018-01-01"


def price_upsert(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Upsert all quotes and corrections, and return the current price per label and date."""
    store = CurrentPrices(spark, _state_path(spark, output, "current_prices"))
    for batch in _split_at_cutoff(
        load(spark, folder, "raw_prices"), "received_at", cutoff
    ):
        store.merge(batch)
    return store.current.read()


def match_table_refresh(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Return each label's best gazetteer match and whether later loads inserted or updated it."""
    store = MatchTable(spark, _state_path(spark, output, "match_table"))
    price_batches = _split_at_cutoff(
        load(spark, folder, "raw_prices"), "received_at", cutoff
    )
    gazetteer_batches = _split_at_cutoff(
        load(spark, folder, "gazetteer_files"), "landed_at", cutoff
    )
    for prices, gazetteer_files in zip(price_batches, gazetteer_batches):
        store.refresh(prices, parse_gazetteer_entries(gazetteer_files))
    return store.matches.read()


def tax_schedule_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all editions of the tax report into one schedule, flagging revised rates."""
    store = MergedSchedule(spark, _state_path(spark, output, "merged_schedule"))
    store.merge(*load_all(spark, folder, "tax_reports", "region_files"))
    return store.schedule.read()


def combined_panel_refresh(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Refresh the combined panel, flagging the rows that later loads inserted or re-imputed."""
    panel, distances, rates = load_all(
        spark, folder, "panel_prices", "city_distances", "tax_rates"
    )
    store = StoredPanel(
        spark, _state_path(spark, output, "stored_panel"), distances, rates
    )
    initial_load, incremental_load = _split_at_cutoff(panel, "loaded_at", cutoff)
    store.add(initial_load, load_id=f"before {cutoff}")
    store.add(incremental_load, load_id=f"from {cutoff}")
    return store.table.read()


def stream_page_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean each weekly page as it arrives and return the prices in long format."""
    fetches = load_stream(spark, folder, "price_pages")
    prices, _ = pages.ingest_pages(fetches, _state_path(spark, output, "page_ingest"))
    return prices


def stream_latest_price(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest price for each label from the quote stream."""
    quote_stream = load_stream(spark, folder, "raw_prices")
    return quotes.maintain_latest_prices(
        quote_stream, _state_path(spark, output, "latest_price")
    )


def stream_weekly_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count streamed quotes, missing prices and late arrivals per area, market and week."""
    quote_stream = load_stream(spark, folder, "raw_prices")
    return quotes.watch_coverage(
        quote_stream, _state_path(spark, output, "weekly_coverage")
    )


def stream_price_enrich(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Enrich each incoming quote with its canonical city, its state and the tax rate in effect."""
    quote_stream = load_stream(spark, folder, "raw_prices")
    gazetteer_files, rates = load_all(spark, folder, "gazetteer_files", "tax_rates")
    state_path = _state_path(spark, output, "price_enrich")
    return quotes.enrich_quotes(
        quote_stream, parse_gazetteer_entries(gazetteer_files), rates, state_path
    )


def stream_tax_wedge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the tax charged by joining streamed tax-inclusive and tax-exclusive pump prices."""
    quote_stream = load_stream(spark, folder, "raw_prices")
    return quotes.join_pump_prices(
        quote_stream, _state_path(spark, output, "tax_wedge")
    )


def stream_nearest_neighbours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each city's 10 nearest neighbours as route responses arrive."""
    responses = load_stream(spark, folder, "route_responses")
    return neighbours.maintain_nearest_cities(
        responses, _state_path(spark, output, "nearest_neighbours")
    )


def stream_neighbour_impute(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing wholesale prices as rows arrive, updating them when a nearer city reports."""
    panel = load_stream(spark, folder, "panel_prices")
    distances = load(spark, folder, "city_distances")
    return neighbours.maintain_imputed_prices(
        panel, distances, _state_path(spark, output, "neighbour_impute")
    )


def _state_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{Outputs.at(spark, output).folder}/state/{name}"


def _split_at_cutoff(
    df: DataFrame, timestamp_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(timestamp_col) < F.lit(cutoff).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
