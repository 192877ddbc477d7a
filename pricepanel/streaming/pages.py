"""Streaming ingestion and cleaning of weekly price pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import ReportYearRanges
from pricepanel.operators.grids import extract_page_prices
from pricepanel.plans.prices import is_panel_page, report_columns
from pricepanel.runtime import repartition_payloads
from pricepanel.sources.fetch_log import succeeded
from pricepanel.sources.pages import parse_run_length_grids
from pricepanel.streaming.trigger import run_stream


def ingest_pages(
    fetches_df: DataFrame,
    folder: str,
    years: ReportYearRanges = ReportYearRanges(),
    every: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the long-format prices from every successful fetch to a table.

    Returns the prices and the rejected fetches, whose ``outcome`` is ``failed`` or ``no_rows``.
    Both are partitions of the same file sink, so they are committed together.
    """
    pages_df = fetches_df.filter(is_panel_page(years)).select(
        "fetch_id",
        *report_columns(),
        succeeded().alias("succeeded"),
        F.when(succeeded(), F.col("body")).alias("body"),
    )
    outcome_expr = "if(succeeded, if(city IS NULL, 'no_rows', 'price'), 'failed')"
    parsed_df = (
        extract_page_prices(
            parse_run_length_grids(repartition_payloads(pages_df)), keep_empty=True
        )
        .withColumn("outcome", F.expr(outcome_expr))
        .drop("succeeded")
    )
    path = f"{folder}/rows"
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    run_stream(writer, folder, every)
    stored_df = fetches_df.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return (
        stored_df.filter("outcome = 'price'").drop("outcome"),
        stored_df.filter("outcome != 'price'").drop("price_date", "city", "price"),
    )
