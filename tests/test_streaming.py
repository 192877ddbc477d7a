"""Test that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricepanel import queries
from pricepanel.sources.catalog import load_stream
from pricepanel.streaming.pages import ingest_pages
from pricepanel.streaming.quotes import watch_coverage
from tests import awkward
from tests.expected import assert_query_result
from tests.support import connect_duckdb, collect_rows

pytestmark = pytest.mark.together

# Stream name -> (source table, state table whose commit the test interrupts).
STREAMS = {
    "stream_latest_price": ("raw_prices", "latest"),
    "stream_weekly_coverage": ("raw_prices", "coverage"),
    "stream_price_enrich": ("raw_prices", "enriched"),
    "stream_tax_wedge": ("raw_prices", "wedges"),
    "stream_nearest_neighbours": ("route_responses", "nearest"),
    "stream_neighbour_impute": ("panel_prices", "cells"),
}


def landing(folder, source):
    """Write all tables except ``source`` and return a function that writes a third of its rows."""
    tables = awkward.tables()
    rows = tables.pop(source)
    source_dir = folder / f"{source}.parquet"
    source_dir.mkdir(parents=True)
    awkward.write(folder, tables)

    def write_batch(batch_index):
        pq.write_table(
            awkward.arrow_table(source, rows[batch_index::3]), source_dir / "_arriving"
        )
        (source_dir / "_arriving").rename(source_dir / f"{batch_index}.parquet")

    return write_batch


def uncommit_last_batch(output):
    """Delete the last commit log entry to simulate a crash between a batch's writes and its commit."""
    (commits_dir,) = Path(output).rglob("commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_is_exactly_once_across_restarts(
    spark, tmp_path, name, stopped_before_commit
):
    source, table = STREAMS[name]
    inputs = f"{tmp_path}/inputs"
    output = f"{tmp_path}/output"
    table_path = f"{output}/state/{name.removeprefix('stream_')}/{table}"
    write_batch = landing(Path(inputs), source)

    write_batch(0)
    queries.run(name, spark, inputs, output)
    uncommit_last_batch(output)
    with stopped_before_commit(table_path):
        queries.run(name, spark, inputs, output)
    write_batch(1)
    queries.run(name, spark, inputs, output)
    write_batch(2)
    with stopped_before_commit(table_path):
        queries.run(name, spark, inputs, output)
    assert_query_result(
        name, queries.run(name, spark, inputs, output).toArrow(), inputs
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    inputs = f"{tmp_path}/inputs"
    output = f"{tmp_path}/output"
    write_batch = landing(Path(inputs), "raw_prices")
    with ThreadPoolExecutor(1) as pool:
        stream_df = load_stream(spark, inputs, "raw_prices")
        future = pool.submit(
            watch_coverage, stream_df, output, every="200 milliseconds"
        )
        while not (
            active_queries := [
                query for query in spark.streams.active if query.name == output
            ]
        ):
            assert not future.done()
            time.sleep(0.1)
        try:
            for batch_index in range(3):
                write_batch(batch_index)
                while not (
                    Path(output, "progress", "commits", str(batch_index)).exists()
                    or future.done()
                ):
                    time.sleep(0.1)
        finally:
            active_queries[0].stop()
    assert_query_result("stream_weekly_coverage", future.result().toArrow(), inputs)


def test_each_page_is_ingested_or_quarantined_exactly_once(spark, tmp_path):
    inputs = f"{tmp_path}/inputs"
    output = f"{tmp_path}/output"
    write_batch = landing(Path(inputs), "price_pages")

    write_batch(0)
    ingest_pages(load_stream(spark, inputs, "price_pages"), output)
    uncommit_last_batch(output)
    write_batch(1)
    write_batch(2)
    per_file_stream = load_stream(spark, inputs, "price_pages", batch_bytes=1)
    prices, quarantined_df = ingest_pages(per_file_stream, output)

    assert_query_result("stream_page_ingest", prices.toArrow(), inputs)
    ingested_ids = {fetch_id for (fetch_id,) in collect_rows(prices.select("fetch_id"))}
    fetches = connect_duckdb(inputs).sql(
        """SELECT fetch_id, if(status = 200 AND body IS NOT NULL, 'no_rows', 'failed')
           FROM price_pages WHERE frequency = 'WEEKLY' AND yr >= 2010 ORDER BY fetch_id"""
    )
    expected = [fetch for fetch in fetches.fetchall() if fetch[0] not in ingested_ids]
    assert (
        sorted(collect_rows(quarantined_df.select("fetch_id", "outcome"))) == expected
    )
