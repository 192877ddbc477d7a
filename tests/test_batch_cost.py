"""Test that the I/O of an incremental batch (one area, one week) doesn't scale with store size."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from pricepanel import queries
from pricepanel.incremental.current_prices import CurrentPrices
from tests import awkward
from tests.expected import assert_query_result
from tests.support import create_df

pytestmark = pytest.mark.together

MONDAY = date(2016, 5, 23)
TUESDAY = date(2016, 5, 24)

# Overwrites the files that the batch should skip, so that any attempt to read them fails.
CORRUPT_PARQUET = b"deliberately not Parquet"

STREAM_SOURCE_TABLES = {
    "price_upsert": "raw_prices",
    "stream_latest_price": "raw_prices",
    "stream_weekly_coverage": "raw_prices",
    "stream_price_enrich": "raw_prices",
    "stream_tax_wedge": "raw_prices",
    "stream_neighbour_impute": "panel_prices",
    "stream_nearest_neighbours": "route_responses",
}


def feed(spark, table_name, first_id):
    """Generate 40 weeks of data for 10 areas of 4 cities each, in the schema of ``table_name``.

    If ``first_id`` is above 0, return only corrections for a single area and week.
    """
    df = spark.range(3200).selectExpr(
        f"id + {first_id} AS quote_id",
        "concat('area ', id div 4 % 10) AS area",
        "concat('CITY ', id % 40) AS city",
        "date_add(DATE '2016-01-05', int(id div 80) * 7) AS price_date",
        f"if(id % 7 = 0, NULL, double(100 - {first_id} div 1000 + id % 9)) AS price",
        "if(id div 40 % 2 = 0, 'retail_inc_tax', 'retail_exc_tax') AS kind",
        "concat('CITY ', (id + 1 + id div 40 % 3) % 40) AS city_name_destination",
    )
    body_expr = """concat('{"rows": [{"elements": [{"distance": {"text": "', price, ' mi"}}]}]}')"""
    df = df.selectExpr(
        *(
            "*",
            "2016 yr",
            "'Premium' grade",
            "city city_name",
            "'VK' state",
            "'V' state_name",
        ),
        *(
            f"TIMESTAMP_NTZ '2017-01-01' {col}"
            for col in ("received_at", "loaded_at", "landed_at")
        ),
        *(
            "quote_id response_id",
            "city city_name_origin",
            "'VK' state_origin",
            "1 attempt",
        ),
        *("'VK' state_destination", "'link' link", "200 status", f"{body_expr} body"),
        "'wholesale' market" if table_name == "panel_prices" else "kind market",
    )
    if first_id:
        df = df.filter(f"area = 'area 3' AND price_date = DATE '{TUESDAY}'")
    if first_id and table_name == "route_responses":
        df = df.limit(1)
    return df.select(create_df(spark, table_name, []).columns)


def is_needed(file):
    table = pq.read_table(file)
    for column, day in (("price_date", TUESDAY), ("week_start", MONDAY)):
        if column in table.column_names and len(table):
            return (
                min(table[column].to_pylist()) <= day <= max(table[column].to_pylist())
            )
    city_names = table[0].to_pylist()
    return any(f"CITY {i}" in city_names for i in range(12, 16))


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_unaffected_files_are_not_read_or_rewritten(spark, tmp_path, name):
    # Disable partition coalescing so that a small dataset writes as many files as a large store.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    inputs = tmp_path / "inputs"
    output = tmp_path / "output"
    inputs.mkdir()
    distances = [
        (f"CITY {i}", "VK", f"CITY {i + 1}", "VK", 1.0 + i % 3) for i in range(39)
    ]
    empty_tables = {
        table: [] for table in awkward.tables() if table != STREAM_SOURCE_TABLES[name]
    }
    awkward.write(inputs, empty_tables | {"city_distances": distances})

    def run_batch(first_id):
        batch_df = feed(spark, STREAM_SOURCE_TABLES[name], first_id)
        batch_df.coalesce(1).write.mode("append").parquet(
            f"{inputs}/{STREAM_SOURCE_TABLES[name]}.parquet"
        )
        if name != "price_upsert":
            return queries.run(name, spark, str(inputs), str(output))
        store = CurrentPrices(spark, str(output))
        store.merge(batch_df)
        return store.current.read()

    run_batch(0)
    snapshot = {file: file.read_bytes() for file in output.rglob("load-*/*.parquet")}
    unaffected_files = [file for file in snapshot if not is_needed(file)]
    assert len(unaffected_files) >= len(snapshot) / 2
    for file in unaffected_files:
        file.write_bytes(CORRUPT_PARQUET.ljust(len(snapshot[file])))
    result_df = run_batch(10_000)
    for file in unaffected_files:
        assert file.read_bytes().startswith(CORRUPT_PARQUET)
        file.write_bytes(snapshot[file])
    assert all(file.read_bytes() == content for file, content in snapshot.items())
    new_files = set(output.rglob("load-*/*.parquet")) - set(snapshot)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 30
    assert_query_result(name, result_df.toArrow(), str(inputs))
