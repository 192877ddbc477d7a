"""Input table schemas and readers.

Each table is stored at ``<folder>/<name>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.conventions import CITY_PAIR_KEY
from pricepanel.sources.buckets import BucketedLog
from pricepanel.sources.storage import Location

_PAIR_SCHEMA = (
    "city_name_origin string, state_origin string, "
    "city_name_destination string, state_destination string"
)
_ATTEMPT_SCHEMA = (
    "link string, attempt int, status int, landed_at timestamp_ntz, body string"
)

SCHEMAS = {
    # Landed files and responses.
    "price_pages": (
        "fetch_id bigint, area string, frequency string, yr int, grade string, market string, "
        f"{_ATTEMPT_SCHEMA}"
    ),
    "price_workbooks": (
        "file_id bigint, area string, yr int, grade string, market string, file_name string, "
        "landed_at timestamp_ntz, payload binary"
    ),
    "tax_reports": (
        "report_id bigint, file_type string, edition int, landed_at timestamp_ntz, body string"
    ),
    "gazetteer_files": "file_id bigint, area string, landed_at timestamp_ntz, body string",
    "region_files": "file_name string, body string",
    "route_responses": f"response_id bigint, {_PAIR_SCHEMA}, {_ATTEMPT_SCHEMA}",
    # Persisted grids, the price feed and name-match reviews.
    "sheet_rows": (
        "sheet_id bigint, row_idx bigint, layout string, area string, yr int, grade string, "
        "market string, cells array<string>"
    ),
    "raw_prices": (
        "quote_id bigint, area string, yr int, grade string, market string, price_date date, "
        "city string, price double, received_at timestamp_ntz"
    ),
    "name_reviews": "review_id bigint, city string, city_name string, is_match int",
    # Stage tables.
    "panel_prices": (
        "city_name string, state string, state_name string, city string, area string, yr int, "
        "price_date date, grade string, market string, price double, loaded_at timestamp_ntz"
    ),
    "tax_rates": "state string, state_name string, tax_date date, tax double",
    "city_distances": f"{_PAIR_SCHEMA}, road_distance double",
}

# The key columns that identify a request in each fetch log.
REQUEST_KEYS = {"price_pages": ("link",), "route_responses": CITY_PAIR_KEY}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def get_bucketed_log(spark: SparkSession, folder: str, name: str) -> BucketedLog | None:
    """Return the input table as a ``BucketedLog``, or None if it wasn't created as one."""
    if name not in REQUEST_KEYS:
        return None
    return BucketedLog.find(spark, table_path(folder, name), SCHEMAS[name])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, preserving any bucketing."""
    if log := get_bucketed_log(spark, folder, name):
        return log.read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_all(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [load(spark, folder, name) for name in names]


def load_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream.

    A backlog is processed in micro-batches of about ``batch_bytes`` (at least one file each), which
    limits reprocessing after a restart.
    """
    path = table_path(folder, name)
    if not Location(spark, path).is_folder():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
