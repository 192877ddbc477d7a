"""Ingest raw files and downloads into the input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.runtime import create_local_dataframe, cpu_bound_task_count
from pricepanel.sources.buckets import BucketedLog
from pricepanel.sources.catalog import (
    REQUEST_KEYS,
    SCHEMAS,
    get_bucketed_log,
    load,
    table_path,
)
from pricepanel.sources.listing import with_bodies, with_payloads
from pricepanel.sources.payloads import list_landed_files
from pricepanel.sources.storage import Location
from pricepanel.sources.workbooks import list_workbooks

# Input tables read by a full pipeline run.
LANDED_TABLES = (
    "price_pages",
    "price_workbooks",
    "tax_reports",
    "gazetteer_files",
    "region_files",
    "route_responses",
)


def create_missing_tables(
    spark: SparkSession, inputs: str, n_buckets: int | None = None
) -> None:
    """Create an empty table for each landed table that doesn't exist yet.

    The two fetch logs are bucketed by request key into ``n_buckets``, which defaults to the number
    of shuffle tasks. Pass 0 to disable bucketing, which suits a skewed log where one request
    accounts for a large share of the attempts.
    """
    for name in LANDED_TABLES:
        path = table_path(inputs, name)
        schema = SCHEMAS[name]
        if name not in REQUEST_KEYS or n_buckets == 0:
            create_local_dataframe(spark, [], schema).write.mode("ignore").parquet(path)
        elif not Location(spark, path).exists():
            BucketedLog(
                spark,
                path,
                schema,
                REQUEST_KEYS[name],
                n_buckets or cpu_bound_task_count(spark),
            ).start()


def land(
    df: DataFrame,
    inputs: str,
    name: str,
    reader: Callable[..., DataFrame] | None = None,
) -> None:
    """Append the rows whose ID (the table's first column) is not yet in the input table.

    The append is idempotent: a rerun, even after an interruption, adds only missing rows. For file
    listings, ``reader`` loads the contents of the new rows only, so landed files are never
    reopened. If any file can't be opened, nothing is appended.
    """
    spark = df.sparkSession
    path = table_path(inputs, name)
    if not Location(spark, path).is_folder():
        raise NotADirectoryError(
            f"{path} must be a folder of Parquet files to be added to"
        )
    existing = load(spark, inputs, name)
    id_col = existing.columns[0]
    new_rows = df.join(existing.select(id_col), id_col, "left_anti")
    # Even an empty append changes the table's files, which would invalidate downstream stages.
    if new_rows.isEmpty():
        return
    new_rows = (reader(new_rows, strict=True) if reader else new_rows).select(
        *existing.columns
    )
    if bucketed_log := get_bucketed_log(spark, inputs, name):
        bucketed_log.append(new_rows)
    else:
        new_rows.write.mode("append").parquet(path)


def land_tables(
    spark: SparkSession, source: str, inputs: str, n_buckets: int | None = None
) -> None:
    """Copy all landed tables from the ``source`` folder, in order to bucket or rebucket them."""
    create_missing_tables(spark, inputs, n_buckets)
    for name in LANDED_TABLES:
        land(load(spark, source, name), inputs, name)


def land_files(
    spark: SparkSession,
    inputs: str,
    workbooks: str | None = None,
    taxes: str | None = None,
    gazetteer: str | None = None,
    regions: str | None = None,
    area: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Ingest the files under the given folders, creating any missing landed tables first.

    A tax CSV's edition is the year at the end of its name, falling back to the year it landed. A
    gazetteer file's area is its subfolder, falling back to its name. A region dictionary is
    ingested only once per file name; any other file is ingested again if it was replaced.
    Workbooks outside any subfolder are assigned to ``area``. Returns the ``file_name`` and
    ``problem`` of workbooks rejected because their names don't identify a report.
    """
    create_missing_tables(spark, inputs, n_buckets)
    rejected = create_local_dataframe(spark, [], "file_name string, problem string")
    if workbooks:
        files = list_workbooks(spark, workbooks, area)
        land(files.filter("problem IS NULL"), inputs, "price_workbooks", with_payloads)
        rejected = files.filter("problem IS NOT NULL").select(*rejected.columns)
    if taxes:
        file_name_year = F.regexp_substr(
            "file_name", F.lit(r"(?i)[0-9]{4}(?=\.csv$)")
        ).cast("int")
        reports = list_landed_files(spark, taxes, ".csv").withColumns(
            {
                "report_id": F.col("file_id"),
                "file_type": F.lit("csv"),
                "edition": F.coalesce(file_name_year, F.year("landed_at")),
            }
        )
        land(reports, inputs, "tax_reports", with_bodies)
    if gazetteer:
        area = F.regexp_replace("file_name", r"(?i)/.*|\.json$", "")
        gazetteer_files = list_landed_files(spark, gazetteer, ".json").withColumn(
            "area", area
        )
        land(gazetteer_files, inputs, "gazetteer_files", with_bodies)
    if regions:
        land(
            list_landed_files(spark, regions, ".json"),
            inputs,
            "region_files",
            with_bodies,
        )
    return rejected
