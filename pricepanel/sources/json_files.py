"""Readers for gazetteer place lists and region dictionaries, with one JSON ``body`` per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.json_text import string_lists, string_map
from pricepanel.sources.listing import with_bodies
from pricepanel.sources.payloads import list_landed_files


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.json`` file under a folder into a ``body`` column, for the parsers below."""
    return with_bodies(list_landed_files(spark, folder, ".json"))


def parse_gazetteer_entries(files_df: DataFrame) -> DataFrame:
    """Return one row per complete ``[name, state]`` entry, with its 1-based index in the file."""
    passthrough_columns = files_df.drop("body").columns
    return (
        files_df.select(
            *passthrough_columns,
            F.posexplode(string_lists(F.col("body"))).alias("_at", "_entry"),
        )
        .selectExpr(
            *passthrough_columns,
            "_at + 1 AS entry_idx",
            "get(_entry, 0) AS city_name",
            "get(_entry, 1) AS state",
        )
        .filter("city_name != '' AND state != ''")
    )


def malformed_gazetteers(files_df: DataFrame) -> DataFrame:
    """Return the files that are not a JSON array of string arrays, and so yield no entries."""
    return files_df.filter(string_lists(F.col("body")).isNull()).drop("body")


def parse_dictionary_entries(files_df: DataFrame) -> DataFrame:
    """Explode JSON objects into ``file_name``, ``key`` and ``value`` rows.

    For duplicate keys, the last value is kept.
    """
    return (
        files_df.select("file_name", F.posexplode(string_map(F.col("body"))))
        .groupBy("file_name", "key")
        .agg(F.max_by("value", "pos").alias("value"))
    )
