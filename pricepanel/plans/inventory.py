"""Profile a folder of raw files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.json_text import string_lists, string_map
from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint
from pricepanel.sources.csv_reports import parse_csv_grids
from pricepanel.sources.listing import find_files, with_payloads
from pricepanel.sources.workbooks import parse_workbook_grids

_FILE_COLUMNS = ("file_name", "file_type", "size", "digest")


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under ``folder``, regardless of its name, with its parse outcome.

    ``file_type`` is ``xlsx``, ``csv`` or ``json`` based on the extension, and null otherwise.
    ``outcome`` is ``ignored`` for other types, which aren't opened, ``empty`` for zero-byte files,
    ``unreadable``, or ``read``. For parsed files, ``n_rows`` counts grid rows or JSON entries.
    For duplicates, ``copy_of`` is the first file name in sort order with the same type and
    content; it is null for that first file itself.
    """
    file_type = F.regexp_substr(
        F.lower("file_name"), F.lit(r"(?<=\.)(xlsx|csv|json)\z")
    )
    files = find_files(spark, folder).select(
        "uri",
        "n_bytes",
        "file_name",
        file_type.alias("file_type"),
        F.col("n_bytes").alias("size"),
    )

    def read_files(extension: str) -> DataFrame:
        payloads = with_payloads(
            files.filter((F.col("file_type") == extension) & (F.col("size") > 0))
        )
        body = F.make_valid_utf8(F.col("payload").cast("string"))
        return payloads.withColumns({"digest": F.sha2("payload", 256), "body": body})

    body = F.col("body")
    n_entries = F.coalesce(
        *map(F.array_size, (string_lists(body), F.map_keys(string_map(body))))
    )
    grids = parse_workbook_grids(
        read_files("xlsx").select(*_FILE_COLUMNS, "payload")
    ).union(parse_csv_grids(read_files("csv").select(*_FILE_COLUMNS, "body")))
    parsed = checkpoint(
        grids.select(*_FILE_COLUMNS, F.array_size("grid").alias("n_rows")).union(
            read_files("json").select(*_FILE_COLUMNS, n_entries)
        )
    )
    content_key = ["file_type", "digest"]
    content_groups = parsed.groupBy(*content_key).agg(
        F.min("file_name").alias("first"), F.count("*").alias("n")
    )
    outcome = """CASE WHEN file_type IS NULL THEN 'ignored' WHEN size = 0 THEN 'empty'
                      WHEN n_rows IS NULL THEN 'unreadable' ELSE 'read' END AS outcome"""
    return (
        Lookup.of(content_groups.filter("n > 1"))
        .join(parsed, content_key)
        .unionByName(
            files.filter("file_type IS NULL OR size = 0"), allowMissingColumns=True
        )
        .selectExpr(
            *(
                "file_name",
                "file_type",
                "size AS n_bytes",
                outcome,
                "bigint(n_rows) AS n_rows",
            ),
            "nullif(first, file_name) AS copy_of",
        )
    )
