"""Read and write the CSV dialect used between stages: UTF-8, a header, ISO dates, ``NA`` for null.

All values round-trip, except that empty strings and the literal ``NA`` are read back as null.

Spark can split a file across tasks only if each line is a record, that is, if no value contains a
line break. The writer tracks this during the write, and large external files are scanned for it.
Large files with multiline values are also read in parallel, after `csv_records` has detected their
record boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.functions.text import blank_to_null
from pricepanel.runtime import measured, count_input_files
from pricepanel.sources.csv_records import find_records, is_misquoted
from pricepanel.sources.storage import Location
from pricepanel.sources.switch import VersionSwitcher

_DIALECT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats only have millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Keep files small, since splitting one with multiline values is expensive.
_ROWS_PER_FILE = 1_000_000

# Files above this size justify an extra scan to find their record boundaries.
LARGE_FILE_BYTES = 128 << 20


def write_csv(df: DataFrame, path: str, options: Mapping[str, str]) -> dict[str, Any]:
    """Write ``df`` to a new folder. Return ``n_rows`` and whether any value has ``line_breaks``."""
    string_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
    newline_condition = (
        " OR ".join(rf"contains({column}, '\n')" for column in string_columns)
        or "false"
    )

    def write(observed_df: DataFrame) -> None:
        writer = observed_df.write.options(**_DIALECT, **_TIME_FORMATS, **options)
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)

    has_line_breaks = F.expr(f"count_if({newline_condition}) > 0")
    return measured(write, df, n_rows=F.count("*"), line_breaks=has_line_breaks)[1]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read a CSV file or folder with a declared schema.

    Fails if a header or value doesn't match the schema, if a published table is in the middle of a
    version switch, or if the path has no CSV file (even an empty table has a header-only file).
    """
    switcher = VersionSwitcher(spark, path)
    marker = switcher.mark()
    if not marker and switcher.is_open():
        raise FileNotFoundError(f"no finished table at {path}")
    glob_options = (
        {"pathGlobFilter": "*.{csv,CSV}*"} if switcher.folder.is_folder() else {}
    )
    column_names = StructType.fromDDL(schema).names
    # Reading a single-column table line by line would drop whitespace-only values.
    can_split = len(column_names) > 1
    read_by_line = can_split and marker.get("line_breaks") is False
    records_df = None
    if (
        can_split
        and not read_by_line
        and _has_file_larger_than(large_file_bytes, spark, path, glob_options)
    ):
        text_df = spark.read.options(**glob_options).text(path, lineSep="\n")
        # The first line of a multiline value has an unclosed quote.
        read_by_line = text_df.filter(is_misquoted(text_df.value)).isEmpty()
        records_df = None if read_by_line else find_records(text_df, column_names)
    df = spark.read.options(**_DIALECT, **glob_options).csv(
        path, schema, multiLine=not read_by_line, enforceSchema=False, mode="FAILFAST"
    )
    if not count_input_files(df):
        raise FileNotFoundError(f"{path} holds no CSV file")
    if records_df is not None:
        df = _parse_records(records_df, schema)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: blank_to_null(name) for name in string_columns})


def _has_file_larger_than(
    n_bytes: int, spark: SparkSession, path: str, glob_options: Mapping[str, str]
) -> bool:
    """Check file sizes without opening any file; skip listing unless the total is large enough."""
    if Location(spark, path).extent()[1] <= n_bytes:
        return False
    return (
        not spark.read.load(path, "binaryFile", **glob_options)
        .filter(f"length > {n_bytes}")
        .isEmpty()
    )


def _parse_records(records_df: DataFrame, schema: str) -> DataFrame:
    options = {name: str(value) for name, value in _DIALECT.items()} | {
        "mode": "FAILFAST"
    }
    return records_df.select(F.from_csv("record", schema, options).alias("row")).select(
        "row.*"
    )
