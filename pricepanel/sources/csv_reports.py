"""Readers for headerless CSV reports in which row order is significant.

Spark's CSV reader splits files and doesn't preserve row order, so each report is read whole.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.listing import with_bodies
from pricepanel.sources.payloads import Grid, list_landed_files, pad_rows, parse_grids

_NULL_VALUES = ("", "NA")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.csv`` file under a folder into a ``body`` column, for ``parse_csv_grids``."""
    return with_bodies(list_landed_files(spark, folder, ".csv"))


def parse_csv_grids(reports_df: DataFrame) -> DataFrame:
    """Replace each report's ``body`` with a ``grid`` of its parsed records."""
    return parse_grids(reports_df, "body", csv_records)


def csv_records(text: str) -> Grid:
    """Parse a report into rows of trimmed fields, converting blanks and ``NA`` to null.

    Empty lines are skipped, but comma-only lines are kept because they separate blocks.
    """
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    rows = [
        [None if field in _NULL_VALUES else field for field in map(str.strip, record)]
        for record in records
        if record
    ]
    return pad_rows(rows, None)
