"""Helpers for listing landed files and applying parsers to DataFrames with one file per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from pricepanel.runtime import slice_batches
from pricepanel.sources.listing import find_files

Grid = list[list[str | None]]

GRID_TYPE = pa.list_(pa.list_(pa.string()))

# Parsed cells are many times larger than their payload, so keep batches small to limit memory use.
_PAYLOADS_PER_BATCH = 64


def list_landed_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the matching files with ``file_id``, ``file_name`` and ``landed_at``; none is read."""
    return find_files(spark, folder, suffix).selectExpr(
        "file_id",
        "file_name",
        "CAST(changed_at AS timestamp_ntz) AS landed_at",
        "uri",
        "n_bytes",
    )


def pad_rows(rows: Grid, fill_value: str | None) -> Grid:
    """Pad all rows to the length of the longest, so that trailing blank prices aren't dropped."""
    width = max(map(len, rows), default=0)
    return [row + [fill_value] * (width - len(row)) for row in rows]


def parse_grids(
    files_df: DataFrame, payload_column: str, parser: Callable[[Any], Grid | None]
) -> DataFrame:
    """Replace ``payload_column`` with a ``grid`` of parsed cells; null for a null payload.

    Spark can't push filters or column pruning through this step, so apply them to ``files_df``
    first.
    """
    return parse_payloads(
        files_df, payload_column, lambda payload: [parser(payload)], {"grid": GRID_TYPE}
    )


def parse_payloads(
    files_df: DataFrame,
    payload_column: str,
    parser: Callable[[Any], Sequence],
    output_types: dict[str, pa.DataType],
) -> DataFrame:
    """Like ``parse_grids``, for a parser that returns one value per column in ``output_types``."""
    passthrough_schema = files_df.drop(payload_column).schema
    null_result = [None] * len(output_types)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PAYLOADS_PER_BATCH):
            payloads = batch[payload_column].to_pylist()
            parsed_columns = zip(
                *(
                    null_result if payload is None else parser(payload)
                    for payload in payloads
                )
            )
            columns = [
                *batch.drop_columns(payload_column).columns,
                *map(pa.array, parsed_columns, output_types.values()),
            ]
            yield pa.record_batch(columns, [*passthrough_schema.names, *output_types])

    return files_df.mapInArrow(
        parse_batches,
        StructType([*passthrough_schema, *from_arrow_type(pa.struct(output_types))]),
    )
