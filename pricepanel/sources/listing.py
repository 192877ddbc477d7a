"""Distributed listing and reading of raw files.

Spark's built-in file index lives on the driver, skips names that start with ``_`` or ``.``, and
produces no row for an empty file. Here, executors list the directory tree one level at a time, and
the listing remains a DataFrame that can be filtered before any file is opened. It is then
repartitioned by file, so even a single folder is read in parallel across the cluster.

Tasks access files through PyArrow, which supports local paths, HDFS and the common object stores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from pricepanel.runtime import (
    checkpoint,
    create_local_dataframe,
    measured,
    cpu_bound_task_count,
)
from pricepanel.sources.storage import Location, task_file_system

_BYTES_PER_TASK = 128 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 << 10

_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000

# Object store requests are latency-bound, so each task runs several at once.
_MAX_CONCURRENT_READS = 8

_ENTRY_TYPE = pa.struct(
    {
        "uri": pa.string(),
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "changed_ms": pa.int64(),
    }
)


def find_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively list the files under ``folder`` whose names end in ``suffix``, ignoring case.

    Returns the columns of ``list_files`` plus a ``file_id`` that changes when the file is
    replaced.
    """
    root = Location(spark, folder)
    if not root.is_folder():
        raise NotADirectoryError(f"there is no folder at {folder}")
    files_df = list_files(
        create_local_dataframe(spark, [(root.uri(),)], "folder string"), n_folders=1
    )
    file_id = F.shiftrightunsigned(F.xxhash64("file_name", "changed_at"), 1)
    return files_df.where(F.lower("file_name").endswith(suffix.lower())).withColumn(
        "file_id", file_id
    )


def list_files(
    folders_df: DataFrame, recursive: bool = True, n_folders: float = math.inf
) -> DataFrame:
    """Expand each row's ``folder`` into one row per file, including subfolders if ``recursive``.

    Each file has a ``uri``, a ``file_name`` relative to the folder, ``n_bytes`` and ``changed_at``.
    Folders must be absolute paths or URIs; a missing folder yields no rows. Passing ``n_folders``
    avoids empty tasks. The listing is checkpointed, so all downstream steps see the same files.
    """
    passthrough_columns = folders_df.drop("folder").columns
    level_df = folders_df.select(
        *passthrough_columns, F.col("folder").alias("uri"), F.lit("").alias("file_name")
    )
    file_dfs = []
    while not file_dfs or (recursive and n_folders):
        n_tasks = max(min(n_folders, cpu_bound_task_count(folders_df.sparkSession)), 1)
        entries_df, metrics = measured(
            checkpoint,
            _expand_folders(level_df.repartition(n_tasks, "uri")),
            n=F.count_if("is_folder"),
        )
        file_dfs.append(entries_df.where("NOT is_folder"))
        level_df = entries_df.where("is_folder").select(level_df.columns)
        n_folders = metrics["n"]
    changed_at = F.timestamp_millis("changed_ms").alias("changed_at")
    return reduce(DataFrame.union, file_dfs).select(
        *level_df.columns, "n_bytes", changed_at
    )


def with_payloads(files: DataFrame, strict: bool = False) -> DataFrame:
    """Read the listed files, replacing ``uri`` and ``n_bytes`` with a binary ``payload``.

    Each task buffers only a few megabytes at a time, or one file if that is larger. A file that was
    deleted after listing, or to which access is denied, gets a null payload, or raises if
    ``strict`` is set. Any other error always propagates, so that Spark retries the task.
    """
    n_files, cost_bytes = files.agg(
        F.count("*"), F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)
    ).first()
    n_tasks = max(
        math.ceil((cost_bytes or 0) / _BYTES_PER_TASK),
        cpu_bound_task_count(files.sparkSession),
    )

    def read_file(uri: str) -> bytes | None:
        filesystem, path = task_file_system(uri)
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            if strict:
                raise
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            for batch in batches:
                chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _BYTES_PER_BATCH
                for chunk in (
                    batch.filter(pa.array(chunk_ids == chunk_id))
                    for chunk_id in np.unique(chunk_ids)
                ):
                    payloads = pa.array(
                        pool.map(read_file, chunk["uri"].to_pylist()), pa.binary()
                    )
                    yield chunk.drop_columns(["uri", "n_bytes"]).append_column(
                        "payload", payloads
                    )

    output_fields = [
        *files.drop("uri", "n_bytes").schema,
        StructField("payload", BinaryType()),
    ]
    repartitioned_df = files.repartition(max(min(n_tasks, n_files), 1), "uri")
    return repartitioned_df.mapInArrow(read_batches, StructType(output_fields))


def with_bodies(files: DataFrame, strict: bool = False) -> DataFrame:
    """Like ``with_payloads``, but decode each payload as UTF-8 into a ``body`` column."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return with_payloads(files, strict).withColumn("body", text).drop("payload")


def _expand_folders(folders_df: DataFrame) -> DataFrame:
    """Expand each folder into one row per direct child, with its ``uri`` and ``file_name``."""
    passthrough_schema = folders_df.drop("uri", "file_name").schema

    def build_batch(
        folder_batch: pa.RecordBatch, parent_indices: list[int], entries: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            folder_batch[name].take(parent_indices) for name in passthrough_schema.names
        ]
        names = [*passthrough_schema.names, *_ENTRY_TYPE.names]
        return pa.record_batch(
            [*columns, *pa.array(entries, _ENTRY_TYPE).flatten()], names
        )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices, entries = [], []
            for parent_idx, folder in enumerate(
                batch.select(["uri", "file_name"]).to_pylist()
            ):
                for entry in _list_folder(**folder):
                    parent_indices.append(parent_idx)
                    entries.append(entry)
                    if len(entries) == _ENTRIES_PER_BATCH:
                        yield build_batch(batch, parent_indices, entries)
                        parent_indices, entries = [], []
            if entries:
                yield build_batch(batch, parent_indices, entries)

    return folders_df.mapInArrow(
        list_entries, StructType([*passthrough_schema, *from_arrow_type(_ENTRY_TYPE)])
    )


def _list_folder(uri: str, file_name: str) -> Iterator[tuple]:
    filesystem, path = task_file_system(uri)
    for entry in filesystem.get_file_info(FileSelector(path, allow_not_found=True)):
        if entry.type in (FileType.File, FileType.Directory):
            yield (
                f"{uri.rstrip('/')}/{entry.base_name}",
                f"{file_name}/{entry.base_name}".lstrip("/"),
                not entry.is_file,
                entry.size,
                (entry.mtime_ns or 0) // 10**6,
            )
