"""Spark runtime utilities for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pricepanel-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans use the actual data size.

    A ``checkpoint`` retains its plan's size estimate. In an iterative self-join, that estimate is
    squared on every iteration, until computing it takes longer than the job itself. The directory
    is deleted when the application exits.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    Location(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` via ``checkpoint`` or ``store``, observing metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def cpu_bound_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, where size-based partitioning gives too few."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def count_input_files(rows: DataFrame) -> int:
    """Count input files in the JVM; PySpark's ``inputFiles`` would fetch each path separately."""
    return len(rows._jdf.inputFiles())


def repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition payloads across all cores if they are streamed or come from too few files.

    Parsing a payload costs far more than shuffling it. Tables with many files are left unchanged.
    """
    n_cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.isStreaming or 0 < count_input_files(payloads) < n_cores:
        return payloads.repartition(n_cores)
    return payloads


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches to at most ``max_rows`` rows, for steps that greatly expand each row."""
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            yield batch.slice(offset, max_rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs use cores a large one leaves idle.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
