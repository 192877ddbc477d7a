"""Exact comparison of two versions of a table, without a row-level shuffle.

Most of a row consists of names that repeat in adjacent rows and compress well. Rows are therefore
serialized to JSON lines, and each task shuffles its lines for a hash bucket as a single compressed
payload. Equal rows land in the same bucket, where their full lines are compared.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 200_000

# Approximate number of rows that a task compresses at a time.
_CHUNK_ROWS = 200_000

_PACKED_SCHEMA = "bucket long, n_bytes long, pack binary"
_COUNT_COLUMNS = ("n_before", "n_after", "n_new")


def count_changes(
    before: DataFrame,
    after: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Return ``n_before``, ``n_after`` and ``n_new`` row counts per value of ``group_col``.

    ``n_new`` counts the distinct rows found only in ``after``, using null-safe equality.
    ``group_col`` must be a string column. Rows are bucketed by ``bucket_cols``, which must be
    string or integer columns. ``n_rows`` is the approximate combined row count of both versions
    and only determines the number of buckets.
    """
    bucket = F.pmod(F.xxhash64(*bucket_cols), F.lit(n_rows // BUCKET_ROWS + 1))
    # Adding zero normalizes -0.0 to 0.0, so that equal values serialize identically.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in after.dtypes if dtype == "double"
    }
    row = F.struct(*bucket_cols, *after.drop(*bucket_cols).columns)
    # JSON escapes tabs and newlines, so both are safe to use as delimiters.
    line = F.concat_ws("\t", F.to_json(F.array(group_col)), F.to_json(row))
    before_buckets, after_buckets = (
        df.withColumns(normalized_doubles)
        .select(bucket.alias("bucket"), line.alias("line"))
        .mapInArrow(_pack_buckets, _PACKED_SCHEMA)
        .groupBy("bucket")
        for df in (before, after)
    )
    schema = ", ".join(["value string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    return (
        before_buckets.cogroup(after_buckets)
        .applyInArrow(_diff_bucket, schema)
        .groupBy(F.col("value").alias(group_col))
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def _pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        # Sorting gives consecutive lines a common prefix, which is what makes them compress well.
        sorted_chunk = chunk.sort_by([("bucket", "ascending"), ("line", "ascending")])
        buckets = sorted_chunk.group_by("bucket", use_threads=False).aggregate(
            [("line", "list")]
        )
        for batch in buckets.to_batches():
            buffers = [
                text.as_buffer() for text in pc.binary_join(batch["line_list"], "\n")
            ]
            payloads = [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers]
            sizes = [buffer.size for buffer in buffers]
            yield pa.record_batch(
                {"bucket": batch["bucket"], "n_bytes": sizes, "pack": payloads}
            )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _diff_bucket(before: pa.Table, after: pa.Table) -> pa.Table:
    (old_lines, n_before), (new_lines, n_after) = _unpack_bucket(
        before
    ), _unpack_bucket(after)
    values = list(n_before | n_after)
    counters = (n_before, n_after, _count_by_value(new_lines - old_lines))
    counts = {
        name: [counter[value] for value in values]
        for name, counter in zip(_COUNT_COLUMNS, counters)
    }
    return pa.table(
        {"value": pa.array([json.loads(v)[0] for v in values], pa.string()), **counts}
    )


def _unpack_bucket(payloads: pa.Table) -> tuple[set[bytes], Counter[bytes]]:
    """Return a bucket's distinct lines and its line counts per group value, including duplicates.

    Payloads are decompressed one at a time.
    """
    distinct_lines, counts = set(), Counter()
    for payload, n_bytes in zip(payloads["pack"], payloads["n_bytes"].to_pylist()):
        lines = pa.decompress(payload.as_buffer(), n_bytes, "zstd", asbytes=True).split(
            b"\n"
        )
        distinct_lines.update(lines)
        counts.update(_count_by_value(lines))
    return distinct_lines, counts


def _count_by_value(lines: Iterable[bytes]) -> Counter[bytes]:
    return Counter(line[: line.index(b"\t")] for line in lines)
