"""Download a table of URLs on the executors and log every attempt."""

from __future__ import annotations

import math
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.runtime import checkpoint, slice_batches, measured, new_temp_path
from pricepanel.sources.fetch_log import succeeded
from pricepanel.sources.storage import Location
from pricepanel.sources.tables import Table

# Takes a URL and returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str], tuple[int | None, str | None]]

ATTEMPT_SCHEMA = "attempt int, status int, landed_at timestamp_ntz, body string"

_ATTEMPT_TYPES = {
    "attempt": pa.int32(),
    "status": pa.int32(),
    "landed_at": pa.timestamp("us"),
    "body": pa.string(),
}

# Response bodies are large, so keep batches small to limit memory use.
_LINKS_PER_BATCH = 256

# Retryable statuses: request timeout, too many requests and server errors.
_TRANSIENT_STATUSES = frozenset((408, 429, *range(500, 600)))

# Statuses indicating that the resource doesn't exist.
_GONE_STATUSES = (404, 410)


def http_get(link: str, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """Send a GET request, percent-encoding special characters and any ``&`` inside a name."""
    url = quote(re.sub(r"&(?!\w+=)", "%26", link), safe="%/:?&=+,()'")
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status, response.read().decode(charset, "replace")
    except (OSError, HTTPException, LookupError):
        return None, None


@dataclass(frozen=True)
class AccessKeyTransport:
    """A transport that appends an access key at request time, so stored URLs never contain it.

    The key is also redacted from the response body, in case the service echoes the request.
    """

    key: str = field(repr=False)
    transport: Transport = http_get

    def __call__(self, link: str) -> tuple[int | None, str | None]:
        encoded_key = quote(self.key, safe="")
        status, body = self.transport(f"{link}&key={encoded_key}")
        if body and self.key:
            body = body.replace(encoded_key, "[key]").replace(self.key, "[key]")
        return status, body


@dataclass(frozen=True)
class Downloader:
    """Fetch URLs with retries and bounded concurrency.

    Attributes:
        tries: maximum attempts per URL in one run. Only missing responses and transient statuses
            are retried.
        pause: initial backoff in seconds, doubled for each further retry.
        connections: number of concurrent tasks, and so of concurrent requests to the service.
        wave_links: URLs fetched between log writes, which bounds the work lost on interruption.
    """

    transport: Transport = http_get
    tries: int = 3
    pause: float = 1.0
    connections: int = 8
    wave_links: int = 20_000

    def download(self, requests_df: DataFrame, log_path: str) -> DataFrame:
        """Fetch every request that has no terminal result in the log, and return the full log.

        Successes and not-found responses are terminal; start a new log to fetch those URLs again.
        Any other failure is retried in the next run.

        ``requests_df`` has one row per ``link``, with the ``last_attempt`` made before this log was
        created, if any. Its other columns are copied to each attempt. A retried Spark task repeats
        its requests, but its results are logged only once.
        """
        request_schema = requests_df.drop("last_attempt").schema.toNullable().toDDL()
        log = Table(
            requests_df.sparkSession, log_path, f"{request_schema}, {ATTEMPT_SCHEMA}"
        )
        is_terminal = F.max(succeeded() | F.col("status").isin(*_GONE_STATUSES)).alias(
            "_is_settled"
        )
        logged_df = (
            log.read()
            .groupBy("link")
            .agg(F.max("attempt").alias("_logged"), is_terminal)
        )
        pending_df, metrics = measured(
            checkpoint,
            requests_df.join(logged_df, "link", "left")
            .filter("_is_settled IS NOT TRUE")
            .withColumn("last_attempt", F.expr("greatest(last_attempt, _logged, 0)"))
            .select(*requests_df.columns),
            n_links=F.count("*"),
        )
        fetch = partial(
            _fetch_batches,
            partial(_fetch_with_retries, self.transport, self.tries, self.pause),
        )
        for wave_df in waves(
            pending_df, math.ceil(metrics["n_links"] / self.wave_links)
        ):
            log.append(
                wave_df.repartition(self.connections, "link").mapInArrow(
                    fetch, log.schema
                )
            )
        return log.read()


def waves(pending_df: DataFrame, n_waves: int) -> Iterator[DataFrame]:
    """Hash-partition requests into up to ``n_waves`` batches and yield each one.

    All partitions are written in one pass, so each batch scans only its own directory.
    """
    if n_waves:
        spark = pending_df.sparkSession
        temp_dir = new_temp_path(pending_df.sparkSession, "waves")
        assigned_df = pending_df.withColumn(
            "_wave", F.pmod(F.xxhash64("link"), F.lit(n_waves))
        )
        assigned_df.repartition("_wave").write.parquet(temp_dir, partitionBy="_wave")
        for name in Location(spark, temp_dir).names():
            if name.startswith("_wave="):
                yield spark.read.schema(pending_df.schema).parquet(f"{temp_dir}/{name}")


def _fetch_with_retries(
    transport: Transport, tries: int, pause: float, link: str, last_attempt: int
) -> Iterator[tuple]:
    for retry in range(tries):
        if retry:
            time.sleep(pause * 2 ** (retry - 1))
        status, body = transport(link)
        yield last_attempt + retry + 1, status, datetime.now(UTC).replace(
            tzinfo=None
        ), body
        if body is not None and status not in _TRANSIENT_STATUSES:
            return


def _fetch_batches(
    attempts: Callable[[str, int], Iterator[tuple]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _LINKS_PER_BATCH):
        request_args = zip(batch["link"].to_pylist(), batch["last_attempt"].to_pylist())
        results = [
            (idx, *attempt)
            for idx, args in enumerate(request_args)
            for attempt in attempts(*args)
        ]
        row_indices, *attempt_columns = zip(*results)
        output_batch = batch.drop_columns("last_attempt").take(list(row_indices))
        for (name, dtype), values in zip(_ATTEMPT_TYPES.items(), attempt_columns):
            output_batch = output_batch.append_column(name, pa.array(values, dtype))
        yield output_batch
