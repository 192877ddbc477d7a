"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each task writes one ``.warc.zst`` file. It trains a dictionary on its first records, stores it in a
leading skippable frame, and then compresses each record as a separate frame. Records can therefore
be read independently, yet compress almost as well as a single stream. Payloads are deduplicated:
each is stored once, and the other pages are written as revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.frames import keep, with_group_aggregates
from pricepanel.runtime import cpu_bound_task_count
from pricepanel.sources.storage import Location, task_file_system

DICTIONARY_BYTES = 110 << 10
TRAINING_BYTES = 2 << 20

# Header (magic number and length) of the skippable frame that holds the dictionary.
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"

_MIN_TRAINING_SAMPLES = 16
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per page and return a file manifest: ``path``, ``n_records``, ``n_bytes``.

    ``pages`` has ``page_id``, ``url`` and ``html``. The payload is ``html``, of any length, with
    null treated as empty. Among pages sharing a payload of at least ``min_revisit_bytes``, the
    lowest id gets the response record and other ids get revisit records. Duplicate rows each get a
    record, and null ids sort last. A null URL is written as ``about:blank``; spaces and control
    characters in URLs are percent-encoded.

    ``output_dir`` must be accessible from the executors. Existing files are left untouched. Each
    file is renamed to its final path only once complete, and a retried task overwrites its own
    output. Empty input produces no files.
    """
    payload = F.ifnull(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.ifnull("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256: the SHA-1 digest in the records is open to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    is_response = (
        f"length(payload) < {min_revisit_bytes:d} OR page_id <=> first.page_id"
    )
    records = with_group_aggregates(
        hashed_pages,
        "content",
        ["page_id", "url"],
        n=F.count("*"),
        first=F.expr("min(nvl2(page_id, struct(page_id, url), NULL))"),
        having="n > 1",
        how="left",
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        f"IF({is_response}, NULL, first) AS original",
    )
    prefix = f"{Location(pages.sparkSession, output_dir).uri()}/{uuid.uuid4().hex}"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        serialized = (_record(*(value.as_py() for value in row), date) for row in rows)
        if samples := _sample_records(serialized, TRAINING_BYTES):
            path = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.zst"
            stats = _write_archive(
                path,
                _train_dictionary(samples, level),
                chain(samples, serialized),
                level,
            )
            yield pa.record_batch(
                [[value] for value in (path, *stats)], manifest_columns
            )

    manifest_columns = ["path", "n_records", "n_bytes"]
    return keep(
        records.mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from each file in ``path``, streaming frame by frame.

    Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    and the full payload's ``payload_bytes`` and ``payload_digest`` (base32 SHA-1). If ``payloads``
    is true, responses also include ``payload``. A corrupt or truncated file raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(_read_archive, paths)):
            rows.append(row if payloads else row | {"payload": None})
            n_bytes += row["payload_bytes"] + 512
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    partitioned_paths = archives.select("path").repartition(
        cpu_bound_task_count(archives.sparkSession), "path"
    )
    records = partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record(
    page_id: int | None, url: str, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a response record or, if ``original`` is set, a revisit with only HTTP headers."""
    digest = _payload_digest(payload)
    is_revisit = original is not None
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["page_id"], digest)
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(original["url"])
        headers["WARC-Refers-To-Date"] = date
        headers["Refers-To-Page-ID"] = original["page_id"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _sample_records(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    samples = []
    while n_bytes > 0 and (record := next(records, None)):
        samples.append(record)
        n_bytes -= len(record)
    return samples


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, chunking and repeating samples because the trainer rejects too few."""
    size = min(DICTIONARY_BYTES, max(sum(map(len, samples)) // 16, 1024))
    chunks = [
        record[start : start + size]
        for record in samples
        for start in range(0, len(record), size)
    ]
    chunks = _sample_records(iter(chunks), TRAINING_BYTES)
    chunks *= -(-_MIN_TRAINING_SAMPLES // len(chunks))
    return zstandard.train_dictionary(
        size, chunks, k=256, d=8, f=18, split_point=1.0, level=level
    )


def _write_archive(
    uri: str,
    dictionary: zstandard.ZstdCompressionDict,
    records: Iterable[bytes],
    level: int,
) -> tuple[int, int]:
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    fs, path = task_file_system(uri)
    parent_dir, _, filename = path.rpartition("/")
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        for record in records:
            file.write(compressor.compress(record))
            n_records += 1
        n_bytes = file.tell()
    fs.move(temp_path, path)
    return n_records, n_bytes


def _read_archive(uri: str) -> Iterator[dict]:
    fs, path = task_file_system(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as file:
        magic, n_bytes = struct.unpack(
            _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        )
        if magic != _DICTIONARY_MAGIC:
            raise ValueError(f"{uri} doesn't start with a dictionary")
        dict_data = file.read(n_bytes)
        if dict_data.startswith(zstandard.FRAME_HEADER):
            dict_data = zstandard.decompress(dict_data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dict_data)
        )
        for record in _decompress_frames(file, decompressor):
            if row := _parse_record(record):
                yield row


def _decompress_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
        frame = decompressor.decompressobj(io.DEFAULT_BUFFER_SIZE)
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := file.read(io.DEFAULT_BUFFER_SIZE)):
                raise EOFError("an archive ends inside a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit into a ``_RECORD_SCHEMA`` row; return None for other types."""
    headers, body = _split_headers(record)
    if headers.get("warc-type") not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} doesn't match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header_block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body
