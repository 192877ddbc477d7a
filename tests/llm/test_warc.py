"""Test WARC archives with write/read round trips and by inspecting the raw files."""

import base64
import hashlib
import random
from pathlib import Path

import pytest
import zstandard

from pricepanel.llm.queries import archive_round_trip
from pricepanel.llm.tables import SCHEMAS, load
from pricepanel.llm.warc import read_archives, write_archives
from tests.llm.samples import random_text, with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

PAGES_SCHEMA = SCHEMAS["pages"]
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "payload",
]


def reference_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            pid
            for pid, _, other in pages
            if (other or "") == (html or "") and pid is not None
        ]
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if (
            page_id == min(same_payload_ids, default=None)
            or len(payload) < min_revisit_bytes
        ):
            yield *metadata, "response", None, payload
        else:
            yield *metadata, "revisit", min(same_payload_ids), None


def test_sample_pages_match_reference(spark, sample_folder):
    expected = [
        row[:-1]
        for row in reference_records(collect_rows(load(spark, sample_folder, "pages")))
    ]
    assert_same_rows(collect_rows(archive_round_trip(spark, sample_folder)), expected)


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_pages_round_trip_losslessly(
    shuffling_spark, tmp_path, min_revisit_bytes
):
    # The second body is crafted to look like the header of another WARC record.
    bodies = [
        "é",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        None,
        "",
        "\0",
        "abc",
    ] * 2
    bodies += [
        random.Random(1).randbytes(3_000_000).hex(),
        *["<p>everywhere</p>"] * 100,
    ]
    pages = [(50 - i, f"http://a/{i}", body) for i, body in enumerate(bodies)]
    pages += [
        pages[0],
        pages[6],
        (None, None, "abc"),
        (None, "http://é/ \r\nPage-ID: 7", "own"),
    ]
    pages_df = with_clashing_columns(
        create_df(shuffling_spark, PAGES_SCHEMA, pages), "payload", "content"
    )
    records_df = read_archives(
        write_archives(pages_df, f"{tmp_path}/a b", min_revisit_bytes)
    )
    assert_same_rows(
        collect_rows(records_df.select(RESULT_COLUMNS)),
        reference_records(pages, min_revisit_bytes),
    )
    urls = collect_rows(records_df.filter("page_id IS NULL").select("url"))
    assert sorted(urls) == [("about:blank",), ("http://é/%20%0D%0APage-ID:%207",)]


def test_file_has_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    rng = random.Random(2)
    pages = [
        (i, f"http://a/{i}", f"<html><p>{random_text(rng, 99)}</p></html>")
        for i in range(800)
    ]
    manifest = write_archives(
        create_df(spark, PAGES_SCHEMA, pages), str(tmp_path)
    ).collect()
    assert sorted(tmp_path.iterdir()) == sorted(
        tmp_path / Path(row.path).name for row in manifest
    )
    content = (tmp_path / Path(manifest[0].path).name).read_bytes()
    assert (
        content[:4] == bytes.fromhex("5d2a4d18") and len(content) == manifest[0].n_bytes
    )
    dict_end = 8 + int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8:dict_end])
    )
    remaining, records = content[dict_end:], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [record.count(b"WARC/1.1\r\n") for record in records] == [1] * manifest[
        0
    ].n_records
    assert len(content) < 0.7 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_revisit_record_references_original_uri_and_date(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(2, "http://a/copy", "same"), (1, "http://a/the first", "same")],
    )
    decompressed = b""
    for (path,) in write_archives(pages_df, str(tmp_path)).select("path").collect():
        content = (tmp_path / Path(path).name).read_bytes()
        dict_end = 8 + int.from_bytes(content[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8:dict_end])
        )
        decompressed += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(content[dict_end:])
            .readall()
        )
    assert (
        decompressed.count(b"WARC-Refers-To-Target-URI: http://a/the%20first\r\n") == 1
    )
    assert decompressed.count(b"WARC-Refers-To-Date: 20") == 1


def test_truncated_file_raises(spark, tmp_path):
    manifest_df = write_archives(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a/", "text")]), str(tmp_path)
    )
    (archive_path,) = tmp_path.iterdir()
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(manifest_df).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert read_archives(
        write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.iterdir())
