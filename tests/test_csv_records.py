"""Test that large CSV files are split across tasks even when they contain multiline values."""

import csv
import gzip
import random
from datetime import date, datetime

import pytest

from pricepanel.sources.csv_records import find_records
from pricepanel.sources.csv_tables import read_csv
from pricepanel.sources.published import Published
from tests.support import assert_same_rows, create_df, partition_sizes, collect_rows

pytestmark = pytest.mark.together

SCHEMA = "note string, n int, label string"
HEADER = ["note", "n", "label"]
SIMPLE_CSV = "".join(f"note {n},{n},label\n" for n in range(300))


def write(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", **dialect).writerows([HEADER, *rows])
    return str(path)


def read_records(spark, path):
    return find_records(spark.read.text(str(path), lineSep="\n"), HEADER)


def random_special_char_rows(seed, n_rows):
    rng = random.Random(seed)
    tokens = [
        "\n",
        "\n\n",
        "\r\n",
        '"',
        '""',
        ",",
        "#",
        "\\",
        " ",
        "é",
        "a,1,b",
        "note,n,label",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 6)))

    return [(random_text(), n, random_text()) for n in range(n_rows)]


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_values_are_preserved_across_split_boundaries(
    splitting_spark, tmp_path, broadcast_bytes
):
    session = splitting_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "701")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows_a = random_special_char_rows(1, 250)
    rows_b = random_special_char_rows(2, 100) * 2
    write(tmp_path / "a.csv", rows_a)
    write(tmp_path / "b.csv", rows_b, quoting=csv.QUOTE_ALL)
    write(tmp_path / "only_header.csv", [])
    assert read_records(session, tmp_path).count() == 450
    assert_same_rows(
        collect_rows(read_csv(session, str(tmp_path), SCHEMA, 0)), rows_a + rows_b
    )


def test_large_multiline_file_among_small_files_is_split(splitting_spark, tmp_path):
    rows = [("two\nlines" if n == 900 else "note", n, "label") for n in range(2000)]
    for name, file_rows in zip("abcd", (rows, [], [], [])):
        write(tmp_path / f"{name}.csv", file_rows)
    df = read_csv(splitting_spark, str(tmp_path), SCHEMA, large_file_bytes=20_000)
    assert max(partition_sizes(df)) < len(rows) / 4
    assert_same_rows(collect_rows(df), rows)


def test_value_with_embedded_csv_can_span_multiple_splits(splitting_spark, tmp_path):
    rows = [("before", 1, None), (SIMPLE_CSV * 2, 2, SIMPLE_CSV), ("after", None, "x")]
    path = write(tmp_path / "a.csv", rows)
    assert read_records(splitting_spark, path).count() == 3
    assert_same_rows(collect_rows(read_csv(splitting_spark, path, SCHEMA, 0)), rows)


@pytest.mark.parametrize(
    "body",
    [
        f'"a\nb",1,c\n{SIMPLE_CSV}5" pipe,2,x\n{SIMPLE_CSV}3" pipe,3,y\n',
        f'"a\nb",1,c\n{SIMPLE_CSV}5" by 3",2,x\n{SIMPLE_CSV}',
        f'{SIMPLE_CSV}a,1,"never\nclosed\n',
        f'"a\nb",1,c\uffffd\n{SIMPLE_CSV}',
    ],
    ids=["stray quotes", "two stray quotes in a line", "open quote", "noncharacter"],
)
def test_ambiguous_record_boundaries_fall_back_to_whole_file_read(
    splitting_spark, tmp_path, body
):
    path = tmp_path / "a.csv"
    path.write_text(f"note,n,label\n{body}", encoding="utf-8")
    assert read_records(splitting_spark, path) is None
    expected = collect_rows(read_csv(splitting_spark, str(path), SCHEMA))
    assert_same_rows(
        collect_rows(read_csv(splitting_spark, str(path), SCHEMA, 0)), expected
    )


def test_handles_bom_blank_lines_and_gzip(splitting_spark, tmp_path):
    text = '\ufeffNOTE,n,"label"\n\n"a\n\nb",1,NA\n\n,2,"no\nend"'
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert read_records(splitting_spark, tmp_path).count() == 4
    df = read_csv(splitting_spark, str(tmp_path), SCHEMA, 0)
    assert_same_rows(collect_rows(df), [("a\n\nb", 1, None), (None, 2, "no\nend")] * 2)


@pytest.mark.parametrize(
    "text",
    [
        'label,n,note\n"a\nb",1,c\n',
        'note,n,label\n"a\nb",one,c\n',
        'note,n,label\n"a\nb",1\n',
    ],
    ids=["header", "number", "short record"],
)
def test_schema_mismatch_raises(splitting_spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_csv(splitting_spark, str(tmp_path), SCHEMA, 0).collect()


def test_published_multiline_table_round_trips_through_split_read(
    splitting_spark, tmp_path
):
    schema = f"{SCHEMA}, price double, day date, landed_at timestamp_ntz"
    temporal_values = date(2016, 1, 5), datetime(2019, 1, 2, 3, 4, 5, 678901)
    rows = [
        (*row, row[1] / 7, *temporal_values) for row in random_special_char_rows(3, 200)
    ]
    rows += [(None,) * 6, ("a\rb", 1, "\r", None, None, None)]
    table = Published(splitting_spark, f"{tmp_path}/notes", schema, csv=True)
    table.replace(create_df(splitting_spark, schema, rows).coalesce(1))
    assert_same_rows(
        collect_rows(read_csv(splitting_spark, table.path, schema, 0)), rows
    )
