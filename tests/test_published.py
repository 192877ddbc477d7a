"""Test the CSV dialect and that published tables expose one complete version at a plain path."""

from datetime import date
from pathlib import Path

import pytest

from pricepanel.sources.csv_tables import read_csv
from pricepanel.sources.published import Published
from tests.support import assert_same_rows, create_df, partition_sizes, collect_rows

pytestmark = pytest.mark.together

SCHEMA = "yr int, key string, value double"
ROWS = [(2016, "a", 1.0), (2017, "b", 2.0), (None, "c", 3.0)]


def published(spark, folder, **table_options):
    table = Published(spark, f"{folder}/values", SCHEMA, **table_options)
    table.replace(create_df(spark, SCHEMA, ROWS))
    return table


def test_replace_exposes_only_latest_version_and_deletes_no_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    table = published(spark, tmp_path, csv=True)
    files_before = {file.name for file in tmp_path.rglob("*.*")}
    table.replace(table.read().filter("key = 'b'"))
    actual_df = spark.read.csv(
        table.path, SCHEMA, header=True, recursiveFileLookup=True
    )
    assert (
        collect_rows(actual_df)
        == collect_rows(read_csv(spark, table.path, SCHEMA))
        == [ROWS[1]]
    )
    assert files_before < {file.name for file in tmp_path.rglob("*.*")}
    assert (tmp_path / "notes.txt").exists()


def test_replace_removes_stale_partitions(spark, tmp_path):
    table = published(spark, tmp_path, partition="yr")
    table.replace(table.read().filter("key != 'a'"))
    assert_same_rows(collect_rows(table.read()), ROWS[1:])
    assert spark.read.parquet(table.path).count() == 2


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = published(spark, tmp_path)
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().selectExpr("yr", "string(raise_error('broken')) key", "value")
        )
    assert_same_rows(collect_rows(spark.read.parquet(table.path)), ROWS)


def test_replace_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "values").mkdir()
    (tmp_path / "values" / "mine.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="weren't written as this table"):
        published(spark, tmp_path, csv=True)
    assert (tmp_path / "values" / "mine.csv").read_text() == "precious"


def test_read_raises_on_missing_files_but_accepts_empty_table(spark, tmp_path):
    table = published(spark, tmp_path, csv=True)
    (tmp_path / "notes.txt").write_text("yr,key,value")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_csv(spark, str(tmp_path), SCHEMA)
    assert table.replace(table.read().filter("false")).isEmpty()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        Published(spark, f"{tmp_path}/other", SCHEMA).read()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_round_trips_all_values_except_empty_and_na_strings(
    spark, tmp_path, line_breaks
):
    schema = "text string, day date, price double"
    texts = [
        'a,"b"',
        " a ",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#",
        "É",
        " ",
        "\t",
        '"',
        " NA",
    ]
    texts = [text for text in [*texts, "text"] if line_breaks or "\n" not in text]
    rows = [(text, date(1, 1, 1), 0.1 + 0.2) for text in texts] + [(None, None, 5e-324)]
    table = Published(spark, f"{tmp_path}/values", schema, csv=True)
    table.replace(
        create_df(
            spark, schema, [*rows, ("", None, None), ("NA", None, None)]
        ).coalesce(1)
    )
    assert sorted(collect_rows(table.read()), key=repr) == sorted(
        rows + [(None,) * 3] * 2, key=repr
    )
    (file,) = Path(table.path).glob("*.csv")
    assert file.read_text().startswith("text,day,price\n")
    assert "\nNA,NA,4.9E-324\n" in file.read_text()


def small_partition_spark(spark):
    """Return a session that splits files of a few hundred kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    return session


@pytest.mark.parametrize("odd_key", ['a,"b"', 'a\n2016,"b",1'])
def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path, odd_key):
    session = small_partition_spark(spark)
    rows = [
        (2016, odd_key if i % 1000 == 7 else "key", float(i)) for i in range(10_000)
    ]
    table = Published(session, f"{tmp_path}/values", SCHEMA, csv=True)
    table.replace(create_df(session, SCHEMA, rows).coalesce(1))
    (file,) = Path(table.path).glob("*.csv")
    default_df = table.read()
    large_file_df = read_csv(session, str(file), SCHEMA, large_file_bytes=20_000)
    assert (len(partition_sizes(default_df)) > 5) == ("\n" not in odd_key)
    assert len(partition_sizes(large_file_df)) > 5
    for actual_df in (default_df, large_file_df):
        assert_same_rows(collect_rows(actual_df), rows)


def test_single_column_csv_preserves_blank_values(spark, tmp_path):
    table = Published(spark, f"{tmp_path}/values", csv=True)
    rows = [(" ",), ("a",), (None,)]
    assert_same_rows(
        collect_rows(table.replace(create_df(spark, "key string", rows))), rows
    )


@pytest.mark.parametrize("large_file_bytes", [1, 1000])
@pytest.mark.parametrize(
    "text", ["yr,value,key\n2016,1,1\n", "yr,key,value\nsoon,a,1\n"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, text, large_file_bytes):
    (tmp_path / "values.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA, large_file_bytes).collect()
