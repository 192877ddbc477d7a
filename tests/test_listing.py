"""Tests for listing and reading arbitrarily named files on executors. The files are synthetic."""

import random
from threading import get_ident

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pricepanel import cli
from pricepanel.plans import intake
from pricepanel.plans.outputs import Outputs
from pricepanel.sources.catalog import load
from pricepanel.sources.csv_reports import read_csv_folder
from pricepanel.sources.json_files import malformed_gazetteers, read_json_folder
from pricepanel.sources.listing import (
    find_files,
    list_files,
    with_bodies,
    with_payloads,
)
from pricepanel.sources.payloads import list_landed_files
from pricepanel.sources.storage import task_file_system
from pricepanel.sources.workbooks import read_workbook_folder
from tests import awkward
from tests.support import assert_same_rows, create_df, partition_sizes, collect_rows


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.together
def test_finds_files_regardless_of_name_or_depth(spark, tmp_path):
    names = [
        "_old",
        ".hidden",
        "_a/.b/c/d/e",
        "a:b",
        "100%25 +é",
        "[x]{y}*?",
        "new\nline",
        "z.gz",
    ]
    files = {name: name.encode() for name in names} | {
        "empty": b"",
        "large": bytes(20 << 20),
    }
    (tmp_path / "nothing here").mkdir()
    actual = with_payloads(find_files(spark, write_files(tmp_path, files) + "/"))
    assert_same_rows(collect_rows(actual.select("file_name", "payload")), files.items())


@pytest.mark.together
def test_each_reader_loads_all_files_with_its_extension(spark, tmp_path):
    names = [
        "_old.xlsx",
        "_north/Premium_Wholesale_WEEKLY_2017.xlsx",
        ".x.csv",
        "LOUD.CSV",
    ]
    folder = write_files(
        tmp_path, dict.fromkeys([*names, "_a.json", "a.json.bak", "b.csv/c"], b"")
    )
    workbooks = read_workbook_folder(spark, folder).select(
        "file_name", "area", "problem"
    )
    assert sorted(collect_rows(workbooks)) == [
        (names[1], "_north", None),
        (names[0], None, "misnamed"),
    ]
    assert_same_rows(
        collect_rows(read_csv_folder(spark, folder).select("file_name")), zip(names[2:])
    )
    assert (
        malformed_gazetteers(read_json_folder(spark, folder)).first().file_name
        == "_a.json"
    )


def test_large_folder_is_partitioned_without_collecting_names_to_driver(
    spark, tmp_path, monkeypatch
):
    folder = write_files(tmp_path, {f"{i}.csv": b"a,b" for i in range(12_000)})
    collected_rows = []
    test_thread_id = get_ident()
    original_collect = DataFrame.collect

    def spy_collect(df):
        rows = original_collect(df)
        if get_ident() == test_thread_id:
            collected_rows.extend(rows)
        return rows

    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    files = read_csv_folder(spark, folder)
    assert len(collected_rows) == 1 and not files.inputFiles()
    sizes = partition_sizes(files)
    assert sum(sizes) == 12_000 and len(sizes) > 16 and max(sizes) < 700


@pytest.mark.together
def test_list_files_preserves_columns_and_skips_missing_folders(spark, tmp_path):
    write_files(tmp_path, {"a/one": b"1", "a/deeper/two": b"22", "b/three": b"333"})
    folder_rows = [(i, f"{tmp_path}/{name}") for i, name in enumerate("abc")]
    folders = create_df(
        spark, "area int, folder string", [*folder_rows, (3, f"file:{tmp_path}/b")]
    )
    top_level_files = list_files(folders, recursive=False).select(
        "area", "file_name", "n_bytes"
    )
    assert sorted(collect_rows(top_level_files)) == [
        (0, "one", 1),
        (1, "three", 3),
        (3, "three", 3),
    ]
    assert list_files(folders).count() == 4
    assert with_payloads(list_files(folders.limit(0))).collect() == []
    with pytest.raises(NotADirectoryError):
        find_files(spark, f"{tmp_path}/c")


@pytest.mark.together
def test_file_deleted_after_listing_is_reported_and_not_ingested(spark, tmp_path):
    folder = write_files(tmp_path / "files", {"stays.json": b"[]", "goes.json": b"[]"})
    listing = list_landed_files(spark, folder, ".json")
    (tmp_path / "files" / "goes.json").unlink()
    (unreadable_file,) = malformed_gazetteers(with_bodies(listing)).collect()
    assert unreadable_file.file_name == "goes.json"
    intake.create_missing_tables(spark, f"{tmp_path}/inputs")
    with pytest.raises(Exception, match="FileNotFoundError"):
        intake.land(listing, f"{tmp_path}/inputs", "region_files", with_bodies)
    assert load(spark, f"{tmp_path}/inputs", "region_files").isEmpty()


@pytest.mark.parametrize(
    "uri", ["/a b/%20:#?", "file:/a b/%20:#?", "file:///a b/%20:#?"]
)
def test_special_characters_in_paths_are_preserved(uri):
    assert task_file_system(uri)[1] == "/a b/%20:#?"


@pytest.mark.together
def test_ingestion_reads_only_new_files(spark, tmp_path):
    inputs, opened_files = f"{tmp_path}/inputs", []

    def spy_read(files, strict):
        opened_files.append(sorted(row.file_name for row in files.collect()))
        return with_bodies(files, strict)

    intake.create_missing_tables(spark, inputs)
    for new_files in (["a.json", "_b.json"], [], ["c.json"]):
        folder = write_files(tmp_path / "regions", dict.fromkeys(new_files, b"{}"))
        intake.land(
            list_landed_files(spark, folder, ".json"), inputs, "region_files", spy_read
        )
    assert opened_files == [["_b.json", "a.json"], ["c.json"]]
    assert load(spark, inputs, "region_files").filter("body = '{}'").count() == 3


@pytest.mark.together
def test_inventory_summarises_each_file(spark, tmp_path):
    workbook = awkward.workbook([["a"], ["b"]], random.Random(1))
    files = {
        "_old/a.xlsx": (workbook, "xlsx", "read", 2, None),
        "new/A.XLSX": (workbook, "xlsx", "read", 2, "_old/a.xlsx"),
        "~$a.xlsx": (b"locked", "xlsx", "unreadable", None, None),
        ".levies.csv": (b"a\n\n,\nb,\xff", "csv", "read", 3, None),
        "none.csv": (b"", "csv", "empty", None, None),
        "places.json": (b'[["ORM", "VK"]]', "json", "read", 1, None),
        "states.json": (b'{"VK": "Veskara", "TL": null}', "json", "read", 2, None),
        "cut.json": (b'[["ORM"', "json", "unreadable", None, None),
        "notes": (b"locked", None, "ignored", None, None),
    }
    folder = write_files(
        tmp_path / "files", {name: spec[0] for name, spec in files.items()}
    )
    cli.main(["inventory", "--files", folder, "--output", f"{tmp_path}/output"])
    expected = [
        (name, file_type, len(content), *rest)
        for name, (content, file_type, *rest) in files.items()
    ]
    report = Outputs(spark, f"{tmp_path}/output").report("inventory")
    assert_same_rows(collect_rows(report.read()), expected)
