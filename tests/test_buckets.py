"""Test that bucketed logs give the same results without shuffling the ``body`` column."""

import re

import pytest

from pricepanel import cli, queries
from pricepanel.plans import distances, intake
from pricepanel.sources.buckets import BucketedLog
from pricepanel.sources.catalog import SCHEMAS, get_bucketed_log, load, table_path
from tests.expected import assert_query_result
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def inputs(spark, awkward_folder, tmp_path_factory):
    """Ingest the edge-case tables in two loads and return the input folder."""
    folder = str(tmp_path_factory.mktemp("landed") / "it's 100% here")
    intake.create_missing_tables(spark, folder, n_buckets=5)
    for name in ("price_pages", "route_responses"):
        intake.land(
            load(spark, awkward_folder, name).filter("attempt > 1"), folder, name
        )
    cli.main(["land", "--inputs", folder, "--tables", awkward_folder])
    return folder


def shuffles_bodies(df, capsys):
    df.explain("formatted")
    exchanges = re.findall(r"\(\d+\) \w*Exchange\n(Input.*)", capsys.readouterr().out)
    assert exchanges
    return any("body#" in columns for columns in exchanges)


def test_bucketed_and_plain_reads_return_each_row_once(spark, inputs, awkward_folder):
    for name in ("price_pages", "route_responses"):
        expected = collect_rows(load(spark, awkward_folder, name))
        assert get_bucketed_log(spark, inputs, name).n_buckets == 5
        assert_same_rows(collect_rows(load(spark, inputs, name)), expected)
        assert_same_rows(
            collect_rows(spark.read.parquet(table_path(inputs, name))), expected
        )


def test_bucketed_page_join_does_not_shuffle_bodies(
    shuffling_spark, inputs, awkward_folder, capsys
):
    payloads_df = queries.run("attach_payloads", shuffling_spark, inputs)
    assert not shuffles_bodies(payloads_df, capsys)
    assert shuffles_bodies(
        queries.run("attach_payloads", shuffling_spark, awkward_folder), capsys
    )
    assert_query_result("attach_payloads", payloads_df.toArrow(), awkward_folder)


def test_small_unbucketed_page_join_does_not_shuffle_bodies(
    spark, sample_folder, capsys
):
    assert not shuffles_bodies(
        queries.run("attach_payloads", spark, sample_folder), capsys
    )


def test_bucketed_route_join_does_not_shuffle_bodies(
    shuffling_spark, inputs, awkward_folder, capsys
):
    panel_df = load(shuffling_spark, awkward_folder, "panel_prices")
    routes_df = distances.match_pairs_to_responses(
        panel_df, load(shuffling_spark, inputs, "route_responses")
    )
    assert not shuffles_bodies(routes_df, capsys)
    table = routes_df.select(*routes_df.columns[:4], "road_distance").toArrow()
    assert_query_result("distance_job", table, awkward_folder)


def test_stream_reads_bucketed_log(spark, awkward_folder, tmp_path):
    intake.land_tables(spark, awkward_folder, str(tmp_path), n_buckets=3)
    result_df = queries.run("stream_page_ingest", spark, str(tmp_path))
    assert_query_result("stream_page_ingest", result_df.toArrow(), awkward_folder)


def test_zero_buckets_disables_bucketing(spark, tmp_path):
    intake.create_missing_tables(spark, str(tmp_path), n_buckets=0)
    assert get_bucketed_log(spark, str(tmp_path), "price_pages") is None
    assert load(spark, str(tmp_path), "price_pages").isEmpty()


def test_bucketing_rejects_folder_with_existing_files(spark, inputs):
    path = table_path(inputs, "tax_reports")
    with pytest.raises(FileExistsError):
        BucketedLog(spark, path, SCHEMAS["tax_reports"], ["edition"], 2).start()
