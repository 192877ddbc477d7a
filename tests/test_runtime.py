"""Test intermediate result storage and physical query plans."""

import subprocess
import sys
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from pricepanel import queries
from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.operators.lookup import Lookup
from pricepanel.plans import names
from pricepanel.plans.combined import run_merge_job
from pricepanel.plans.outputs import Outputs
from pricepanel.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_concurrently,
    get_shared_folder,
    store,
)
from pricepanel.sources.catalog import load_all
from pricepanel.sources.storage import task_file_system
from tests.support import assert_same_rows, partition_sizes, collect_rows


def mock_cluster_session(checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session(None))
    spark = mock_cluster_session("hdfs:///shared")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("keep", [checkpoint, store])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.glob("*/*"))
    materialized_df = keep(spark.range(5))
    assert set(checkpoint_dir.glob("*/*")) - paths_before
    assert materialized_df.count() == 5


def test_task_file_system_works_without_package_installed():
    script = "import pickle, sys; sys.modules['pricepanel'] = None\n"
    script += "pickle.load(sys.stdin.buffer)('/')"
    pickled_fn = cloudpickle.dumps(task_file_system)
    subprocess.run([sys.executable, "-c", script], input=pickled_fn, check=True)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(name):
        queries.run(name, spark, sample_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["combined_panel", "asof_rate_join", "canonical_panel"]
)
def test_small_lookups_are_broadcast_without_shuffle_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Exchange hashpartitioning", "Arrow", "NestedLoop")
    )


def test_page_filters_are_pushed_down_and_parsed_rows_are_not_shuffled(plan_of):
    after_parsing, before_parsing = plan_of("tidy_html_prices").split("MapInArrow")
    assert "Exchange" not in after_parsing
    assert "PushedFilters: [IsNotNull(frequency)" in before_parsing


@pytest.mark.parametrize("name", ["tidy_html_prices", "tidy_workbook_prices"])
def test_version_selection_does_not_shuffle_payloads_or_grids(plan_of, name):
    assert "Exchange hashpartitioning" not in plan_of(name)


def track_evaluations(df):
    """Return an instrumented copy of ``df`` and a function giving its evaluation count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / df.count()


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_merge_job_scans_panel_three_times(request, session, sample_folder, tmp_path):
    spark = request.getfixturevalue(session)
    panel, *lookup_dfs = load_all(
        spark, sample_folder, "panel_prices", "city_distances", "tax_rates"
    )
    panel, n_passes = track_evaluations(panel)
    run_merge_job(panel, *lookup_dfs, Outputs(spark, str(tmp_path))).toArrow()
    assert n_passes() == 3


@pytest.mark.together
def test_name_shuffle_join_evaluates_prices_once(shuffling_spark, sample_folder):
    tables = ("raw_prices", "gazetteer_files", "region_files")
    quotes, *files = load_all(shuffling_spark, sample_folder, *tables)
    skewed_df = quotes.withColumn(
        "city", F.expr("if(quote_id % 10 = 0, city, 'KESSAVANE')")
    )
    quotes, n_passes = track_evaluations(skewed_df.repartition(24))
    lookups = names.build_name_lookups(quotes, *files)
    sizes = partition_sizes(names.resolve_names(quotes, *lookups))
    assert n_passes() == 1 + 1 and max(sizes) < 0.6 * sum(sizes)


@pytest.mark.together
def test_imputed_price_shuffle_join_evaluates_panel_once(
    shuffling_spark, sample_folder
):
    panel, distances = load_all(
        shuffling_spark, sample_folder, "panel_prices", "city_distances"
    )
    imputed = NeighbourImputer(distances).impute(wholesale_cells(panel))
    tracked_df, n_passes = track_evaluations(panel)
    actual = collect_rows(
        imputed.attach(tracked_df, checkpoint(panel.filter("price IS NULL")))
    )
    assert n_passes() == 1 and not imputed.packs.fits_broadcast
    assert_same_rows(actual, collect_rows(imputed.attach(panel)))


def test_top_ten_neighbour_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("nearest_neighbours")


@pytest.mark.together
@pytest.mark.parametrize("having", ["true", "key > 0"])
def test_aggregate_join_avoids_skew_without_extra_hot_key_scan(shuffling_spark, having):
    range_df = shuffling_spark.range(6000, numPartitions=24)
    df, n_passes = track_evaluations(
        range_df.selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    )
    aggregates = Lookup.per_group(df, ["key"], F.max("id").alias("last"), having=having)
    joined_df = checkpoint(aggregates.join(df, ["key"]))
    sizes = partition_sizes(joined_df)
    assert n_passes() == 1 + 1 and max(sizes) < 0.6 * sum(sizes)
    hot_key_max = 5999 if having == "true" else None
    expected = [
        (n, n, n) if n and n % 10 == 0 else (n, 0, hot_key_max) for n in range(6000)
    ]
    assert sorted(collect_rows(joined_df)) == expected
