"""Tests that skewed keys are spread across tasks and sampling is independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from pricepanel.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    join_skewed,
    keep,
    sample,
    with_group_aggregates,
)
from pricepanel.runtime import run_concurrently
from tests.support import assert_same_rows, partition_sizes, collect_rows

pytestmark = pytest.mark.together


def make_skewed_df(spark, n_partitions):
    """Return a DataFrame with key 0 in a third of its rows, with broadcast joins and AQE off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
    return session.range(0, 9000, 1, 2).selectExpr(
        "id", "if(id < 3000, 0, id div 2) AS key"
    )


@pytest.mark.parametrize("n_partitions", [16, 70])
def test_group_aggregates_are_added_to_every_row_without_partition_skew(
    spark, n_partitions
):
    counts_df = with_group_aggregates(
        make_skewed_df(spark, n_partitions), "key", ["id"], n=F.count("*")
    )
    expected = [(i, 3000 if i < 3000 else 2) for i in range(9000)]
    assert_same_rows(collect_rows(counts_df.select("id", "n")), expected)
    assert max(partition_sizes(counts_df)) < 2.5 * 9000 / n_partitions


def test_skewed_join_matches_regular_join(spark):
    skewed_df = make_skewed_df(spark, 16)
    lookup_df = skewed_df.sparkSession.range(4000).selectExpr(
        "id div 2 AS key", "id AS value"
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(partition_sizes(joined_df)) < 2000


@pytest.mark.parametrize("choice", [None, "true", "false"])
def test_concurrent_materialization_preserves_session_config(spark, choice):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_CLEANUP_CONF)
    if choice:
        session.conf.set(SHUFFLE_CLEANUP_CONF, choice)
    materialized_dfs = run_concurrently(
        session, *[lambda: keep(session.range(100).distinct())] * 3
    )
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) == choice
    assert [df.count() for df in materialized_dfs] == [100] * 3


def test_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_rows(sample(spark.range(0, 50_000, 1, n), 100, "id")) for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100
    assert sample(spark.range(30), 100, "id").count() == 30
