"""Tests for the filter audit against applying the filters sequentially in every order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pricepanel.llm.filter_audit import audit_filters, compute_text_statistics
from pricepanel.llm.queries import filter_interactions
from pricepanel.llm.queries_sql import FILTER_INTERACTIONS_SQL
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    run_reference_sql,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, create_df, partition_sizes, collect_rows

pytestmark = pytest.mark.together


def reference_audit(rows, orders):
    """Yield the expected audit rows, given ``rows`` of (group, set of failed filters, weight)."""
    for group in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group]
        steps, shapley = [], Counter()
        for order in orders:
            remaining, already_dropped = group_rows, []
            for step, name in enumerate(order, 1):
                dropped = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                n_redundant = sum(name in failed for failed, _ in already_dropped)
                n_exclusive = sum(failed == {name} for failed, _ in group_rows)
                counts = (
                    len(remaining),
                    len(dropped),
                    n_redundant,
                    n_exclusive,
                    sum(w or 0 for _, w in dropped),
                )
                steps.append((group, list(order), step, name, *counts))
                shapley[name] += len(dropped)
                already_dropped = already_dropped + dropped
        yield from ((*step, shapley[step[3]]) for step in steps)


@pytest.mark.parametrize("n_filters", [1, 4, 12])
def test_audit_metrics_match_sequential_filtering(spark, n_filters):
    rng = random.Random(n_filters)
    names = [f"filter {i}" for i in range(n_filters)]
    orders = [rng.sample(names, n_filters) for _ in range(9)] if n_filters > 8 else None
    rows = [
        (
            group,
            {name for name in names if rng.random() < 0.2},
            rng.choice([None, 3, 2**55]),
        )
        for group in rng.choices(["busy", "", None], [8, 1, 1], k=300) + ["alone"]
    ]
    input_df = create_df(spark, "mask string, failed array<string>, weights long", rows)
    fail_conditions = {
        name: F.when(F.array_contains("failed", name), True) for name in names
    }
    loss_metrics = {"bytes lost": F.col("weights")}
    audit_df = audit_filters(
        with_clashing_columns(input_df),
        fail_conditions,
        F.col("mask"),
        loss_metrics,
        orders,
    )
    assert_same_rows(
        collect_rows(audit_df),
        reference_audit(rows, orders or list(permutations(names))),
    )


def test_sample_documents_match_reference_sql(spark, sample_folder):
    actual = collect_rows(filter_interactions(spark, sample_folder))
    assert_same_rows(actual, run_reference_sql(sample_folder, FILTER_INTERACTIONS_SQL))


def test_edge_cases_and_boundary_values_match_reference_sql(spark, tmp_path):
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        random_text(random.Random(1), 200_000),
        "a|b",
        "a\N{NO-BREAK SPACE}b a A",
    ]
    texts += [
        " ".join(unique_words),
        "\x0b".join(unique_words[1:]),
        "\r\n".join(unique_words[:100] * 2),
    ]
    texts += [
        " ".join(unique_words[:99] * 3),
        "A" + "🙂" * 49,
        "A" + "🙂" * 48,
        *[" ".join(unique_words)] * 9,
    ]
    docs = [
        (-i, text, None, [None, "", "web"][i % 3], 0) for i, text in enumerate(texts)
    ]
    labels = [(-i, [None, 0, 1][i % 3], i % 2) for i in range(-3, 20)]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)
    actual = collect_rows(filter_interactions(spark, data_dir))
    assert len(actual) == 2 * 120 * 5
    assert_same_rows(actual, run_reference_sql(data_dir, FILTER_INTERACTIONS_SQL))


def test_duplicate_flag_requires_same_text_with_smaller_id(spark):
    rows = [
        (2, "a", False),
        (2, "a", False),
        (3, "a", True),
        (None, "a", True),
        (None, "b", False),
    ]
    docs_df = create_df(spark, "doc_id long, text string, source boolean", rows)
    stats_df = compute_text_statistics(
        with_clashing_columns(docs_df, "words", "is_copy")
    )
    assert stats_df.count() == 5 and stats_df.filter("source != is_copy").isEmpty()


def test_heavily_duplicated_text_is_spread_across_partitions(shuffling_spark):
    docs_df = shuffling_spark.range(0, 3000, 1, 6).selectExpr(
        "7 doc_id", "'a' text", "'web' source"
    )
    assert max(partition_sizes(compute_text_statistics(docs_df))) < 1600


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert filter_interactions(spark, write_tables(tmp_path)).collect() == []


def test_rejects_too_many_permutations_and_incomplete_orders(spark):
    fail_conditions = {name: F.lit(True) for name in "abcdefghi"}
    with pytest.raises(ValueError, match="with orders"):
        audit_filters(spark.range(1), fail_conditions)
    with pytest.raises(ValueError, match="every filter once"):
        audit_filters(spark.range(1), fail_conditions, orders=["abc"])
