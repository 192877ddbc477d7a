"""Test every query against its expected result on sample, edge-case and empty tables."""

import pytest

from pricepanel import queries
from tests.expected import assert_query_result

pytestmark = [
    pytest.mark.together,
    pytest.mark.parametrize("name", queries.get_queries()),
]


def test_query_on_sample_tables(name, spark, sample_folder):
    assert_query_result(
        name, queries.run(name, spark, sample_folder).toArrow(), sample_folder
    )


def test_query_on_edge_cases_with_shuffle_joins(name, shuffling_spark, awkward_folder):
    assert_query_result(
        name,
        queries.run(name, shuffling_spark, awkward_folder).toArrow(),
        awkward_folder,
    )


def test_query_on_empty_tables(name, spark, empty_folder):
    assert_query_result(
        name, queries.run(name, spark, empty_folder).toArrow(), empty_folder
    )
