"""Test helpers to build small inputs and compare results, ignoring row order and rounding error."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from pricepanel.runtime import create_local_dataframe
from pricepanel.sources.catalog import SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return create_local_dataframe(spark, rows, SCHEMAS.get(schema, schema))


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each string and return a dict of input to result."""
    df = create_df(spark, "text string", zip(texts)).repartition(1)
    return dict(
        collect_rows(df.select("text", function(F.col("text")).alias("result")))
    )


def partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


def count_shuffled_records(df):
    """Execute ``df`` and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in (Path(folder, f"{name}.parquet") for name in SCHEMAS):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df):
    """Collect a small DataFrame as a list of tuples."""
    return arrow_to_tuples(df.toArrow())


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = (Counter(map(_to_hashable, rows)) for rows in (actual, expected))
    extra = sorted((actual - expected).elements(), key=_order)
    missing = sorted((expected - actual).elements(), key=_order)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for got, want in zip(extra, missing):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} != {want}"


def _to_hashable(row):
    return tuple(
        [_to_hashable(value) if isinstance(value, list) else value for value in row]
    )


def _order(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
