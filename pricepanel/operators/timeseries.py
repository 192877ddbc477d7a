"""Operators for auditing, balancing and filling keyed time series.

Rows are reduced to one per series and date before any window is applied. Window partitions are
therefore bounded by the number of dates, however skewed the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_date_range(df: DataFrame, date_col: Column | str) -> tuple[Column, Column]:
    """Return the earliest and latest dates as literal columns, or nulls if there are no dates."""
    epoch_days = df.agg(
        F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))
    ).first()
    start_date, end_date = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in epoch_days
    )
    return start_date, end_date


def min_value_per_date(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per series and non-null date, with its minimum non-null value, if any."""
    dated_df = df.filter(F.col(date_col).isNotNull())
    return dated_df.groupBy(*keys, date_col).agg(F.min(value_col).alias(value_col))


def audit_series(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Count rows, undated rows, dates and duplicate dates per series, and flag all-null series.

    ``step_days`` is the greatest common divisor of the gaps between a series' dates.
    """
    counts_per_date = df.groupBy(*keys, date_col).agg(
        F.count("*").alias("_n_rows"), F.count(value_col).alias("_n_values")
    )
    previous_date = F.lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    has_date = F.col(date_col).isNotNull()
    return (
        counts_per_date.withColumn("_gap", F.datediff(date_col, previous_date))
        .groupBy(*keys)
        .agg(
            F.sum("_n_rows").alias("n_rows"),
            F.sum(F.when(has_date, 0).otherwise(F.col("_n_rows"))).alias("n_undated"),
            F.count(date_col).alias("n_dates"),
            F.count_if(has_date & (F.col("_n_rows") > 1)).alias("n_repeated_dates"),
            _greatest_common_divisor(F.collect_set("_gap")).alias("step_days"),
            (F.sum("_n_values") == 0).alias("all_missing"),
        )
    )


def _greatest_common_divisor(numbers: Column) -> Column:
    def divides_all(divisor: Column) -> Column:
        return F.forall(numbers, lambda number: number % divisor == 0)

    return F.array_max(
        F.filter(F.sequence(F.lit(1), F.array_min(numbers)), divides_all)
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    date_range: tuple[Column, Column],
    step_days: int,
) -> DataFrame:
    """Add null-valued rows so that every series has a row for each step of ``date_range``.

    ``df`` must have at most one row per series and date, aligned to those steps. Each row is
    exploded into the dates up to the next row, which avoids building and joining a full calendar.
    """
    start_date, end_date = date_range
    window = Window.partitionBy(*keys).orderBy(date_col)
    intervals = df.withColumns(
        {
            "_from": F.when(
                F.lag(date_col).over(window).isNull(), start_date
            ).otherwise(F.col(date_col)),
            "_to": F.coalesce(
                F.date_sub(F.lead(date_col).over(window), step_days), end_date
            ),
        }
    )
    epoch_days = F.sequence(F.unix_date("_from"), F.unix_date("_to"), F.lit(step_days))
    is_original_row = F.col("_day") == F.unix_date(date_col)
    value_cols = df.drop(*keys, date_col).columns
    return intervals.withColumn("_day", F.explode(epoch_days)).select(
        *keys,
        F.date_from_unix_date("_day").alias(date_col),
        *[
            F.when(is_original_row, F.col(column)).alias(column)
            for column in value_cols
        ],
    )


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    filled: str,
    since: str,
) -> DataFrame:
    """Add each series' last non-null value as column ``filled`` and its date as column ``since``.

    Both are null before a series' first value; values never carry over between series.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    observed_date = F.when(F.col(value_col).isNotNull(), F.col(date_col))
    return df.withColumns(
        {
            filled: F.last(value_col, ignorenulls=True).over(window),
            since: F.max(observed_date).over(window),
        }
    )


def find_missing_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive null values, with the date on which values resumed."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    missing_date = F.when(F.col(value_col).isNull(), F.col(date_col))
    observed_date = F.when(F.col(value_col).isNotNull(), F.col(date_col))
    # Gaps and islands: a run and the row that ends it have the same count of preceding non-nulls.
    return (
        df.withColumn("_run", F.count(value_col).over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(missing_date).alias("first_date"),
            F.max(missing_date).alias("last_date"),
            F.count(missing_date).alias("n_dates"),
            F.max(observed_date).alias("resumed_on"),
        )
        .filter("n_dates > 0")
        .drop("_run")
    )
