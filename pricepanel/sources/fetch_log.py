"""Queries over download logs, where each row has an ``attempt``, HTTP ``status`` and ``body``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.ranking import first_per_group


def succeeded() -> Column:
    """Check whether an attempt returned status 200 with a body. Never null."""
    return F.expr("status <=> 200 AND body IS NOT NULL")


def get_first_successes(
    log_df: DataFrame, request_key: Sequence[str], id_column: str
) -> DataFrame:
    """Return each request's first success by ``attempt``, then ``id_column``, not arrival time."""
    return first_per_group(
        log_df.filter(succeeded()), request_key, ["attempt", id_column]
    )


def count_attempts(log_df: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return each request's ``n_attempts``, ``last_attempt`` and success flag, ``answered``.

    Duplicate log entries for an attempt are counted once.
    """
    return log_df.groupBy(*request_key).agg(
        F.count_distinct("attempt").alias("n_attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max(succeeded()).alias("answered"),
    )
