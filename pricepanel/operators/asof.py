"""As-of join: match each row to the latest schedule entry on or before its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.lookup import Lookup

_PERIOD_DAYS = 32


class AsOfSchedule:
    """Effective-dated entries, at most one per key and date, each valid until its key's next one.

    Each entry is exploded into every 32-day period that it overlaps. The as-of join then becomes an
    equi-join on key and period that checks at most 33 entries per row. The input rows are never
    sorted or grouped by key, which may have very low cardinality.
    """

    def __init__(
        self, entries: DataFrame, keys: Sequence[str], date: str, horizon: Column
    ):
        """``horizon`` is a constant upper bound on entry dates; the last entries stay valid past it."""
        self._keys = keys
        self._date = date
        self._horizon = horizon
        next_date = F.lead(date).over(Window.partitionBy(*keys).orderBy(date))
        periods = F.sequence(
            _period(F.col(date)), _period(F.coalesce("_until", horizon))
        )
        self._spans = Lookup.of(
            entries.withColumn("_until", next_date).withColumn(
                "_period", F.explode(periods)
            )
        )

    def attach(
        self, df: DataFrame, date: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Left-join each row to the entry in effect on its date, returning one row per input row.

        The entry's columns are null if the date is null or precedes the first entry. ``like`` is an
        optional materialized DataFrame with a similar key distribution, which saves a shuffle join
        from scanning ``df`` for skewed keys.
        """
        is_effective = F.expr(
            f"`{self._date}` <= `{date}` AND (_until IS NULL OR `{date}` < _until)"
        )
        period = _period(F.least(date, self._horizon))
        counts = (
            None
            if like is None
            else like.withColumns({"_period": period, "n_rows": F.lit(1)})
        )
        with_period = df.withColumn("_period", period)
        joined = self._spans.join(
            with_period, [*self._keys, "_period"], where=is_effective, counts=counts
        )
        return joined.drop("_period", "_until")


def _period(date: Column) -> Column:
    return F.floor(F.unix_date(date) / _PERIOD_DAYS)
