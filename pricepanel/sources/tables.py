"""Append-only Parquet tables that hold the state of merges and streaming jobs.

Each load is written to a new directory and committed by an entry in ``_journal``, so a job can be
interrupted safely at any point. Files are never rewritten: upserts are merge-on-read, with rows
from later loads superseding earlier rows with the same key. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import checkpoint, create_local_dataframe
from pricepanel.sources.storage import Journal


def order_by_day(date_col: str) -> str:
    """Return an ``order`` expression that sorts by a date column, nulls first."""
    return f"ifnull(unix_date({date_col}), -1000000)"


def order_by_hash(*columns: str) -> str:
    """Return an ``order`` expression that clusters equal values in few enough buckets to collect."""
    return f"pmod(hash({', '.join(columns)}), 65536)"


@dataclass(frozen=True)
class Table:
    """An append-only, merge-on-read table at ``path``.

    Attributes:
        key: Upsert key columns. Rows of a load replace earlier rows with the same key. If empty,
            all rows are retained.
        order: Integer SQL expressions, such as ``order_by_day`` and ``order_by_hash``, used to
            range-partition and sort each load. Each file therefore covers a narrow range
            regardless of table size, letting ``matching`` skip files by their min/max statistics.
            If there is a ``key``, the expressions must depend only on its columns.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the table at ``path`` with the schema, key and order of its latest commit."""
        entry = Journal(spark, f"{path}/_journal").latest().content
        if not entry:
            raise FileNotFoundError(f"no finished table at {path}")
        return cls(spark, path, *entry["layout"])

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._journal.latest().number > 0

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ``load_id`` has been committed."""
        return any(load["id"] == load_id for load in self._journal.contents())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first load."""
        return self._current(self._files([]))

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``df`` in a null-safe semi join on ``on``.

        ``order`` must depend only on the ``on`` columns, which must be a subset of ``key``, if set.
        """
        if not self.exists():
            return self.read()
        order_aggs = {
            f"order_{i}": F.expr(f"collect_set({expr})")
            for i, expr in enumerate(self.order)
        }
        join_keys = Lookup.of(df.select(*on).distinct(), **order_aggs)
        order_values = [sorted(join_keys.measures[name]) for name in order_aggs]
        return join_keys.join(
            self._current(self._files(order_values)), on, "left_semi", nulls_match=True
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``df`` as a new load without reading existing rows, and return it as stored."""
        return self._write(df, load_id, is_whole=False)

    def add_new(
        self, df: DataFrame, identity_cols: Sequence[str], on: Sequence[str]
    ) -> DataFrame:
        """Append the distinct rows of ``df`` whose ``identity_cols`` values are not yet stored.

        Returns all rows, existing and new, that match ``df`` on the ``on`` columns. These are the
        rows that need reprocessing, and a retry returns the same result.
        """
        df = df.distinct()
        if not self.exists():
            return self.append(df)
        df = checkpoint(df)
        existing_df = self.matching(df, on)
        return existing_df.unionByName(
            self.append(df.join(existing_df, list(identity_cols), "left_anti"))
        )

    def compact(self) -> None:
        """Rewrite the current rows as a single load, so earlier loads are no longer read."""
        self._write(self.read(), None, is_whole=True)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal")

    def _files(self, order_values: list[list[int]]) -> list[list[str]]:
        """List, per load, the files whose min/max ranges each contain one of ``order_values``."""

        def overlaps(ranges: list[list[int]]) -> bool:
            return all(
                bisect_left(values, low) < bisect_right(values, high)
                for values, (low, high) in zip(order_values, ranges)
            )

        loads: list[list[str]] = []
        for load in self._journal.contents():
            if load["is_whole"]:
                loads.clear()
            names = [name for name, ranges in load["files"].items() if overlaps(ranges)]
            loads += [[f"{self.path}/{name}" for name in names]] if names else []
        return loads

    def _scan(self, *loads: list[str]) -> DataFrame:
        schema = f"{self.schema}, _load int"
        files = [file for load in loads for file in load]
        if not files:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*files)

    def _current(self, loads: list[list[str]]) -> DataFrame:
        """Merge the loads, keeping the rows from each key's latest load.

        The first load, usually by far the largest, supersedes nothing and is not aggregated.
        """
        df = self._scan(*loads)
        if not self.key or len(loads) < 2:
            return df.drop("_load")
        updates_df = self._scan(*loads[1:])
        latest_loads = Lookup.of(
            updates_df.groupBy(*self.key).agg(F.max("_load").alias("_latest"))
        )
        if latest_loads.fits_broadcast or not self.order:
            return self._unhidden(df, latest_loads)
        return self._unhidden_where_loads_meet(df, latest_loads)

    def _unhidden(self, df: DataFrame, latest_loads: Lookup) -> DataFrame:
        is_superseded = F.expr("_load < _latest")
        df = latest_loads.join(
            df, self.key, "left_anti", where=is_superseded, nulls_match=True
        )
        return df.drop("_load")

    def _unhidden_where_loads_meet(
        self, df: DataFrame, latest_loads: Lookup
    ) -> DataFrame:
        """Drop superseded rows, joining only where loads overlap on the first ``order`` expression.

        Rows whose value (typically a day) occurs in just one load can't be superseded, so neither
        untouched history nor new days are shuffled.
        """
        first_order = F.expr(self.order[0])
        overlap_df = df.groupBy(first_order.alias("_shared")).agg(
            F.expr("min(_load) < max(_load) AS met")
        )
        shared_df = F.broadcast(checkpoint(overlap_df.filter("met").select("_shared")))
        is_shared = first_order.eqNullSafe(F.col("_shared"))
        latest_loads = Lookup.of(
            latest_loads.table.join(shared_df, is_shared, "left_semi")
        )
        single_load_df = df.join(shared_df, is_shared, "left_anti").drop("_load")
        return single_load_df.unionByName(
            self._unhidden(df.join(shared_df, is_shared, "left_semi"), latest_loads)
        )

    def _write(self, df: DataFrame, load_id: str | None, is_whole: bool) -> DataFrame:
        last_number, last_entry = self._journal.latest()
        layout = [self.schema, list(self.key), list(self.order)]
        if last_entry and last_entry["layout"][1:] != layout[1:]:
            raise ValueError(
                f"{self.path} has the key and order {last_entry['layout'][1:]}"
            )
        load_dir = f"load-{last_number + 1:06d}-{uuid.uuid4().hex[:8]}"
        df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(last_number + 1).alias("_load"),
        )
        if self.order:
            # The trailing row hash acts as a salt, spreading a skewed value across tasks.
            range_cols = [*map(F.expr, self.order), F.hash(*df.columns)]
            df = df.repartitionByRange(*range_cols).sortWithinPartitions(
                *range_cols[:-1]
            )
        df.write.parquet(f"{self.path}/{load_dir}")
        stored_df = self._scan([f"{self.path}/{load_dir}"])
        files = {load_dir: []}
        if self.order:
            min_max_aggs = [
                F.expr(f"array(min({expr}), max({expr}))") for expr in self.order
            ]
            file_stats = (
                stored_df.groupBy("_metadata.file_name").agg(*min_max_aggs).collect()
            )
            files = {f"{load_dir}/{name}": ranges for name, *ranges in file_stats}
        entry = {"layout": layout, "id": load_id, "is_whole": is_whole, "files": files}
        self._journal.add(last_number + 1, entry)
        return stored_df.drop("_load")
