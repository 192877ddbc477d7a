"""Output tables stored as plain CSV or Parquet directories that any tool can read by path.

Each new version is staged next to the table directory and swapped in by `VersionSwitcher`, which
writes the commit marker last. Nothing is deleted: replaced files are archived under
``_superseded`` in the parent directory, where they can be read or expired.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.sources.csv_tables import read_csv, write_csv
from pricepanel.sources.fingerprints import partition_fingerprints
from pricepanel.sources.switch import VersionSwitcher

# Disable Spark's _SUCCESS marker when staging, as it could reach the table path before the data.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# The value Spark uses in the directory name of the null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionFingerprints = dict[int | None, str]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Published:
    """A versioned output table at ``path``. Supports only one writer at a time.

    Attributes:
        schema: Declared schema as DDL. Defaults to the schema of the latest write.
        partition: Partition column. Each value gets a subdirectory, such as ``yr=2016``.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition: str | None = None
    csv: bool = False

    def edition(self) -> str | None:
        """Return the current version ID, prefixed with its write time, or None if there is none."""
        return self._switch.mark().get("edition")

    def n_rows_written(self) -> int | None:
        """Return the input row count recorded for the current version of a CSV table."""
        return self._switch.mark().get("n_rows")

    def read(self) -> DataFrame:
        """Read the current version. Raises if there is none or a version switch is in progress."""
        if not (marker := self._switch.mark()):
            hint = (
                "; if its writer was stopped, recover it"
                if self._switch.is_open()
                else ""
            )
            raise FileNotFoundError(f"no finished table at {self.path}{hint}")
        return self._read(self.schema or marker["schema"])

    def recover(self) -> None:
        """Complete any interrupted version switch. Called at the start of every write."""
        self._switch.finish()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may read from it, and return the stored rows.

        If the directory holds anything but a previous version, this raises without moving it.
        """
        self._own_mark()
        df, schema = self._declared(df)
        self._publish(df, schema)
        return self._read(schema)

    def refresh(self, df: DataFrame) -> PartitionFingerprints:
        """Like ``replace``, but overwrite only the partitions whose rows have changed.

        Returns the status of each partition value: ``added``, ``rewritten``, ``kept`` or
        ``dropped``. Kept partitions are left untouched; a partition with a missing file is
        rewritten. ``df`` is scanned once to detect changes and again to write the changed
        partitions, so it should be backed by a stored table.
        """
        marker = self._own_mark()
        df, schema = self._declared(df)
        # Skip fingerprinting on the first write. It is done later from the stored data if needed.
        if not marker:
            self._publish(df, schema)
            return dict.fromkeys(self._stored_values(), "added")
        stored_fingerprints = self._noted_fingerprints(marker)
        if (
            "parts" not in marker
            and marker["schema"] == schema
            and self._switch.is_whole()
        ):
            stored_fingerprints = partition_fingerprints(self.read(), self.partition)
        return self._update(
            marker, df, lambda changed_df: changed_df, stored_fingerprints
        )

    def derive(
        self, source_df: DataFrame, transform: Transform, reuse: bool = True
    ) -> PartitionFingerprints:
        """Like ``refresh(transform(source_df))``, but compute only partitions whose input changed.

        Each output row must depend only on source rows in the same partition. Any other dependency
        of ``transform``, such as a version, must be included as a column of ``source_df``.
        """
        marker = self._own_mark()
        return self._update(
            marker,
            source_df,
            transform,
            self._noted_fingerprints(marker) if reuse else {},
        )

    @cached_property
    def _switch(self) -> VersionSwitcher:
        return VersionSwitcher(self.spark, self.path)

    def _own_mark(self) -> dict[str, Any]:
        self.recover()
        if not (marker := self._switch.mark()) and self._switch.folder.names():
            raise FileExistsError(
                f"{self.path} holds files that weren't written as this table"
            )
        return marker

    def _declared(self, df: DataFrame) -> tuple[DataFrame, str]:
        if self.schema:
            return df.select(*StructType.fromDDL(self.schema).names), self.schema
        return df, df.schema.toNullable().toDDL()

    def _publish(
        self,
        df: DataFrame,
        schema: str,
        unchanged: Collection[int | None] = (),
        fingerprints: PartitionFingerprints | None = None,
    ) -> None:
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = self._switch.draft(version)
        metadata = {"schema": schema}
        if self.csv:
            metadata |= write_csv(df, staging_dir.uri(), _NO_SUCCESS_MARKER_OPTIONS)
        else:
            df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                staging_dir.uri(), partitionBy=self.partition
            )
        if fingerprints is not None:
            metadata["parts"] = []
            for value, fingerprint in fingerprints.items():
                partition_dir = (
                    self._switch.folder if value in unchanged else staging_dir
                ) / self._subfolder(value)
                metadata["parts"].append([value, fingerprint, partition_dir.extent()])
        self._switch.commit(version, list(map(self._subfolder, unchanged)), **metadata)

    def _update(
        self,
        marker: dict[str, Any],
        source_df: DataFrame,
        transform: Transform,
        stored_fingerprints: PartitionFingerprints,
    ) -> PartitionFingerprints:
        fingerprints = partition_fingerprints(source_df, self.partition)
        old_partitions = self._stored_values()
        unchanged = {
            value
            for value in fingerprints
            if stored_fingerprints.get(value) == fingerprints[value]
        }
        changed = fingerprints.keys() - unchanged
        partition_col = F.col(self.partition)
        is_changed = partition_col.isin(
            list(changed - {None})
        ) | partition_col.isNull() & (None in changed)
        df, schema = self._declared(
            transform(source_df.filter(is_changed) if unchanged else source_df)
        )
        schema_matches = schema == marker.get("schema")
        if unchanged and not schema_matches:
            return self._update(marker, source_df, transform, {})
        if (
            changed
            or old_partitions - unchanged
            or not schema_matches
            or "parts" not in marker
        ):
            self._publish(df, schema, unchanged, fingerprints)
        new_partitions = self._stored_values()
        partitions_by_status = {
            "added": new_partitions - old_partitions,
            "rewritten": (new_partitions & old_partitions) - unchanged,
            "kept": new_partitions & unchanged,
            "dropped": old_partitions - new_partitions,
        }
        return {
            value: status
            for status, values in partitions_by_status.items()
            for value in values
        }

    def _noted_fingerprints(self, marker: dict[str, Any]) -> PartitionFingerprints:
        """Return the recorded fingerprints of partitions whose file count and size still match."""
        return {
            value: fingerprint
            for value, fingerprint, file_stats in marker.get("parts", [])
            if (self._switch.folder / self._subfolder(value)).extent() == file_stats
        }

    def _subfolder(self, value: int | None) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _stored_values(self) -> set[int | None]:
        split_names = (name.partition("=") for name in self._switch.folder.names())
        values = (value for column, _, value in split_names if column == self.partition)
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def _read(self, schema: str) -> DataFrame:
        if self.csv:
            return read_csv(self.spark, self.path, schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.select(*StructType.fromDDL(schema).names) if self.partition else df
