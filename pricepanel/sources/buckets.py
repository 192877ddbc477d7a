"""Fetch logs stored as Spark tables bucketed by request key.

All attempts for a request share a bucket, so deduplicating them, counting them and joining them to
a list of requests need no shuffle of the log: a response body is shuffled only once, at ingestion.
The files remain plain Parquet, so streaming queries and other tools can still read them.

Spark keeps the bucket spec in its catalog. A metadata file in the table directory lets any session
register the table with the same spec.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricepanel.sources.storage import Location

_METADATA_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedLog:
    """A bucketed table at ``path``. One task reads each bucket, so scale ``n_buckets`` to fit."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def find(cls, spark: SparkSession, path: str, schema: str) -> BucketedLog | None:
        """Return the table at ``path``, or ``None`` if it has no bucket metadata."""
        metadata_file = Location(spark, f"{path}/{_METADATA_FILE}")
        return (
            cls(spark, path, schema, **metadata_file.read_json())
            if metadata_file.exists()
            else None
        )

    def start(self) -> None:
        """Create an empty table. Fails if files already exist, as they would not be bucketed."""
        table_dir = Location(self.spark, self.path)
        if table_dir.names():
            raise FileExistsError(f"{self.path} isn't empty")
        table_dir.add_json(
            _METADATA_FILE, {"keys": list(self.keys), "n_buckets": self.n_buckets}
        )

    def read(self) -> DataFrame:
        """Read all rows, hash-partitioned by ``keys``."""
        return self.spark.table(self._declared())

    def append(self, df: DataFrame) -> None:
        """Append rows as roughly one file per bucket. Skewed buckets are split across files."""
        df = df.select(*StructType.fromDDL(self.schema).names)
        df.hint("rebalance", self.n_buckets, *self.keys).write.insertInto(
            self._declared()
        )

    def _declared(self) -> str:
        """Register the table and return its name. It is external, so Spark doesn't own its files."""
        uri = Location(self.spark, self.path).uri()
        key_cols = ", ".join(self.keys)
        layout = f"({self.schema}) USING parquet CLUSTERED BY ({key_cols}) SORTED BY ({key_cols})"
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        definition = (
            f"{layout} INTO {self.n_buckets:d} BUCKETS LOCATION '{escaped_uri}'"
        )
        table_name = (
            f"pricepanel_{hashlib.sha256(definition.encode()).hexdigest()[:24]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        self.spark.catalog.refreshTable(table_name)
        return table_name
