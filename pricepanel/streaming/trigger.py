"""Run a streaming query, resuming from its checkpoint."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_stream(writer: DataStreamWriter, folder: str, every: str | None) -> None:
    """Process all available data, or trigger at the interval ``every`` until the query stops."""
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.queryName(folder).trigger(**trigger_options)
    query = writer.start(checkpointLocation=f"{folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
