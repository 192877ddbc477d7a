"""Reconcile the manifest of expected reports with the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.markup import has_table
from pricepanel.operators.lookup import Lookup, disable_broadcast
from pricepanel.operators.ranking import first_per_group_by_id, first_per_group
from pricepanel.sources.fetch_log import count_attempts, get_first_successes, succeeded


def get_latest_readable_workbooks(workbook_grids: DataFrame) -> DataFrame:
    """Return the most recently landed readable workbook for each file name."""
    newest_first = [F.desc("landed_at"), F.desc("file_id")]
    readable = workbook_grids.filter("grid IS NOT NULL")
    return first_per_group_by_id(readable, ["file_name"], newest_first, "file_id")


def attach_page_payloads(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each expected page with its attempt count and first successful fetch, if any.

    Page bodies are not shuffled if the expected pages are small enough to broadcast, or if
    ``pages`` is bucketed by link. Otherwise, only the selected bodies are shuffled.
    """
    log = pages.selectExpr("link AS locator", "fetch_id", "attempt", "status", "body")
    expected = Lookup.of(
        manifest.filter("file_type = 'html'")
        .join(count_attempts(log, ["locator"]), "locator", "left")
        .selectExpr("locator", "ifnull(n_attempts, 0) AS n_attempts")
    )
    output_cols = ["locator", "n_attempts", "fetch_id", "body"]
    if not expected.fits_broadcast:
        first_successes = disable_broadcast(
            get_first_successes(log, ["locator"], "fetch_id")
        )
        return expected.table.join(first_successes, "locator", "left").select(
            output_cols
        )
    successes = log.filter(succeeded())
    first_successes = first_per_group_by_id(
        successes, ["locator"], ["attempt", "fetch_id"], "fetch_id"
    )
    unmatched_df = expected.table.join(
        successes.select("locator").distinct(), "locator", "left_anti"
    )
    matched_df = expected.join(first_successes, ["locator"], "inner").select(
        output_cols
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def empty_sources(
    manifest: DataFrame, pages: DataFrame, workbook_grids: DataFrame | None = None
) -> DataFrame:
    """Return the expected reports that produced no table, with a ``reason`` column.

    The reason is ``not_landed``, ``failed`` (no successful fetch or readable workbook) or
    ``no_table``. If ``workbook_grids`` is omitted, all workbooks are treated as not landed.
    """
    # Reduce each payload to a flag before the shuffle. Failures have a null flag and sort last.
    fetches = pages.select(
        "link",
        "attempt",
        "fetch_id",
        F.when(succeeded(), has_table(F.col("body"))).alias("gave"),
    )
    landed = first_per_group(
        fetches, ["link"], [F.isnull("gave"), "attempt", "fetch_id"]
    )
    landed = landed.selectExpr("'html' AS file_type", "link AS locator", "gave")
    if workbook_grids is not None:
        workbooks = workbook_grids.selectExpr(
            "file_name", "landed_at", "file_id", "array_size(grid) > 0 AS gave"
        )
        order_by = [F.isnull("gave"), F.desc("landed_at"), F.desc("file_id")]
        selected_workbooks = first_per_group(workbooks, ["file_name"], order_by)
        landed = landed.union(
            selected_workbooks.selectExpr("'xlsx'", "file_name", "gave")
        )
    reason = """CASE WHEN is_landed IS NULL THEN 'not_landed'
                     WHEN gave IS NULL THEN 'failed'
                     ELSE 'no_table' END AS reason"""
    return (
        manifest.join(
            landed.withColumn("is_landed", F.lit(True)),
            ["file_type", "locator"],
            "left",
        )
        .filter("gave IS NOT TRUE")
        .selectExpr("locator", "area", "file_type", "frequency", "yr", reason)
    )
