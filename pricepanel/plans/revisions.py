"""Detect price changes in refetched or reingested reports. The panel keeps only one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.grids import extract_page_prices, workbook_prices
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.ranking import add_row_numbers
from pricepanel.runtime import checkpoint, run_concurrently, repartition_payloads
from pricepanel.sources.fetch_log import succeeded
from pricepanel.sources.pages import parse_run_length_grids
from pricepanel.sources.workbooks import parse_workbook_grids


def find_price_revisions(pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return each label and date ``added``, ``removed`` or ``changed`` since the previous version.

    A page's versions are its successful fetches; a workbook's are its readable files. If a version
    has several prices for a label and date, the minimum is used.
    """
    page_revisions, workbook_revisions = run_concurrently(
        pages.sparkSession,
        lambda: _page_revisions(pages),
        lambda: _workbook_revisions(workbooks),
    )
    return page_revisions.union(workbook_revisions)


def _page_revisions(pages: DataFrame) -> DataFrame:
    versions = pages.filter(succeeded()).selectExpr(
        "link AS locator", "attempt AS turn", "fetch_id AS id", "body"
    )
    version_pairs = _steps(versions)
    # Most pages have a single version, so filter them out before parsing.
    pages_to_diff = version_pairs.join(
        versions.select("id", "body"), ["id"], "left_semi", even=True
    )
    return _diff_versions(
        extract_page_prices(
            parse_run_length_grids(repartition_payloads(pages_to_diff))
        ),
        version_pairs,
        "html",
    )


def _workbook_revisions(workbooks: DataFrame) -> DataFrame:
    files = workbooks.selectExpr(
        "file_name AS locator", "landed_at AS turn", "file_id AS id", "yr", "payload"
    )
    duplicate_locators = Lookup.of(files.groupBy("locator").count().filter("count > 1"))
    grids = parse_workbook_grids(
        repartition_payloads(duplicate_locators.join(files, ["locator"], "left_semi"))
    )
    versions = checkpoint(grids.filter("grid IS NOT NULL"))
    prices = workbook_prices(versions.select("id", "yr", "grid"))
    return _diff_versions(prices, _steps(versions), "xlsx")


def _steps(versions: DataFrame) -> Lookup:
    """Map each version's ``id`` to the pairs of consecutive versions it belongs to (up to two)."""
    order_by = ["turn", "id"]
    numbered = add_row_numbers(
        versions.select("locator", *order_by), ["locator"], order_by, "nth"
    )
    pair_window = Window.partitionBy("locator", "step")
    version_pairs = numbered.withColumn(
        "step", F.expr("explode(array(nth, nth + 1))")
    ).select(
        "id",
        "locator",
        F.expr("max(if(nth = step, id, NULL))").over(pair_window).alias("version_id"),
        F.expr("max(if(nth < step, id, NULL))").over(pair_window).alias("previous_id"),
    )
    return Lookup.of(version_pairs.dropna())


def _diff_versions(
    prices: DataFrame, version_pairs: Lookup, file_type: str
) -> DataFrame:
    revision_key = ["locator", "version_id", "previous_id", "city", "price_date"]
    outcome = """CASE WHEN NOT was_listed THEN 'added' WHEN NOT is_listed THEN 'removed'
                      WHEN NOT price_before <=> price_after THEN 'changed' END AS outcome"""
    return (
        version_pairs.join(
            prices.filter("price_date IS NOT NULL"), ["id"], "inner", even=True
        )
        .groupBy(*revision_key)
        .agg(
            F.expr("bool_or(id = previous_id) AS was_listed"),
            F.expr("bool_or(id = version_id) AS is_listed"),
            F.expr("min(if(id = previous_id, price, NULL)) AS price_before"),
            F.expr("min(if(id = version_id, price, NULL)) AS price_after"),
        )
        .selectExpr(
            f"'{file_type}' AS file_type",
            *revision_key,
            outcome,
            "price_before",
            "price_after",
        )
        .filter("outcome IS NOT NULL")
    )
