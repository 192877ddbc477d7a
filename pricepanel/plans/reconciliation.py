"""Reconcile weekly reports against daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import ReportYearRanges
from pricepanel.functions.dates import week_start
from pricepanel.operators.lookup import Lookup, disable_broadcast
from pricepanel.operators.timeseries import get_date_range
from pricepanel.plans.prices import (
    select_first_successful_pages,
    is_panel_page,
    tidy_pages,
)
from pricepanel.runtime import checkpoint

_REPORT_KEY = ("area", "grade", "market")
_WEEK_KEY = (*_REPORT_KEY, "city", "week_start")


def reconcile_daily_with_weekly(
    pages: DataFrame, years: ReportYearRanges = ReportYearRanges()
) -> DataFrame:
    """Return the count and mean of daily prices per label and week, with the minimum weekly price.

    Daily reports have far less coverage than weekly ones, so a weekly page is parsed only if its
    area, grade and market have daily prices. Its rows are filtered to the daily date range before
    the shuffle.
    """
    daily = checkpoint(
        _prices_with_week_start(
            select_first_successful_pages(pages.filter("frequency = 'DAILY'")).filter(
                "market IS NOT NULL"
            )
        )
        .groupBy(*_WEEK_KEY)
        .agg(F.count("price").alias("n_daily"), F.avg("price").alias("daily_mean"))
    )
    daily_keys = Lookup.of(daily.select(*_REPORT_KEY).distinct())
    weekly_pages = daily_keys.join(
        select_first_successful_pages(pages.filter(is_panel_page(years))),
        _REPORT_KEY,
        "left_semi",
    )
    weekly = (
        _prices_with_week_start(weekly_pages)
        .filter(F.col("week_start").between(*get_date_range(daily, "week_start")))
        .groupBy(*_WEEK_KEY)
        .agg(F.min("price").alias("weekly_price"))
    )
    return daily.join(disable_broadcast(weekly), list(_WEEK_KEY), "left")


def _prices_with_week_start(selected_pages: DataFrame) -> DataFrame:
    return tidy_pages(selected_pages).withColumn("week_start", week_start("price_date"))
