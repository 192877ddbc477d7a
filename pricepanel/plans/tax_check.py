"""Validate the tax schedule against the tax implied by retail prices.

The tax wedge is the difference between the retail prices including and excluding tax. It includes
other levies, so its level is a poor estimate of the gasoline tax, but its week-over-week change
tracks changes in that tax.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.medians import exact_medians
from pricepanel.plans.audits import nullify_price_outliers
from pricepanel.plans.taxes import TaxSchedule

_SERIES_KEY = ("state", "area", "city", "grade")
_DAYS_PER_WEEK = 7


def validate_tax_schedule(
    panel: DataFrame, schedule: TaxSchedule, tolerance: float = 1.0
) -> DataFrame:
    """Compare weekly changes in the median tax wedge and the scheduled rate, per state and date.

    Medians cover the ``n_series`` series that have a wedge on both the date and a week earlier.
    ``outcome`` is ``no_rate`` if the schedule lacks either rate, and ``agrees`` if the two changes
    match within ``tolerance`` cents. Otherwise it is ``unscheduled`` if the scheduled rate did not
    change, and ``differs`` if it changed by a different amount. A misdated rate change produces
    one ``unscheduled`` row and one ``differs`` row.
    """
    unpivoted_wedges = _weekly_tax_wedges(panel).unpivot(
        ["state", "price_date"], None, "side", "wedge"
    )
    weekly_df = (
        exact_medians(unpivoted_wedges, ["state", "price_date", "side"], "wedge")
        .groupBy(
            "state",
            F.col("price_date").alias("today"),
            F.col("n_values").alias("n_series"),
        )
        .pivot("side", ["wedge_before", "wedge_after"])
        .agg(F.first("median"))
    )
    for tax_col, lag_days in (("tax_before", _DAYS_PER_WEEK), ("tax_after", 0)):
        with_tax = schedule.attach(
            weekly_df.withColumn("price_date", F.date_sub("today", lag_days))
        )
        weekly_df = with_tax.withColumnRenamed("tax", tax_col).drop("tax_date")
    discrepancy = F.expr(
        "round((wedge_after - wedge_before) - (tax_after - tax_before), 6)"
    )
    outcome = (
        F.when(discrepancy.isNull(), "no_rate")
        .when(F.abs(discrepancy) <= tolerance, "agrees")
        .when(F.col("tax_before") == F.col("tax_after"), "unscheduled")
        .otherwise("differs")
    )
    return weekly_df.select(
        *("state", "price_date", "n_series", "wedge_before", "wedge_after"),
        *("tax_before", "tax_after", outcome.alias("outcome")),
    )


def _weekly_tax_wedges(panel: DataFrame) -> DataFrame:
    """Return the current and prior-week tax wedge for each series and date that has both.

    Price outliers are excluded.
    """
    retail_prices = panel.filter("market IN ('retail_inc_tax', 'retail_exc_tax')")
    min_price_sql = "min(if(market = '{}', price, NULL))".format
    prior_week_window = Window.partitionBy(*_SERIES_KEY).orderBy(
        F.unix_date("price_date")
    )
    prior_week_window = prior_week_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    return (
        nullify_price_outliers(retail_prices.dropna(subset=["price", "price_date"]))
        .groupBy(*_SERIES_KEY, "price_date")
        .agg(
            F.expr(
                f"{min_price_sql('retail_inc_tax')} - {min_price_sql('retail_exc_tax')} AS wedge_after"
            )
        )
        .withColumn("wedge_before", F.max("wedge_after").over(prior_week_window))
        .dropna(subset=["wedge_before", "wedge_after"])
        .select("state", "price_date", "wedge_before", "wedge_after")
    )
