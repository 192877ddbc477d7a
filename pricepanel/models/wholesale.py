"""Predict a wholesale price for every panel cell, even where no neighbour has one.

Three predictors track a city's wholesale price: its retail price excluding tax, its retail price
including tax, and the daily national retail price. The model learns each predictor's median offset
from the wholesale price, per city and grade, and takes the median of the resulting estimates.
Using medians throughout makes it robust to outliers such as misplaced decimal points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.conventions import PANEL_KEY, CITY
from pricepanel.operators.imputation import is_missing_wholesale_price
from pricepanel.operators.lookup import Lookup
from pricepanel.plans.analysis import pivot_market_prices
from pricepanel.runtime import checkpoint

_PREDICTOR_COLUMNS = ("retail_exc_tax", "retail_inc_tax", "national_retail")


def predict_wholesale(panel: DataFrame, held_out: Column) -> DataFrame:
    """Return each wholesale cell's ``price``, ``held_out`` flag and ``predicted`` price.

    Held-out prices are excluded from training. A city with no wholesale prices falls back to its
    grade's median offsets. A day with no retail prices falls back to the last known wholesale
    level, or to the first one if there is none earlier.
    """
    cells = checkpoint(
        pivot_market_prices(panel, F.max(is_missing_wholesale_price()).alias("has_gap"))
    ).withColumns(
        {"held_out": held_out, "known": F.when(~held_out, F.col("wholesale"))}
    )
    cells = Lookup.of(_daily_price_levels(cells)).join(
        cells.filter("has_gap OR wholesale IS NOT NULL"), ["price_date", "grade"]
    )
    city_offsets = Lookup.of(
        cells.filter("known IS NOT NULL")
        .groupBy(*CITY, "grade")
        .agg(
            *[
                _approx_median(f"known - {predictor}").alias(f"city_{predictor}")
                for predictor in _PREDICTOR_COLUMNS
            ]
        )
    )
    grade_offsets = Lookup.of(
        city_offsets.table.groupBy("grade").agg(
            *[
                _approx_median(f"city_{predictor}").alias(f"grade_{predictor}")
                for predictor in _PREDICTOR_COLUMNS
            ]
        )
    )
    a, b, c = (
        F.expr(f"{predictor} + ifnull(city_{predictor}, grade_{predictor})")
        for predictor in _PREDICTOR_COLUMNS
    )
    median_estimate = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    predicted = F.coalesce(
        F.when((a + b + c).isNotNull(), median_estimate),
        a,
        c,
        b,
        "nearest_wholesale",
        F.lit(0.0),
    )
    return grade_offsets.join(
        city_offsets.join(cells, [*CITY, "grade"]), ["grade"]
    ).select(
        *PANEL_KEY,
        F.col("wholesale").alias("price"),
        "held_out",
        predicted.alias("predicted"),
    )


def summarize_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return the count and the median and mean absolute error of held-out prices per grade."""
    return (
        predictions.filter("held_out AND price IS NOT NULL")
        .groupBy("grade")
        .agg(
            F.count("*").alias("n_prices"),
            _approx_median("abs(predicted - price)").alias("median_abs_error"),
            F.expr("avg(abs(predicted - price))").alias("mean_abs_error"),
        )
    )


def _daily_price_levels(cells: DataFrame) -> DataFrame:
    levels = cells.groupBy("price_date", "grade").agg(
        _approx_median("retail_exc_tax").alias("national_retail"),
        _approx_median("known").alias("level"),
    )
    filled_levels = [
        F.last("level", ignorenulls=True).over(
            Window.partitionBy("grade").orderBy(sort_order)
        )
        for sort_order in (F.asc("price_date"), F.desc("price_date"))
    ]
    return levels.withColumn("nearest_wholesale", F.coalesce(*filled_levels)).drop(
        "level"
    )


def _approx_median(expression: str) -> Column:
    """Approximate the median with a bounded-size sketch; exact up to a few thousand values."""
    return F.percentile_approx(F.expr(expression), 0.5)
