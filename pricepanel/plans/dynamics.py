"""Weekly price dynamics: a chained index per state and wholesale-to-retail pass-through."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.conventions import CITY
from pricepanel.functions.dates import week_start
from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.operators.lookup import Lookup
from pricepanel.plans.analysis import pivot_market_prices
from pricepanel.plans.audits import nullify_price_outliers
from pricepanel.runtime import checkpoint

_SERIES_KEY = ["state", "grade", "market"]

# Normal equations count as singular unless their min/max eigenvalue ratio exceeds this value.
_SINGULARITY_TOLERANCE = 1e-12


def compute_chained_index(panel: DataFrame) -> DataFrame:
    """Compute a weekly ``price_index`` per state, grade and market, set to 100 in ``base_week``.

    Each week is linked to the previous one by the geometric mean price change of the ``n_matched``
    cities priced in both, so the index doesn't jump when cities enter or leave the sample. A new
    chain starts if no city matches. Outliers are ignored, and each city contributes its minimum
    price for the week.
    """
    prices = checkpoint(
        nullify_price_outliers(panel)
        .filter("price IS NOT NULL AND price_date IS NOT NULL")
        .groupBy(
            *_SERIES_KEY, "city_name", week_start("price_date").alias("week_start")
        )
        .agg(F.min("price").alias("price"))
    )
    # Partitions of both windows hold at most one row per week.
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("week_start")
    city_window = Window.partitionBy(*_SERIES_KEY, "city_name").orderBy("week_start")
    week_key = [*_SERIES_KEY, "week_start"]
    weeks = prices.select(*week_key).distinct()
    weeks = weeks.withColumn("before", F.lag("week_start").over(series_window))
    is_matched = F.lag("week_start").over(city_window) == F.col("before")
    log_change = F.when(
        is_matched, F.ln("price") - F.ln(F.lag("price").over(city_window))
    )
    chain_window = Window.partitionBy(*_SERIES_KEY, "base_week").orderBy("week_start")
    return (
        Lookup.of(weeks)
        .join(prices, week_key)
        .withColumn("change", log_change)
        .groupBy(*week_key)
        .agg(
            F.count("*").alias("n_cities"),
            F.avg("price").alias("mean_price"),
            F.count("change").alias("n_matched"),
            F.ifnull(F.avg("change"), F.lit(0.0)).alias("change"),
        )
        .withColumn(
            "base_week",
            F.expr("max(if(n_matched = 0, week_start, NULL))").over(series_window),
        )
        .withColumn("price_index", 100 * F.exp(F.sum("change").over(chain_window)))
        .drop("change")
    )


def estimate_retail_response(
    panel: DataFrame, distances: DataFrame, n_lags: int = 4
) -> DataFrame:
    """Estimate the pass-through of wholesale rises and falls by state, grade and ``lag_weeks``.

    Weekly changes in the pre-tax retail price are regressed on an intercept and on current and
    lagged rises and falls in the wholesale price, imputed where missing. Spark aggregates the
    cross-products, leaving one small linear system per state and grade. The effects are null if
    that system has no unique solution. Outliers are treated as missing.
    """
    panel = nullify_price_outliers(panel)
    imputed = NeighbourImputer(distances).impute(wholesale_cells(panel))
    cells = pivot_market_prices(
        imputed.attach(panel), F.min("price_imputed").alias("price_imputed")
    )
    cells = cells.withColumn("wholesale", F.ifnull("wholesale", "price_imputed"))
    # Partitioning by weekday keeps rows whole weeks apart, with at most one row per week.
    weekly_window = Window.partitionBy(*CITY, "grade", F.weekday("price_date")).orderBy(
        "price_date"
    )

    def lagged_diff(column: str, lag: int) -> Column:
        return F.lag(column, lag).over(weekly_window) - F.lag(column, lag + 1).over(
            weekly_window
        )

    wholesale_diffs = [lagged_diff("wholesale", lag) for lag in range(n_lags)]
    regressors = [
        (diff + sign * F.abs(diff)) / 2 for diff in wholesale_diffs for sign in (1, -1)
    ]
    terms = F.array(F.lit(1.0), *regressors, lagged_diff("retail_exc_tax", 0))
    n_days = F.datediff("price_date", F.lag("price_date", n_lags).over(weekly_window))
    n_terms = len(regressors) + 2
    index_pairs = combinations_with_replacement(range(n_terms), 2)
    cross_products_sql = ", ".join(
        f"sum(terms[{i}] * terms[{j}])" for i, j in index_pairs
    )
    solve_udf = F.arrow_udf(
        lambda sums: _solve_least_squares(sums, n_terms), "array<double>"
    )
    return (
        cells.select("state", "grade", terms.alias("terms"), n_days.alias("n_days"))
        .filter(f"n_days = {7 * n_lags} AND forall(terms, term -> term IS NOT NULL)")
        .groupBy("state", "grade")
        .agg(
            F.count("*").alias("n_obs"), F.expr(f"array({cross_products_sql}) AS sums")
        )
        .withColumn("effects", solve_udf("sums"))
        .withColumn("lag_weeks", F.explode(F.sequence(F.lit(0), F.lit(n_lags - 1))))
        .selectExpr(
            *("state", "grade", "lag_weeks", "n_obs"),
            "effects[2 * lag_weeks + 1] AS rise_effect",
            "effects[2 * lag_weeks + 2] AS fall_effect",
        )
    )


def _solve_least_squares(sums: pa.Array, n_terms: int) -> pa.Array:
    """Solve OLS from each cross-product matrix's upper triangle; the last term is the target."""

    def solve(upper_triangle: list[float]) -> np.ndarray | None:
        cross_products = np.zeros((n_terms, n_terms))
        cross_products[np.triu_indices(n_terms)] = upper_triangle
        gram = (cross_products + np.triu(cross_products, 1).T)[:-1, :-1]
        eigenvalues = np.linalg.eigvalsh(gram)
        is_full_rank = eigenvalues[0] > _SINGULARITY_TOLERANCE * eigenvalues[-1]
        return np.linalg.solve(gram, cross_products[:-1, -1]) if is_full_rank else None

    return pa.array(map(solve, sums.to_pylist()), pa.list_(pa.float64()))
