"""Panel analyses: retail margins and tax pass-through to pump prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.conventions import (
    PANEL_KEY,
    CITY,
    DESTINATION_KEY,
    MARKET_CODES,
    ORIGIN_KEY,
    CITY_PAIR_KEY,
    RETAIL_INC_TAX,
)
from pricepanel.operators.fixed_effects import fit_two_way_fixed_effects
from pricepanel.operators.imputation import NeighbourImputer, wholesale_cells
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.neighbours import find_nearest_cities
from pricepanel.plans.taxes import TaxSchedule, get_valid_rates
from pricepanel.runtime import checkpoint, run_concurrently


def pivot_market_prices(panel: DataFrame, *aggregates: Column) -> DataFrame:
    """Pivot to one row per city, date and grade, with a minimum price column for each market."""
    min_prices = [
        F.expr(f"min(if(market = '{m}', price, NULL)) AS {m}")
        for m in MARKET_CODES.values()
    ]
    return (
        panel.filter("price_date IS NOT NULL")
        .groupBy(*PANEL_KEY)
        .agg(*min_prices, *aggregates)
    )


def pump_prices(panel: DataFrame) -> DataFrame:
    """Return the minimum non-null, tax-inclusive retail ``price`` per city, date and grade."""
    return (
        panel.filter(
            f"market = '{RETAIL_INC_TAX}' AND price_date IS NOT NULL AND price IS NOT NULL"
        )
        .groupBy(*PANEL_KEY)
        .agg(F.min("price").alias("price"))
    )


def compute_margins(
    panel: DataFrame, distances: DataFrame, rates: DataFrame
) -> DataFrame:
    """Split each pump price into wholesale cost (imputed if missing), retail margin and taxes."""
    imputed, schedule = run_concurrently(
        panel.sparkSession,
        lambda: NeighbourImputer(distances).impute(wholesale_cells(panel)),
        lambda: TaxSchedule(rates),
    )
    market_prices = pivot_market_prices(
        imputed.attach(panel), F.min("price_imputed").alias("price_imputed")
    )
    return schedule.attach(market_prices, expires=True).selectExpr(
        *PANEL_KEY,
        "ifnull(wholesale, price_imputed) AS wholesale",
        "wholesale IS NULL AND price_imputed IS NOT NULL AS is_imputed",
        "retail_exc_tax",
        "retail_inc_tax",
        "retail_exc_tax - ifnull(wholesale, price_imputed) AS retail_margin",
        "retail_inc_tax - retail_exc_tax AS tax_wedge",
        "tax",
    )


def find_rate_changes(rates: DataFrame) -> DataFrame:
    """Return the valid tax rates that differ from the same state's previous rate."""
    previous_tax = F.lag("tax").over(Window.partitionBy("state").orderBy("tax_date"))
    return (
        get_valid_rates(rates)
        .select(
            "state",
            "tax_date",
            previous_tax.alias("tax_before"),
            F.col("tax").alias("tax_after"),
        )
        .filter("tax_before != tax_after")
    )


def compute_tax_change_effects(
    panel: DataFrame, rates: DataFrame, days: int = 28
) -> DataFrame:
    """Average pump prices over ``days`` before and after each tax change, in and out of state.

    The change date counts as after. Prices are pre-aggregated by state and date, so overlapping
    periods don't fan out the price rows. Other states' totals are national minus in-state totals.
    """
    state_totals = checkpoint(
        pump_prices(panel)
        .groupBy("state", "price_date", "grade")
        .agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    )
    national_totals = state_totals.groupBy("price_date", "grade").agg(
        F.sum("n").alias("n_all"), F.sum("total").alias("total_all")
    )
    period_filters = {
        "before": "FILTER (WHERE offset < 0)",
        "after": "FILTER (WHERE offset >= 0)",
    }
    metric_templates = {
        "n": "sum(n) {0}",
        "mean": "try_divide(sum(total) {0}, sum(n) {0})",
        "others": "try_divide(sum(total_all - total) {0}, sum(n_all - n) {0})",
    }
    return (
        find_rate_changes(rates)
        .withColumn("offset", F.expr(f"explode(sequence({-days:d}, {days - 1:d}))"))
        .withColumn("price_date", F.date_add("tax_date", "offset"))
        .join(national_totals, "price_date")
        .join(state_totals, ["state", "price_date", "grade"], "left")
        .fillna(0, ["n", "total"])
        .groupBy("state", "tax_date", "grade", "tax_before", "tax_after")
        .agg(
            *[
                F.expr(template.format(filter_clause)).alias(f"{metric}_{period}")
                for metric, template in metric_templates.items()
                for period, filter_clause in period_filters.items()
            ]
        )
        .filter("n_before > 0 AND n_after > 0")
    )


def taxed_pump_prices(panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Return ``pump_prices`` with the ``tax`` in effect, dropping rows that have none."""
    prices_with_tax = TaxSchedule(rates).attach(pump_prices(panel))
    return prices_with_tax.filter("tax IS NOT NULL").select(*PANEL_KEY, "price", "tax")


def compute_border_gaps(
    panel: DataFrame, distances: DataFrame, rates: DataFrame
) -> DataFrame:
    """Average prices and taxes of neighbouring cities in different states over their shared dates.

    Each city's observations are joined as one map per grade and year rather than one row per date.
    """
    period_keys = ["grade", "yr"]
    observation = F.struct("price_date", F.struct("price", "tax"))
    yearly_prices, border_pairs = run_concurrently(
        panel.sparkSession,
        lambda: Lookup.of(
            taxed_pump_prices(panel, rates)
            .groupBy(*CITY, "grade", F.year("price_date").alias("yr"))
            .agg(F.map_from_entries(F.collect_list(observation)).alias("there"))
            .withColumnsRenamed(dict(zip(CITY, DESTINATION_KEY)))
        ),
        lambda: Lookup.of(
            find_nearest_cities(distances)
            .filter("state_origin != state_destination")
            .select(*CITY_PAIR_KEY)
        ),
    )
    origins = border_pairs.join(
        yearly_prices.table.toDF(*ORIGIN_KEY, *period_keys, "here"), ORIGIN_KEY, "inner"
    )
    means = [
        F.avg(f"{side}.{metric}").alias(f"{metric}_{side}")
        for metric in ("price", "tax")
        for side in ("origin", "destination")
    ]
    return (
        yearly_prices.join(origins, [*DESTINATION_KEY, *period_keys], "inner")
        .select("*", F.explode("here").alias("price_date", "origin"))
        .withColumn("destination", F.expr("there[price_date]"))
        .filter("destination IS NOT NULL")
        .groupBy(*CITY_PAIR_KEY, *period_keys)
        .agg(F.count("*").alias("n_dates"), *means)
    )


def pass_through(panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the pump price change per cent of tax by grade, with city and date fixed effects."""
    observations = taxed_pump_prices(panel, rates)
    slopes = fit_two_way_fixed_effects(
        observations, "grade", CITY, "price_date", x="tax", y="price"
    )
    return slopes.toDF("grade", "n_obs", "n_cities", "n_dates", "pass_through")
