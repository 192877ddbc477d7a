"""Test fitted models against exact solutions and check for holdout data leakage."""

import random
from datetime import date, timedelta
from statistics import fmean, median_high, median_low

import pytest
from pyspark.sql import functions as F

from pricepanel.models.margin_clusters import QUARTER_COLUMNS, cluster_cities
from pricepanel.models.wholesale import predict_wholesale
from pricepanel.operators.fixed_effects import fit_two_way_fixed_effects
from pricepanel.plans.outputs import Outputs
from pricepanel.queries.economics import wholesale_price_model
from pricepanel.queries.names import name_match_model
from pricepanel.sources.catalog import load
from tests.plain.queries import dummy_regression_slope
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

OBSERVATION_SCHEMA = "kind string, unit int, day date, x double, y double"


def make_unbalanced_panel(kind, tax_fn, n_units=24, n_weeks=5):
    """Yield observations for units with partly overlapping dates, two disconnected from the rest."""
    rng = random.Random(1)
    for unit in range(n_units):
        start_week = 100 if unit < 2 else unit // 2
        for week in range(start_week, start_week + rng.randint(2, n_weeks)):
            x = tax_fn(unit, week, rng)
            y = 0.9 * x + unit - week + rng.gauss(0, 0.3)
            yield kind, unit, date(2016, 1, 5) + timedelta(weeks=week), x, y


def test_fixed_effects_slopes_match_dummy_variable_regression(spark):
    tax_fns = {
        "varies": lambda unit, week, rng: 10 + week + rng.random(),
        "constant": lambda unit, week, rng: 0.1,
        "by unit": lambda unit, week, rng: 0.7 * unit,
        "by unit and date": lambda unit, week, rng: 0.7 * unit + 0.3 * week**2,
    }
    panels = {
        kind: list(make_unbalanced_panel(kind, tax_fn))
        for kind, tax_fn in tax_fns.items()
    }
    df = create_df(
        spark, OBSERVATION_SCHEMA, [row for panel in panels.values() for row in panel]
    )
    slopes = fit_two_way_fixed_effects(df, "kind", ["unit"], "day", "x", "y").select(
        "kind", "slope"
    )
    expected = dict.fromkeys(tax_fns) | {
        "varies": dummy_regression_slope(*list(zip(*panels["varies"]))[1:])
    }
    assert_same_rows(collect_rows(slopes), expected.items())


def test_slope_is_unchanged_when_dates_exceed_task_cell_limit(spark):
    panel = list(
        make_unbalanced_panel(
            "a", lambda unit, week, rng: rng.random(), n_units=8, n_weeks=3
        )
    )
    df = create_df(spark, OBSERVATION_SCHEMA, panel)
    fitted = fit_two_way_fixed_effects(
        df, "kind", ["unit"], "day", "x", "y", cells_at_once=20
    ).first()
    assert fitted.slope == pytest.approx(dummy_regression_slope(*list(zip(*panel))[1:]))


def test_holdout_labels_do_not_affect_scores(spark, sample_folder, tmp_path):
    flipped_label = F.expr("if(review_id % 5 = 0, 1 - is_match, is_match)")
    flipped_df = load(spark, sample_folder, "name_reviews").withColumn(
        "is_match", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/name_reviews.parquet")
    outputs = Outputs(spark, f"{tmp_path}/output")
    scores = collect_rows(name_match_model(spark, sample_folder, outputs.folder))
    assert sorted(collect_rows(name_match_model(spark, str(tmp_path)))) == sorted(
        scores
    )
    reviews_df = load(spark, sample_folder, "name_reviews")
    labels = dict(collect_rows(reviews_df.select("review_id", "is_match")))
    holdout = [
        (labels[review_id], pred) for review_id, held_out, _, pred in scores if held_out
    ]
    accuracy = fmean(
        label == pred for label, pred in holdout if None not in (label, pred)
    )
    assert outputs.report(
        "name_match_accuracy"
    ).read().first().accuracy == pytest.approx(accuracy)
    assert accuracy > 0.9


def test_reported_error_is_computed_on_holdout_prices(spark, sample_folder, tmp_path):
    predictions = wholesale_price_model(spark, sample_folder, str(tmp_path)).dropna()
    holdout = predictions.filter("held_out").collect()
    report = (
        Outputs(spark, str(tmp_path)).report("wholesale_model_error").read().collect()
    )
    assert sorted(row.grade for row in report) == ["Premium", "Unleaded"]
    for grade, n_prices, median_error, mean_error in report:
        errors = [
            abs(row.predicted - row.price) for row in holdout if row.grade == grade
        ]
        assert (n_prices, mean_error) == (len(errors), pytest.approx(fmean(errors)))
        assert median_low(errors) <= median_error <= median_high(errors)


def test_holdout_prices_do_not_affect_predictions(spark, awkward_folder):
    held_out = F.dayofmonth("price_date") % 5 == 0
    panel = load(spark, awkward_folder, "panel_prices")
    masked_price = F.when(
        ~(held_out & (F.col("market") == "wholesale")), F.col("price")
    )
    predictions = [
        collect_rows(predict_wholesale(df, held_out).drop("price"))
        for df in (panel, panel.withColumn("price", masked_price))
    ]
    assert_same_rows(*predictions)


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_few_distinct_cities_get_one_cluster_each(spark, n_distinct):
    margins = spark.range(60).selectExpr(
        *[
            f"pow(100, least(id, {n_distinct - 1})) AS {name}"
            for name in QUARTER_COLUMNS
        ]
    )
    clusters = collect_rows(cluster_cities(margins).distinct().select("cluster_no"))
    assert sorted(clusters) == [(cluster_no,) for cluster_no in range(n_distinct)]
