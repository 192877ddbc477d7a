"""Cluster local markets by the level and seasonality of their retail margin."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import CITY, RETAIL_EXC_TAX, WHOLESALE
from pricepanel.plans.analysis import pivot_market_prices
from pricepanel.runtime import checkpoint

QUARTER_COLUMNS = ("margin_q1", "margin_q2", "margin_q3", "margin_q4")

_KMEANS_SEEDS = range(1, 11)


def quarterly_margins(panel: DataFrame) -> DataFrame:
    """Return the median margin per calendar quarter for cities with data in all four quarters.

    The medians are exact: a city has at most one margin per date and grade.
    """
    medians = [
        F.expr(f"median(margin) FILTER (WHERE quarter = {quarter})").alias(name)
        for quarter, name in enumerate(QUARTER_COLUMNS, start=1)
    ]
    return (
        pivot_market_prices(
            panel.filter(F.col("market").isin(RETAIL_EXC_TAX, WHOLESALE))
        )
        .selectExpr(
            *CITY,
            "quarter(price_date) AS quarter",
            "retail_exc_tax - wholesale AS margin",
        )
        .filter("margin IS NOT NULL")
        .groupBy(*CITY)
        .agg(*medians)
        .dropna(subset=QUARTER_COLUMNS)
    )


def cluster_cities(margins: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the unscaled quarterly margins."""
    cities = checkpoint(margins)
    k = cities.select(*QUARTER_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return cities.withColumn("cluster_no", F.lit(0))
    features_df = cities.withColumn(
        "features", array_to_vector(F.array(*QUARTER_COLUMNS))
    )
    # Poor initialization can leave a cluster empty; retry with another seed if it does.
    for seed in _KMEANS_SEEDS:
        kmeans = KMeans(
            k=k, predictionCol="cluster_no", maxIter=300, tol=1e-6, seed=seed
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(features_df).drop("features")
