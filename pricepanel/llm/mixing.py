"""Mix sources to target weights using Poisson resampling.

A source's *rate* is the expected number of copies per document needed to reach its target weight.
Each document's copy count comes from applying the inverse Poisson CDF with that mean to a hash, so
one step handles both downsampling and upsampling, and task retries are deterministic. Documents
are aggregated but never co-located by source, so a heavily skewed source distribution is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.frames import keep, uniform
from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import unique_column_name

# Beyond this many standard deviations, the Poisson tail probability is below the hash's resolution.
_TAIL_STD_DEVS = 9

# Maximum number of copies generated from one row in a single explode.
_CHUNK_SIZE = 256


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``size`` of each ``source``: its text bytes plus one separator byte per document."""
    n_bytes = F.ifnull(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return docs.groupBy("source").agg(F.sum(n_bytes).alias("size"))


def compute_temperature_weights(sizes: DataFrame, temperature: float) -> DataFrame:
    """Return temperature-scaled source weights: proportional to size at 1, uniform at infinity."""
    return sizes.select("source", F.pow("size", 1 / temperature).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Return the ``rate`` that gives each ``source`` its ``weight`` in ``epochs`` times the corpus size.

    Weights are relative, and duplicate entries for a source are summed. Sources with a missing,
    null, non-finite or non-positive weight are excluded. The weight of a source with no documents
    is redistributed to the others. A null source is treated as a regular value.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_stats = keep(
        sizes.select("source", "size")
        .unionByName(valid_weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("size"), F.sum("weight").cast("double").alias("weight")
        )
        .filter("size > 0")
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * (total_size or 0) / (total_weight or 1.0)
    rates = source_stats.select(
        "source", (scale * F.col("weight") / F.col("size")).alias("rate")
    )
    return rates.filter("rate > 0")


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs`` at each source's ``rate``, in a global random order determined by ``seed``.

    Each output row has the document's columns, the ``rate``, a 1-based ``copy`` number and the
    ``shuffle_key`` that the result is sorted by. Sources without a positive rate are dropped.
    Null, empty and very long texts are sampled like any other, and empty input gives empty output.
    Duplicate rows each get the same copy count and shuffle keys.
    """
    min_col, cdf_col, draw_col, n_col = (
        unique_column_name(docs, name) for name in ("_least", "_cdf", "_draw", "_n")
    )
    cdf_tables = _build_poisson_tables(rates).toDF("source", "rate", min_col, cdf_col)
    cdf_lookup = Lookup.of(cdf_tables, most=F.max("rate"))
    chunks = (
        cdf_lookup.join(
            docs.drop("rate", "copy", "shuffle_key"),
            ["source"],
            "inner",
            nulls_match=True,
        )
        .withColumn(draw_col, uniform(F.lit(seed), "doc_id", "text"))
        .withColumn(
            n_col,
            F.expr(
                f"{min_col} + size(filter({cdf_col}, chance -> chance < {draw_col}))"
            ),
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(IF({n_col} > 0, sequence(1, {n_col}, {_CHUNK_SIZE}), NULL))"
            ),
        )
        .drop(min_col, cdf_col)
    )
    if (cdf_lookup.measures["most"] or 0) > _CHUNK_SIZE:
        # Avoid skew: otherwise the few tasks that read a tiny source would generate all its copies.
        chunks = chunks.repartition(draw_col, "copy")
    return (
        chunks.withColumn(
            "copy",
            F.expr(
                f"explode(sequence(copy, least(copy + {_CHUNK_SIZE} - 1, {n_col})))"
            ),
        )
        .withColumn("shuffle_key", F.xxhash64(draw_col, "copy"))
        .drop(draw_col, n_col)
        .orderBy("shuffle_key")
    )


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Return each source's minimum possible count (``least``) and the Poisson ``cdf`` starting there.

    Probabilities are accumulated from successive ratios and then normalised, to avoid underflow
    at any rate.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = _TAIL_STD_DEVS * (F.sqrt(rate) + 2)
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.filter("rate > 0 AND rate < double('inf')")
        .groupBy("source")
        .agg(F.sum("rate").cast("double").alias("rate"))
        .withColumn("count", F.explode(support))
        .withColumn(
            "odds",
            F.exp(
                F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window)
            ),
        )
        .withColumn(
            "cdf",
            F.sum("odds").over(cumulative_window) / F.sum("odds").over(source_window),
        )
        .groupBy("source", "rate")
        .agg(
            F.min("count").alias("least"),
            F.sort_array(F.collect_list("cdf")).alias("cdf"),
        )
    )
