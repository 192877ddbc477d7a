"""Build a training mix from raw documents: filter, deduplicate, decontaminate, and mix sources.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns, whatever their names. Texts are never truncated for scoring,
null and empty texts pass every filter, and an empty input produces an empty output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontamination import drop_contaminated, find_leaks
from pricepanel.llm.frames import keep
from pricepanel.llm.mixing import (
    compute_sampling_rates,
    resample_documents,
    compute_source_sizes,
    compute_temperature_weights,
)
from pricepanel.llm.near_duplicates import drop_near_duplicates
from pricepanel.llm.repeated_spans import remove_repeated_spans
from pricepanel.llm.shingles import ShingleSimilarity
from pricepanel.llm.tables import load
from pricepanel.llm.toxicity import drop_toxic, train_toxicity
from pricepanel.sources.catalog import table_path
from pricepanel.sources.published import Published
from pricepanel.sources.storage import Location

# Spans over 50 words always reach this length. Shorter stock phrases and boilerplate are kept.
PASSAGE_BYTES = 400
PADDED_WORD_BYTES = 7


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and drop the documents it flags.

    Predictions depend only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity(docs, load(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are also deduplicated, and null ids sort last.
    """
    return drop_near_duplicates(docs, ShingleSimilarity(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages at word boundaries, and update ``n_chars`` if present.

    A modified document is dropped if no words remain, or if it contained a benchmark item, since
    the next stage might not detect a partial item. Duplicate rows count as repeats of each other.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_leaks = find_leaks(packed, load(spark, sf_dir, "benchmark"))
    deduplicated = remove_repeated_spans(
        with_leaks, PASSAGE_BYTES, word_bytes=PADDED_WORD_BYTES
    )
    is_modified = F.size("removed_spans") > 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("row.n_chars"))
        )
    is_usable = F.col("kept_text").rlike(r"\S") & (F.size("leaks") == 0)
    return (
        deduplicated.filter(~is_modified | is_usable)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null counts as its own source, and duplicate rows are each resampled. Adds ``rate``, ``copy``
    and ``shuffle_key``, overwriting existing columns with those names.
    """
    sizes = keep(compute_source_sizes(docs))
    return resample_documents(
        docs,
        compute_sampling_rates(
            sizes, compute_temperature_weights(sizes, temperature=2)
        ),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's result as Parquet.

    Results last only for the lifetime of the application unless ``output`` is set. A rerun with
    the same input files and output directory resumes after the last completed stage.
    """
    docs = load(spark, sf_dir, "documents")
    run_dir = output and f"{output}/{_input_fingerprint(spark, sf_dir)}"
    for name, stage in STAGES:
        if not run_dir:
            docs = keep(stage(spark, docs, sf_dir))
            continue
        stage_table = Published(spark, f"{run_dir}/{name}")
        docs = (
            stage_table.read()
            if stage_table.edition()
            else stage_table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    paths = (table_path(sf_dir, name) for name in ("documents", "labels", "benchmark"))
    fingerprints = " ".join(Location(spark, path).fingerprint() for path in paths)
    return hashlib.sha256(fingerprints.encode()).hexdigest()[:16]
