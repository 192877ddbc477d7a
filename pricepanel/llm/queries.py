"""Queries that run each corpus operator on a full table, given a SparkSession and the table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontamination import find_leaks
from pricepanel.llm.filter_audit import audit_filters, compute_text_statistics
from pricepanel.llm.frames import keep
from pricepanel.llm.language_id import (
    UNDETERMINED,
    build_dictionaries,
    identify_languages,
)
from pricepanel.llm.mixing import (
    compute_sampling_rates,
    resample_documents,
    compute_source_sizes,
    compute_temperature_weights,
)
from pricepanel.llm.near_duplicates import group_near_duplicates
from pricepanel.llm.quality import score_quality, train_quality
from pricepanel.llm.repeated_spans import remove_repeated_spans
from pricepanel.llm.secret_rules import PATTERN_ONLY_RULES
from pricepanel.llm.secret_scan import find_secrets, format_secret_spans
from pricepanel.llm.shingles import ShingleSimilarity
from pricepanel.llm.tables import load
from pricepanel.llm.toxicity import score_toxicity, train_toxicity
from pricepanel.llm.url_filter import apply_url_rules, create_rules_df
from pricepanel.llm.vector_search import search_top_k
from pricepanel.llm.vectors import quantise
from pricepanel.llm.warc import read_archives, write_archives
from pricepanel.llm.whitening import (
    deduplicate_vectors,
    scaled_squared_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from pricepanel.runtime import new_temp_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Removal conditions: too short, repetitive, too many capitals, contains markup, or a duplicate.
CLEANING_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and verdict."""
    verdicts = apply_url_rules(
        load(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count in repeated spans of 400+ bytes, and a digest of the rest.

    A long passage of short words can still be under 400 bytes. ``n_passage_bytes`` and
    ``has_repeated_passage`` therefore count each word as at least 7 bytes, which detects every
    repeat of more than 50 words. They do not affect what is removed.
    """
    docs = load(spark, folder, "documents")
    # Ids may be null or duplicated. Wrapping the join key in a struct makes the join null-safe.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    n_bytes = F.expr("bigint(ifnull(octet_length(text), 0))")
    n_removed = n_bytes - F.length("kept_bytes")
    deduped_by_words = remove_repeated_spans(docs, min_bytes=400, word_bytes=7)
    # Materialise this first so the shuffle files of the two passes aren't on disk at the same time.
    passages = keep(
        deduped_by_words.select(join_key, n_removed.alias("n_passage_bytes")).distinct()
    )
    digests = remove_repeated_spans(docs, min_bytes=400).select(
        join_key,
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return (
        digests.join(passages, "document")
        .drop("document")
        .withColumn("has_repeated_passage", F.col("n_passage_bytes") > 0)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and maximum similarity."""
    leaks = find_leaks(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "ifnull(array_max(leaks.similarity), 0) AS similarity",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with 0.7 or above as good. A quarter of the labels are held out."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = train_quality(docs, load(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.7)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a similarity threshold of 0.8."""
    groups = group_near_duplicates(
        load(spark, folder, "documents"), ShingleSimilarity(2, 0.8)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th id, with vectors quantised to 1/256."""
    vectors = _load_quantised_embeddings(spark, folder)
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions.

    A fifth of the documents are held out.
    """
    docs = load(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    return identify_languages(docs, build_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        (F.col("language") == UNDETERMINED).alias("too_close"),
    )


def archive_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output``, then read back each record's metadata."""
    archives = write_archives(
        load(spark, folder, "pages"), output or new_temp_path(spark, "archives")
    )
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample into a shuffled corpus of the same size, weighting each source by the square root of its size."""
    docs = load(spark, folder, "documents")
    sizes = keep(compute_source_sizes(docs))
    return resample_documents(
        docs,
        compute_sampling_rates(
            sizes, compute_temperature_weights(sizes, temperature=2)
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with 0.5 or above as toxic. A fifth of the labels are held out."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(docs, load(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten each finite vector using the top four principal components of the deduplicated vectors.

    Vectors are first quantised to 1/256. ``deviation`` is null if it overflows a long;
    ``wide_deviation`` still holds the value in that case.
    """
    vectors = _load_quantised_embeddings(spark, folder)
    unique_vectors = deduplicate_vectors(vectors)
    model = fit_whitening(unique_vectors, n_components=4)
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(vectors, model)
        .select(
            "vec_id",
            scaled_squared_deviation(unique_vectors, model.n).alias("wide_deviation"),
            "whitened",
        )
        .select("vec_id", "wide_deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.col("wide_deviation").try_cast("long").alias("deviation"),
            F.col("col").alias("whitened"),
            F.get(explained_variance, "pos").alias("explained"),
            F.lit(identity_error(unique_vectors, model)).alias("identity_error"),
            "wide_deviation",
        )
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of ``CLEANING_FILTERS`` removes per source, for every ordering of the five filters."""
    grouped_labels = load(spark, folder, "labels").groupBy("doc_id")
    label_flags = grouped_labels.agg(
        F.expr("max(quality = 1) AS is_good"), F.expr("max(toxic = 1) AS is_toxic")
    )
    audit = audit_filters(
        compute_text_statistics(load(spark, folder, "documents")).join(
            label_flags, "doc_id", "left"
        ),
        {name: F.expr(condition) for name, condition in CLEANING_FILTERS.items()},
        part=F.ifnull("source", F.lit("")),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the kinds without a checksum."""
    kinds = [rule.kind for rule in PATTERN_ONLY_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*selected_kinds))

    return find_secrets(
        load(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_secret_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_secret_spans(F.col("secrets")).alias("spans"),
    )


def _load_quantised_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    embeddings = load(spark, folder, "embeddings")
    return embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
