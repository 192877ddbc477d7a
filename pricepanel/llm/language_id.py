"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of its words with the highest document
frequency. A text is compressed with every dictionary and assigned the language that gives the
smallest output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricepanel.llm.arrays import iter_chunk_slices, lowercase_texts
from pricepanel.llm.frames import uniform
from pricepanel.operators.ranking import top_k_per_group
from pricepanel.runtime import (
    create_local_dataframe,
    unique_column_name,
    repartition_payloads,
)

UNDETERMINED = "und"

MAX_EXAMPLES = 2000
DICTIONARY_BYTES = 1 << 16

# A column with more distinct values isn't a language column. Also bounds what each task must load.
_MAX_LANGUAGES = 1000

# Compress long texts in segments; otherwise back-references into the text would outweigh the dictionary.
_SEGMENT_BYTES = 4096

# Words are runs of ASCII letters and non-ASCII characters. The length limit splits scripts written
# without spaces into tokens that fit in a dictionary.
_WORD_PATTERN = r"[a-z\P{ASCII}]{1,24}"
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_PREDICTION_TYPE = pa.struct(
    {"best_language": pa.string(), "margin": pa.float64(), "score": pa.float64()}
)


def build_dictionaries(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` in ``docs``, in descending order of document count.

    Each dictionary uses the full text of at most ``max_examples`` documents, sampled by hash. Rows
    with a null language or no letters in the text are ignored.
    """
    labelled = docs.where(F.isnotnull("lang") & _has_letter()).select(
        "lang", "text", uniform("doc_id", "text").alias("draw")
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    fractions = [
        (lang, (2 * max_examples + 100) / n_docs) for lang, n_docs in lang_counts
    ]
    sampled = labelled.join(
        F.broadcast(
            create_local_dataframe(
                docs.sparkSession, fractions, "lang string, chance double"
            )
        ),
        "lang",
    ).where("draw < chance")
    examples = top_k_per_group(
        sampled.distinct(), ["lang"], ["draw", "text"], max_examples, "rank"
    )
    word = F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0))
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    vocabulary = (
        examples.select("lang", word.alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .where(F.col("filled") < dictionary_bytes)
    )
    # Matches near the end of a dictionary are the cheapest to encode, so put frequent words last.
    words = F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)["word"]
    content = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).cast("binary")
    contents = dict(vocabulary.groupBy("lang").agg(content).collect())
    return {lang: bytes(contents[lang]) for lang, _ in lang_counts if lang in contents}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``best_language``, ``margin``, ``score`` and ``language`` to ``docs``, using only the text.

    ``best_language`` has the smallest compressed size; ties go to the first in ``dictionaries``.
    ``margin`` is the relative size gap to the runner-up, after subtracting one byte for rounding.
    ``score`` is the best language's normalised weight, where each extra byte halves a weight.
    ``language`` is ``best_language``, or ``und`` if the margin is below ``min_margin``.

    Null texts and texts without letters get ``und`` in both language columns and a score of 0, as
    do all texts if ``dictionaries`` is empty. Texts are never truncated, and each input row
    produces exactly one output row.
    """
    languages = pa.array([*dictionaries], pa.string())
    contents = [*dictionaries.values()]

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # With only one language, compare against an empty dictionary as the baseline.
        compressors = [
            _build_compressor(content)
            for content in [*contents, b"", b""][: max(len(contents), 2)]
        ]
        for texts in batches:
            sizes = np.vstack(
                [
                    _compressed_sizes(texts[rows], compressors)
                    for rows in iter_chunk_slices(texts)
                ]
            )
            yield _predict_from_sizes(sizes, languages)

    prediction = F.arrow_udf(predict_batches, from_arrow_type(_PREDICTION_TYPE))("text")
    fallback = F.struct(F.lit(UNDETERMINED), F.lit(0), F.lit(0.0)).cast(
        from_arrow_type(_PREDICTION_TYPE)
    )
    temp_col = unique_column_name(docs, "_guess")
    result = (
        F.when(_has_letter(), prediction).otherwise(fallback)
        if dictionaries
        else fallback
    )
    is_confident = F.col("margin") >= min_margin
    return (
        repartition_payloads(docs)
        .withColumn(temp_col, result)
        .withColumns(
            {field: F.col(temp_col)[field] for field in _PREDICTION_TYPE.names}
        )
        .withColumn(
            "language",
            F.when(is_confident, F.col("best_language")).otherwise(UNDETERMINED),
        )
        .drop(temp_col)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=19,
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=5,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each normalised text under each compressor."""
    sizes = np.zeros((len(texts), len(compressors)), np.int64)
    text_bytes = (
        lowercase_texts(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    for row_sizes, text in zip(sizes, text_bytes):
        normalised = b" %b " % b" ".join(text.translate(_NON_LETTER_TO_SPACE).split())
        for start in range(0, len(normalised), _SEGMENT_BYTES):
            segment = normalised[start : start + _SEGMENT_BYTES]
            row_sizes += [
                len(compressor.compress(segment)) for compressor in compressors
            ]
    return sizes


def _predict_from_sizes(sizes: np.ndarray, languages: pa.Array) -> pa.Array:
    best_idx = sizes[:, : len(languages)].argmin(1)
    best_size = sizes[np.arange(len(best_idx)), best_idx]
    extra_bytes = sizes - best_size[:, None]
    margin = np.maximum(np.partition(extra_bytes, 1, axis=1)[:, 1] - 1, 0) / best_size
    score = 1 / np.exp2(-extra_bytes.clip(-64, 64)).sum(1)
    return pa.StructArray.from_arrays(
        [languages.take(best_idx), margin, score], type=_PREDICTION_TYPE
    )
