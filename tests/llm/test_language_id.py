"""Tests for language identification, including accuracy on held-out texts."""

import random
import zlib

import pytest
import zstandard

from pricepanel.llm.language_id import build_dictionaries, identify_languages
from pricepanel.llm.queries import language_guesses
from pricepanel.llm.tables import load
from tests.llm.samples import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def build_sample_dictionaries(spark, rng, **options):
    rows = [
        (i, random_text(rng, 80, lang), lang)
        for i, lang in enumerate([*SYLLABLES, "bb"] * 30)
    ]
    rows += [(None, None, "zz"), (None, "123", "zz"), (1, "unlabelled", None), rows[0]]
    return build_dictionaries(create_df(spark, LABELLED_SCHEMA, rows), **options)


def test_accuracy_on_held_out_documents(spark, sample_folder):
    true_languages = dict(
        collect_rows(load(spark, sample_folder, "documents").select("doc_id", "lang"))
    )
    predictions = language_guesses(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_languages[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_dictionaries_respect_size_limit_and_list_most_frequent_language_first(spark):
    dictionaries = build_sample_dictionaries(
        spark, random.Random(1), max_examples=5, dictionary_bytes=500
    )
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert all(450 < len(content) <= 500 for content in dictionaries.values())


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    rng = random.Random(2)
    mixed_language_text = (
        f"{random_text(rng, 300, 'aa')} {random_text(rng, 200_000, 'cc')}"
    )
    texts = [
        random_text(rng, 30, "aa"),
        random_text(rng, 30, "cc").upper(),
        mixed_language_text,
        "x",
        "ωμέγα",
    ]
    result_df = identify_languages(
        documents(spark, texts), build_sample_dictionaries(spark, rng)
    )
    expected = [("aa", "aa"), ("cc", "cc"), ("cc", "cc"), ("bb", "und"), ("bb", "und")]
    assert (
        collect_rows(result_df.orderBy("doc_id").select("best_language", "language"))
        == expected
    )


def test_predictions_match_reference_compression_of_full_text(spark):
    rng = random.Random(3)
    dictionaries = build_sample_dictionaries(spark, rng)
    texts = [random_text(rng, rng.randint(20, 900), lang) for lang in [*SYLLABLES] * 10]
    texts += [
        f"{random_text(rng, 25, 'aa')} " * 400 + random_text(rng, 60, "cc")
        for _ in range(10)
    ]

    def compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(6, dictionary)
        raw = f" {text} ".encode()
        return sum(
            len(compressor.compress(raw[i : i + 4096]))
            for i in range(0, len(raw), 4096)
        )

    expected = [
        min(dictionaries, key=lambda lang: compressed_size(text, dictionaries[lang]))
        for text in texts
    ]
    result_df = identify_languages(documents(spark, texts), dictionaries).orderBy(
        "doc_id"
    )
    assert collect_rows(result_df.select("best_language")) == list(zip(expected))
    assert expected[-10:] == ["aa"] * 10


def test_held_out_labels_do_not_affect_predictions(spark, small_folder, tmp_path):
    masked_lang_expr = "IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    docs_df = load(spark, small_folder, "documents").selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = [
        collect_rows(language_guesses(spark, data_dir))
        for data_dir in (str(tmp_path), small_folder)
    ]
    assert_same_rows(*predictions)


def test_handles_non_alphabetic_text_nulls_and_duplicates(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "12 + 3 = 15 🙂"),
        (3, "kalo mita"),
        (3, "kalo mita"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "score", "margin", "language"
    )
    result_df = identify_languages(docs_df, {"aa": b" kalo mita nesu "})
    expected = [
        (1, "und", False),
        (2, "und", False),
        (None, "und", False),
        *[(3, "aa", True)] * 2,
    ]
    assert_same_rows(
        collect_rows(result_df.selectExpr("doc_id", "best_language", "score > 0")),
        expected,
    )
    assert_clashing_columns_preserved(result_df)


def test_handles_empty_training_set_and_empty_input(spark):
    assert build_dictionaries(create_df(spark, LABELLED_SCHEMA, [])) == {}
    assert (
        identify_languages(documents(spark, ["text"]), {}).first().best_language
        == "und"
    )
    assert identify_languages(documents(spark, []), {"aa": b" kalo "}).isEmpty()
