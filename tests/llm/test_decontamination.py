"""Tests for SimHash fingerprints, Hamming search and leak detection against reference results."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricepanel.llm.decontamination import BenchmarkIndex, drop_contaminated, find_leaks
from pricepanel.llm.queries import benchmark_leaks
from pricepanel.llm.simhash import HammingIndex, SlidingSimHash
from pricepanel.llm.tables import load
from pricepanel.llm.words import TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, create_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def leaks_by_document(spark, texts, items, **options):
    leaks_df = find_leaks(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items), **options
    )
    return dict(collect_rows(leaks_df.select("doc_id", "leaks")))


@pytest.mark.parametrize("size", [2, 13, 255, 600])
def test_window_fingerprint_is_bitwise_majority_of_bigram_hashes(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 900, np.uint64)
    hashes[100:500] = 7
    bigrams = SlidingSimHash(hashes, 2).fingerprints(2).tolist()
    fingerprints = SlidingSimHash(hashes, size).fingerprints(size)
    assert len(fingerprints) == len(hashes) - size + 1
    for i in range(0, len(fingerprints), 37):
        bit_counts = [
            sum(bigram >> bit & 1 for bigram in bigrams[i : i + size - 1])
            for bit in range(64)
        ]
        assert fingerprints[i] == sum(
            (2 * count > size - 1) << bit for bit, count in enumerate(bit_counts)
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(200)]
    flipped_bits = (
        rng.sample(range(64), rng.randrange(radius + 3)) for _ in range(3000)
    )
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    assert set(zip(*matches)) == {
        (i, j)
        for i, probe in enumerate(probes)
        for j, fingerprint in enumerate(indexed)
        if (probe ^ fingerprint).bit_count() <= radius
    }


@pytest.mark.together
def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_folder
):
    def load_normalised_texts(table_name):
        rows = collect_rows(load(spark, sample_folder, table_name))
        return {
            row[0]: re.sub(r"[\W_]+", " ", f" {row[1] or ''} ".lower()) for row in rows
        }

    items = load_normalised_texts("benchmark").values()
    docs = load_normalised_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    result_df = benchmark_leaks(spark, sample_folder).select("doc_id", "contaminated")
    assert any(expected.values()) and dict(collect_rows(result_df)) == expected


@pytest.mark.together
@pytest.mark.parametrize("options", [{}, {"index_bytes": 25_000}])
def test_reports_correct_offsets_for_items_of_any_length(spark, options):
    rng = random.Random(1)
    lengths = [5, 6, 9, 14, 23, 37, 59, 140, 400, 700]
    items = [random_text(rng, n_words, "cc") for n_words in lengths]
    uppercased_items = enumerate(f"«{item.upper()}»!" for item in items)
    texts = [
        f"{random_text(rng, i * 1000)} {item} {random_text(rng, i)}"
        for i, item in uppercased_items
    ]
    texts.append(
        f"{random_text(rng, 8190)} {items[3]} {random_text(rng, 100_000)} {items[1]} {items[3]}"
    )
    actual = leaks_by_document(spark, texts, enumerate(items), **options)
    expected = {i: [(i, 1.0, i * 1000, n_words)] for i, n_words in enumerate(lengths)}
    expected[len(items)] = [(1, 1.0, 108_204, 6), (3, 1.0, 8190, 14)]
    assert {
        doc_id: [tuple(leak.values()) for leak in leaks]
        for doc_id, leaks in actual.items()
    } == expected


@pytest.mark.together
def test_detects_lightly_edited_items_but_not_partial_or_shuffled_copies(spark):
    rng = random.Random(2)
    items = [words(rng, 50) for _ in range(40)]
    edited = [[*item[:i], "changed", *item[i + 1 :]] for i, item in enumerate(items, 5)]
    clean = [
        variant
        for item in items
        for variant in (item[:25], item[25:], rng.sample(item, 50))
    ]
    actual = leaks_by_document(
        spark, map(" ".join, edited + clean), enumerate(map(" ".join, items))
    )
    assert {doc_id for doc_id, leaks in actual.items() if leaks} == set(range(40))
    weights = [len(" ".join(items[0][i : i + 5])) for i in range(46)]
    assert actual[0][0]["similarity"] == pytest.approx(
        1 - sum(weights[1:6]) / sum(weights)
    )


def build_item_index(items):
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    return BenchmarkIndex(table, shingle_words=5, min_similarity=0.8, radius=11)


def reference_similarity(item_tokens, text_tokens):
    """Return the largest fraction of the item's shingle weight found in any window of the text."""

    def compute_shingle_weights(tokens):
        shingles = Counter(" ".join(tokens[i : i + 5]) for i in range(len(tokens) - 4))
        return Counter(
            {shingle: n * len(shingle.encode()) for shingle, n in shingles.items()}
        )

    item_weights = compute_shingle_weights(item_tokens)
    overlaps = (
        item_weights & compute_shingle_weights(text_tokens[i : i + len(item_tokens)])
        for i in range(len(text_tokens))
    )
    return max(map(Counter.total, overlaps)) / item_weights.total()


def test_edited_copy_detection_against_exhaustive_window_search(monkeypatch):
    rng = random.Random(3)
    items = [words(rng, rng.randint(15, 90)) for _ in range(300)]
    texts = []
    for item in map(list, items):
        for i in rng.choices(range(len(item)), k=rng.randint(1, 3)):
            item[i : i + rng.randint(0, 1)] = words(rng, 1, "bb")
        texts.append([*words(rng, 5), *item, *words(rng, 5)])
    expected_ids = {
        i
        for i, pair in enumerate(zip(items, texts))
        if reference_similarity(*pair) >= 0.8
    }
    index = build_item_index(items)
    text_array = pa.array(map(" ".join, texts))
    leaks = index.leaks(text_array).to_pylist()
    detected_ids = {i for i, doc_leaks in enumerate(leaks) if doc_leaks}
    assert (
        detected_ids <= expected_ids
        and len(detected_ids) >= 0.9 * len(expected_ids) > 100
    )

    def get_all_windows(tokenized):
        return (
            (size, np.arange(len(tokenized.hashes) - size + 1))
            for size, _ in get_candidate_windows(tokenized)
        )

    get_candidate_windows = index.hopeful
    monkeypatch.setattr(index, "hopeful", get_all_windows)
    assert index.leaks(text_array).to_pylist() == leaks


def test_clean_text_yields_few_candidates_regardless_of_benchmark_size():
    rng = random.Random(4)
    clean_tokens = TokenizedTexts.normalised(pa.array([random_text(rng, 50_000)]))
    for n_items in (100, 10_000):
        index = build_item_index(
            [words(rng, rng.randint(20, 60)) for _ in range(n_items)]
        )
        assert sum(len(offsets) for _, offsets in index.hopeful(clean_tokens)) < 500


@pytest.mark.together
def test_detects_short_items_and_scripts_without_spaces(spark):
    question = "日本で一番高い山の名前とその高さを答えなさい"
    items = enumerate(["Who wrote Middlemarch?", f"{question}？", "Xanadu"])
    texts = [
        "so who wrote middlemarch, then",
        f"次の問題です{question}答えは富士山",
        "in XANADU did",
    ]
    texts += ["who wrote it? Middlemarch", question[:9], "Xanadus"]
    actual = leaks_by_document(spark, texts, items)
    matches = {
        (doc_id, leak["item_id"]) for doc_id, leaks in actual.items() for leak in leaks
    }
    assert matches == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.together
@pytest.mark.parametrize("options", [{}, {"index_bytes": 2000}])
def test_handles_edge_cases_in_documents_and_benchmark(spark, options):
    item = "which of these five rivers is the longest"
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [*enumerate(EDGE_CASE_TEXTS), (9, item), (9, item), (None, item)],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (None, item),
        (3, item),
        (3, item),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "leaks")
    flagged_df = find_leaks(docs_df, items_df, **options).filter("size(leaks) > 0")
    ids_with_words = [
        i for i, text in enumerate(EDGE_CASE_TEXTS) if re.search(r"\w", text or "")
    ]
    expected = [(doc_id, [None, 9]) for doc_id in (None, 3, 3)] + [
        (i, [i]) for i in ids_with_words
    ]
    assert_same_rows(
        collect_rows(flagged_df.select("doc_id", "leaks.item_id")), expected
    )
    clean_df = drop_contaminated(docs_df, items_df, **options)
    assert_same_rows(
        collect_rows(clean_df),
        [row for row in collect_rows(docs_df)[:-3] if row[0] not in ids_with_words],
    )
    assert_clashing_columns_preserved(clean_df)


@pytest.mark.together
def test_handles_empty_documents_or_benchmark(spark):
    assert leaks_by_document(spark, [], [(1, "one two three four five")]) == {}
    assert leaks_by_document(spark, ["one two three four five"], []) == {0: []}
