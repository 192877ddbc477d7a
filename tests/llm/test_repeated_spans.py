"""Tests for suffix sorting and repeated span removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.queries import repeated_span_removal
from pricepanel.llm.repeated_spans import remove_repeated_spans
from pricepanel.llm.suffix_sort import PolynomialHash, sort_suffixes
from pricepanel.llm.tables import load
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


def reference_span_removal(rows, min_bytes):
    """Yield each row's ID, the start and end offsets of its removed spans, and its kept bytes."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed_mask = bytearray(len(text))
        for i in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            removed_mask[i : i + min_bytes] = b"\1" * min_bytes
        runs = groupby(range(len(text)), removed_mask.__getitem__)
        spans = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, [span[0] for span in spans], [
            span[-1] + 1 for span in spans
        ], kept_bytes


def reference_passage_bytes(rows):
    """Yield each row's unpadded byte count in repeats of 400+ bytes, with words padded to 7."""
    punctuation = r"!-/:-@\[-`{-\xbf\u2000-\u203f\u3000-\u303f"
    word_pattern = re.compile(
        rf"[^\0- {punctuation}]+|(?<![^\0- ])[{punctuation}]+(?![^\0- ])"
    )
    texts = [text or "" for _, text in rows]
    padded = [
        word_pattern.sub(lambda m: m[0] + "\0" * (7 - len(m[0].encode())), text)
        for text in texts
    ]
    for text, (*_, kept_bytes) in zip(
        texts, reference_span_removal(list(enumerate(padded)), 400)
    ):
        yield len(text.encode()) - len(kept_bytes.replace(b"\0", b""))


def assert_matches_reference(spark, texts, min_bytes, **options):
    docs_df = documents(spark, texts)
    deduplicated_df = remove_repeated_spans(docs_df, min_bytes, **options)
    result_df = deduplicated_df.select(
        "doc_id", "removed_spans.start", "removed_spans.end", "kept_bytes"
    )
    assert_same_rows(
        collect_rows(result_df),
        reference_span_removal(collect_rows(docs_df), min_bytes),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.text("ab\0", min_size=1, max_size=90),
    st.integers(1, 40),
    st.sampled_from([1, 65_539]),
)
def test_suffix_sort_is_correct_despite_hash_collisions(text, group_size, base):
    data, starts = text.encode(), np.arange(len(text))
    group_ids = starts // group_size
    order, lcp = sort_suffixes(
        data, starts, len(data) - starts, group_ids, PolynomialHash(base)
    )
    assert list(order) == sorted(starts, key=lambda i: (group_ids[i], data[i:]))
    assert list(lcp[1:]) == [
        len(commonprefix([data[a:], data[b:]])) if group_ids[a] == group_ids[b] else -1
        for a, b in zip(order, order[1:])
    ]


@pytest.mark.together
def test_sample_documents_match_reference(spark, small_folder):
    docs = collect_rows(load(spark, small_folder, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, starts, _, kept_bytes), (_, text) in zip(
            reference_span_removal(docs, 400), docs
        )
        for size in [len((text or "").encode())]
    ]
    expected = [
        (*row, n, n > 0) for row, n in zip(expected, reference_passage_bytes(docs))
    ]
    assert_same_rows(collect_rows(repeated_span_removal(spark, small_folder)), expected)


@pytest.mark.together
def test_repeat_of_51_short_words_is_reported_but_not_removed(
    shuffling_spark, tmp_path
):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    short_text = make_numbered_text("a", 51)
    long_text = make_numbered_text("longer", 51)
    phrase = make_numbered_text("b", 49)
    duplicated_text = make_numbered_text("c", 60)
    assert len(short_text) < len(duplicated_text) < 400 < len(long_text)
    cases = [
        (1, f"<{short_text}>", 0, len(short_text)),
        (None, f"({short_text})", 0, len(short_text)),
        (2, f"<{long_text}>", len(long_text), len(long_text)),
        (3, f"({long_text})", len(long_text), len(long_text)),
        (1, f"<{phrase}>", 0, 0),
        (None, f"({phrase})", 0, 0),
        *[(4, duplicated_text, 0, len(duplicated_text))] * 2,
        (5, make_numbered_text("d", 500), 0, 0),
        (6, "", 0, 0),
        (None, None, 0, 0),
    ]
    data_dir = write_tables(
        tmp_path, documents=[(*case[:2], None, None, None) for case in cases]
    )
    result_df = repeated_span_removal(shuffling_spark, data_dir)
    assert_same_rows(
        collect_rows(
            result_df.select(
                "doc_id", "n_removed", "n_passage_bytes", "has_repeated_passage"
            )
        ),
        [(doc_id, n_removed, n, n > 0) for doc_id, _, n_removed, n in cases],
    )


@pytest.mark.together
def test_respects_minimum_length_and_document_boundaries(spark):
    rng = random.Random(1)
    passages = [random_text(rng, 200)[:length] for length in (399, 400, 401, 900)]
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "<>"
    ]
    full_text = random_text(rng, 200)[:600]
    assert_matches_reference(
        spark, [*texts, full_text, full_text[:300], full_text[300:]], 400
    )


@pytest.mark.together
@pytest.mark.parametrize("min_bytes", [1, 14])
def test_handles_overlaps_and_ties_in_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    assert_matches_reference(spark, [*texts, "c"], min_bytes)


@pytest.mark.together
def test_frequent_passage_split_across_sort_groups_matches_reference(shuffling_spark):
    rng = random.Random(2)
    line = random_text(rng, 30)[:50]
    passage = random_text(rng, 40)
    affixes = [random_text(rng, 6) for _ in range(60)]
    texts = [
        rng.choice(affixes) + shared + rng.choice(affixes)
        for shared in (line, passage, "") * 60
    ]
    assert_matches_reference(shuffling_spark, texts + [passage] * 40, 70, group_size=12)


@pytest.mark.together
def test_handles_very_long_and_periodic_texts(spark):
    rng = random.Random(4)
    long_text = rng.randbytes(350_000).hex()
    texts = [
        long_text,
        long_text[524_200:524_400],
        "x" * 600_000,
        f"start {'tick tock ' * 500}end",
    ]
    texts += ["y" * 61, "z" * 60, "".join(f"{n} ho" * 9 for n in range(99))]
    assert_matches_reference(spark, texts, 60)


@pytest.mark.together
def test_handles_edge_cases_and_split_multibyte_characters(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice the same row")] * 2,
        (20, "but not this text"),
    ]
    rows += [(None, "é0123456789"), (None, "ũ0123456789")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "removed_spans", "kept_text"
    )
    deduplicated_df = remove_repeated_spans(docs_df, 8)
    expected = [*enumerate(EDGE_CASE_TEXTS), (20, ""), (20, ""), *rows[-3:]]
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "kept_text")), expected
    )
    assert_clashing_columns_preserved(deduplicated_df)


@pytest.mark.together
def test_kept_text_preserves_whole_words_except_in_scripts_without_spaces(spark):
    clause = "".join(map(chr, range(0x4E00, 0x4E30)))
    texts = ["unfit for any of the purposes", "a misfit for any of the purple\nones"]
    texts += [f"é{clause}あ", f"ũ{clause}い"]
    result_df = (
        remove_repeated_spans(documents(spark, texts), 12)
        .orderBy("doc_id")
        .select("kept_text")
    )
    assert collect_rows(result_df) == list(
        zip(["unfit purposes", "a misfit purple\nones", "é あ", "ũ い"])
    )


@pytest.mark.together
def test_short_words_are_treated_as_padded_to_word_bytes(shuffling_spark):
    rng = random.Random(5)
    passages = [random_text(rng, rng.randrange(3, 14), "cc") for _ in range(30)] + [
        "a - " * 9,
        "b " * 40,
    ]
    texts = [
        ", ".join([*rng.choices(passages, k=2), random_text(rng, 9)]) for _ in range(90)
    ]
    texts += [None, "", " ", f"{random_text(rng, 90_000)} {passages[0]}"]
    word_pattern = re.compile(r"\w+|(?<!\S)[^\w\s]+(?!\S)")
    padded = [
        word_pattern.sub(lambda m: m[0] + "#" * (7 - len(m[0].encode())), t or "")
        for t in texts
    ]
    reference_rows = reference_span_removal(list(enumerate(padded)), 64)
    deduplicated_df = remove_repeated_spans(
        documents(shuffling_spark, texts), 64, group_size=6, word_bytes=7
    )
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "kept_bytes")),
        [
            (doc_id, kept_bytes.replace(b"#", b""))
            for doc_id, _, _, kept_bytes in reference_rows
        ],
    )


@pytest.mark.parametrize(
    "options", [{"min_bytes": 0}, {"word_bytes": 0}, {"word_bytes": 401}]
)
def test_rejects_invalid_length_options(spark, options):
    with pytest.raises(ValueError, match="word_bytes must be from 1 to min_bytes"):
        remove_repeated_spans(documents(spark, []), **options)


@pytest.mark.together
def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 400)
