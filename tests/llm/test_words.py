"""Test tokenization and token hashing against a pure-Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.shingles import ShingleSimilarity
from pricepanel.llm.words import TokenizedTexts

CHARACTERS = "aAb9é日 \n\v.’«。\0"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_word_regex_and_hash_consistently(texts):
    tokens = TokenizedTexts.normalised(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [word.decode() for word in tokens.spelled(0, len(tokens.row))]
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in re.findall(r"\w+", text or "")
    ]
    assert list(zip(tokens.row, actual)) == [
        (row, word.lower()) for row, word in expected
    ]
    assert (
        len(set(actual))
        == len(set(tokens.hashes))
        == len(set(zip(actual, tokens.hashes)))
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 3))
def test_hashing_preserves_shingle_set_intersection_sizes(texts, shingle_size):
    texts = [*texts, "a", "\0a", "a\0", "\0", "\0 a", "\0\0"]
    similarity = ShingleSimilarity(shingle_size)
    hashed_sets = [
        set(hashes) for hashes in similarity.hashed_sets(pa.array(texts, pa.string()))
    ]
    encoded_texts = [(text or "").encode() for text in texts]
    shingle_sets = [
        similarity.shingles(text) if text.split() else set() for text in encoded_texts
    ]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_tokenizer_tolerates_invalid_utf8():
    # Deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xc3 \xff\xfe OK"]).view(pa.string())
    assert TokenizedTexts.normalised(invalid_utf8).spelled(2, 3) == [b"ok"]
