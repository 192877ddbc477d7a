"""Test Jaro-Winkler similarity scores."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.functions.similarity import CodePointBatch, jaro_winkler, score_pairs
from tests.plain import formats
from tests.support import create_df, collect_rows

KNOWN_SCORES = [
    ("MARTHA", "MARHTA", 0.961111),
    ("DWAYNE", "DUANE", 0.84),
    ("DIXON", "DICKSONX", 0.813333),
    ("ABCXYZ", "ABQRST", 0.555556),
    ("Veskara", "VESKARA", 0.428571),
    ("É", "É", 1.0),
    ("", "", 0.0),
    ("A", None, None),
]


def test_jaro_winkler_matches_known_scores(spark):
    pairs = create_df(spark, "a string, b string, expected double", KNOWN_SCORES)
    for expected, score in collect_rows(
        pairs.select("expected", jaro_winkler("a", "b").alias("jw"))
    ):
        assert score == pytest.approx(expected, abs=1e-6)


text_strategy = st.text("ABÉ \0\N{GRINNING FACE}", max_size=12) | st.text(
    min_size=60, max_size=140
)


@given(st.lists(st.tuples(text_strategy, text_strategy), min_size=1, max_size=20))
@settings(deadline=None, database=None, derandomize=True)
def test_batch_scores_match_reference_implementation(pairs):
    left, right = (CodePointBatch(pa.array(side)) for side in zip(*pairs))
    indices = np.arange(len(pairs))
    expected = [formats.jaro_winkler(*pair) for pair in pairs]
    assert score_pairs(left, indices, right, indices) == pytest.approx(
        expected, abs=1e-12
    )
