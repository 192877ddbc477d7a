"""Tests comparing fuzzy joins with brute-force scoring on synthetic names near the thresholds."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from pricepanel.operators.blocking import explode_index_keys, explode_probe_keys
from pricepanel.operators.matching import (
    find_best_matches,
    cluster_similar_names,
    find_similar_names,
)
from pricepanel.operators.name_trie import NameTrie
from pricepanel.operators.tile_search import TileSide
from tests.plain.formats import jaro_winkler, rank_places
from tests.plain.queries import find_connected_components
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

ALPHABET = "ABDEIKLMNORSTUV É"


def misspell_name(name, rng):
    letters = list(name)
    for _ in range(rng.randint(0, 1 + len(name) // 6)):
        pos = rng.choice([0, 1, rng.randrange(len(letters) + 1)])
        letters[pos : pos + rng.choice([0, 0, 1])] = rng.choices(
            ALPHABET, k=rng.choice([0, 1, 1])
        )
    return "".join(letters)


def generate_name_variants(seed, n_stems, n_each):
    rng = random.Random(seed)
    lengths = rng.choices([1, 3, 6, 9, 12, 15, 20, 31, 45], k=n_stems - 1) + [180]
    stems = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths]
    return sorted(
        {misspell_name(stem, rng) for stem in stems for _ in range(n_each)} - {""}
    )


@pytest.mark.parametrize(
    ("k", "tile_rows"), [(1, 2048), (4, 2048), (1, 1), (1, 3), (3, 5)]
)
def test_best_matches_agree_with_brute_force(spark, k, tile_rows):
    names = generate_name_variants(k + tile_rows, n_stems=30, n_each=8)
    places = [
        (name, state)
        for name in names[::2]
        for state in ["B", "A"][: 1 + len(name) % 2]
    ]
    labels = [*names[::3], "", "zzz", "Aldervik", "Q" * 300]
    actual = find_best_matches(
        create_df(spark, "city string", zip(labels)),
        create_df(spark, "city_name string, state string", places * 2),
        k=k,
        tile_rows=tile_rows,
    )
    expected = [
        (label, *place, rank)
        for label in labels
        for rank, place in enumerate(rank_places(label, places)[:k], start=1)
    ]
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("k", [1, 2, 7])
def test_trie_search_across_tiles_agrees_with_brute_force(k):
    rng = random.Random(k)

    def random_texts(max_count):
        # "A", "Á" and "ā" map to the same bit in the character bitmasks.
        letters = rng.choice(["AB", "AÁā🙂", ALPHABET])
        return sorted(
            {
                "".join(rng.choices(letters, k=rng.randint(1, 9)))
                for _ in range(max_count)
            }
        )

    tiles = [
        (["", *random_texts(8)], random_texts(rng.choice([1, 5, 150])))
        for _ in range(40)
    ]
    labels, names = (
        TileSide(
            pa.array([[{"text": text} for text in tile_texts] for tile_texts in side]),
            "text",
        )
        for side in zip(*tiles)
    )
    min_scores = rng.choices([0, 0, 0.5, 0.85], k=len(labels.tile))
    left, right, scores = NameTrie(names).best(labels, np.array(min_scores, float), k)
    actual = zip(
        left.tolist(), names.rows.field(0).take(right).to_pylist(), scores.tolist()
    )
    queries = (
        (label, [(name, "") for name in tile_names])
        for tile_labels, tile_names in tiles
        for label in tile_labels
    )
    expected = [
        (i, name, jw)
        for i, (label, places) in enumerate(queries)
        for name, _, jw in rank_places(label, places)[:k]
        if round(jw, 9) >= min_scores[i]
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("threshold", [0.98, 0.95, 0.9, 0.6])
def test_finds_all_pairs_meeting_similarity_threshold(spark, threshold):
    names = generate_name_variants(5, n_stems=25, n_each=10)
    actual = find_similar_names(
        create_df(spark, "name string", zip(names)), threshold, tile_rows=20
    )
    scored_pairs = [
        (a, b, jaro_winkler(a, b)) for a, b in combinations_with_replacement(names, 2)
    ]
    expected = [pair for pair in scored_pairs if round(pair[2], 9) >= threshold]
    assert any(a[:2] != b[:2] for a, b, _ in expected)
    assert_same_rows(collect_rows(actual), expected)


def test_clusters_are_connected_components_of_similar_pairs(spark):
    names = generate_name_variants(7, n_stems=25, n_each=10) + [
        f"KESSAVANE WARD {i}" for i in range(200)
    ]
    names_df = create_df(spark, "name string", zip(names))
    actual = dict(collect_rows(cluster_similar_names(names_df, 0.95, tile_rows=30)))
    edges = [
        (a, b)
        for a, b in combinations(names, 2)
        if round(jaro_winkler(a, b), 9) >= 0.95
    ]
    expected = find_connected_components(
        {name for edge in edges for name in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert all(actual[name] in cluster for name, cluster in expected.items())
    assert all(actual[a] == actual[b] for a, b in edges)


def get_candidate_pairs(spark, labels, names):
    """Return (label, minimum score, name) for each label and name that share a blocking key."""
    labels_df = create_df(spark, "city string, floor double", labels)
    probes = explode_probe_keys(labels_df, "city", "floor", set(map(len, names)))
    index = explode_index_keys(
        create_df(spark, "name string", zip(names)),
        "name",
        min(score for _, score in labels),
    )
    return set(
        collect_rows(
            probes.join(index, "key").select("city", "floor", "name").distinct()
        )
    )


@pytest.mark.parametrize("lowest", [0.97, 0.92, 0.8])
def test_pairs_exactly_at_threshold_share_blocking_key(spark, lowest):
    stem = "KESSAVANE UPPER TOWNSHIP AND DISTRICT OF ORM"
    pairs = [
        (
            stem[:length],
            stem[:prefix_len] + extra[:1] + stem[prefix_len:length] + extra[1:],
        )[::direction]
        for length in range(4, len(stem), 3)
        for extra in ("ABCDEFGHIJKL"[:n] for n in range(1, 13))
        for prefix_len in (1, 4)
        for direction in (1, -1)
    ]
    scored_pairs = {
        (label, round(jaro_winkler(label, name), 9), name) for label, name in pairs
    }
    expected = {pair for pair in scored_pairs if pair[1] >= lowest}
    assert expected <= get_candidate_pairs(
        spark, {pair[:2] for pair in expected}, {pair[2] for pair in expected}
    )


def test_higher_threshold_yields_fewer_false_positive_candidates(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices(ALPHABET, k=rng.randint(8, 24))) for _ in range(400)]
    candidates = get_candidate_pairs(
        spark, [(name, min_score) for name in names for min_score in (0.9, 0.95)], names
    )
    n_pairs = Counter(
        min_score for label, min_score, name in candidates if label != name
    )
    assert n_pairs[0.95] < 0.01 * 400**2 < n_pairs[0.9] < 0.25 * 400**2


def test_non_exhaustive_search_is_exact_for_high_similarity_labels(spark):
    rng = random.Random(8)
    names = {
        "".join(rng.choices(ALPHABET[:15], k=rng.randint(9, 24))) for _ in range(150)
    }
    labels = [
        variant
        for name in names
        for variant in (f"N. {name}*", f"X{name[1:-2]}Y{name[-1]}")
    ]
    places = [(name, "VK") for name in names]
    best_matches = [(label, *rank_places(label, places)[0], 1) for label in labels]
    actual = find_best_matches(
        create_df(spark, "city string", zip(labels)),
        create_df(spark, "city_name string, state string", places),
        exhaustive=False,
    )
    expected = [row for row in best_matches if round(row[3], 9) >= 0.9]
    assert len(expected) > 150
    assert_same_rows(collect_rows(actual.filter("round(jw, 9) >= 0.9")), expected)


def test_matches_are_restricted_by_group_and_minimum_score(spark):
    labels = [("north", "ORM"), ("south", "ORM"), ("west", "ORM"), ("north", "ALDERVK")]
    places = [
        ("north", "ORM", "VK"),
        ("south", "ORMA", "TL"),
        ("south", "ALDERVIK", "TL"),
    ]
    actual = find_best_matches(
        create_df(spark, "area string, city string", labels),
        create_df(spark, "area string, city_name string, state string", places),
        within=["area"],
        at_least=0.8,
    )
    expected = [
        (*label, state) for label, state in zip(labels, ["VK", "TL", None, None])
    ]
    assert_same_rows(collect_rows(actual.select("area", "city", "state")), expected)
