"""Blocking keys that a label is guaranteed to share with every name that reaches a given score.

If a label of length ``a`` and a name of length ``b`` have ``m`` matching characters, their Jaro
similarity is at most ``(m/a + m/b + 1) / 3``. For each name length, the score threshold therefore
limits the unmatched characters to some ``d``. If the alphabet is partitioned into more than ``d``
groups, both strings have exactly the same characters in at least one group. The name's length and
one group's characters thus form a join key. This is the pigeonhole scheme of Arasu, Ganti and
Kaushik (VLDB 2006).

Names that share the label's first two characters can get the full Winkler prefix bonus, and so may
differ more. They get separate keys, which also include that prefix.

The higher a label's current score, the fewer groups it needs and the more selective its keys are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.similarity import MAX_PREFIX_LENGTH, PREFIX_WEIGHT

# Supported group counts. The list is short because each name needs keys for every count.
_GROUP_COUNTS = (2, 3, 4, 6, 8, 12, 16, 24, 32)

# Below this many characters per group, blocking on length alone yields fewer candidate pairs.
_CHARACTERS_PER_GROUP = 1.5

_AFFIX_LENGTH = 2

# Letters that many names contain and many don't, used to partition the top levels of the trie.
_PARTITION_LETTERS = "RNOILSATEMDUCHBG"

# Allows for rounding error in the scores and in the arithmetic below.
_FLOAT_TOLERANCE = 1e-6


def explode_probe_keys(
    labels: DataFrame, label_col: str, score_sql: str, name_lengths: Iterable[int]
) -> DataFrame:
    """Return one row per label and blocking ``key`` needed to find the names that reach its score.

    ``score_sql`` is a SQL expression, and ``name_lengths`` must include the length of every name.
    """
    label_length = f"length({label_col})"
    groups_by_distance = _int_array_sql(
        next(n for n in _GROUP_COUNTS if n > d) for d in range(_GROUP_COUNTS[-1])
    )

    def group_count_sql(prefix_length: int) -> str:
        """Build SQL for the group count: null if no such name can reach the score, 0 if any might."""
        max_mismatch = f"{_max_mismatch_ratio(prefix_length)}D * ({1 + _FLOAT_TOLERANCE}D - {score_sql})"
        min_matches = f"int(ceil((2 - {max_mismatch}) * {label_length} * _length / ({label_length} + _length)))"
        n_groups = (
            f"get({groups_by_distance}, {label_length} + _length - 2 * {min_matches})"
        )
        return f"""CASE WHEN {min_matches} > least({label_length}, _length) THEN NULL
            WHEN {n_groups} * {_CHARACTERS_PER_GROUP}D <= least({label_length}, _length) THEN {n_groups}
            ELSE 0 END"""

    schemes_df = (
        labels.selectExpr("*", f"{_sorted_char_codes_sql(label_col)} AS _codes")
        .selectExpr("*", f"explode({_int_array_sql(sorted(name_lengths))}) AS _length")
        .selectExpr(
            "*",
            f"{group_count_sql(_AFFIX_LENGTH - 1)} AS _any",
            f"{group_count_sql(MAX_PREFIX_LENGTH)} AS _same",
        )
        .selectExpr(
            "*", f"stack(2, 0, _any, {_AFFIX_LENGTH}, _same) AS (_head, _groups)"
        )
        .filter(
            "_groups >= 0 AND (_head = 0 OR _any IS NULL OR _any NOT IN (0, _groups))"
        )
    )
    return _explode_blocking_keys(schemes_df, label_col, labels.columns)


def explode_index_keys(names: DataFrame, name_col: str, min_score: float) -> DataFrame:
    """Return one row per name and blocking ``key`` that a label may use to look it up."""
    schemes = []
    for key_prefix_length, prefix_length in (
        (0, _AFFIX_LENGTH - 1),
        (_AFFIX_LENGTH, MAX_PREFIX_LENGTH),
    ):
        max_mismatch = _max_mismatch_ratio(prefix_length) * (
            1 + _FLOAT_TOLERANCE - min_score
        )
        for prev_n_groups, n_groups in zip((0, 0, *_GROUP_COUNTS), (0, *_GROUP_COUNTS)):
            # Shorter names are covered by a smaller group count, even for a label that contains
            # all of their characters plus as many extra as the score allows.
            min_length = int(
                max(
                    n_groups * _CHARACTERS_PER_GROUP,
                    prev_n_groups / max_mismatch - prev_n_groups,
                )
            )
            schemes.append(f"struct({key_prefix_length}, {n_groups}, {min_length})")
    schemes_df = (
        names.selectExpr(
            "*",
            f"{_sorted_char_codes_sql(name_col)} AS _codes",
            f"length({name_col}) AS _length",
        )
        .selectExpr(
            "*", f"inline(array({', '.join(schemes)})) AS (_head, _groups, _shortest)"
        )
        .filter("_length >= _shortest")
    )
    return _explode_blocking_keys(schemes_df, name_col, names.columns)


def affix_keys(text_col: str) -> Column:
    """Return heuristic blocking keys from a text's prefix and suffix, with no recall guarantee.

    They find a good initial match for labels such as ``N. ORMVIK*`` or ``ORMVIK WARD 7``. Its score
    then makes the keys for the rest of the search more selective.
    """
    letters = rf"regexp_replace({text_col}, '\\P{{L}}', '')"
    return F.expr(
        f"array(xxhash64(left({letters}, 6)), xxhash64(0, right({letters}, 7)))"
    )


def letter_partition_sql(text_col: str, depth: int) -> str:
    """Build SQL assigning a text to one of ``2**depth`` partitions by a bitmask of its letters."""
    bit_terms = (
        f"if(contains({text_col}, '{letter}') OR contains({text_col}, '{letter.lower()}'), {1 << bit}, 0)"
        for bit, letter in enumerate(_PARTITION_LETTERS[:depth])
    )
    return " + ".join(["0", *bit_terms])


def explode_other_partitions(
    labels: DataFrame, label_col: str, score_sql: str, depth: int
) -> DataFrame:
    """Return one row per label and other partition (``key``) where a name may reach its score.

    A letter that occurs only in the label, or only in the partition's names, can't be matched.
    """
    n_partitions = 1 << min(depth, len(_PARTITION_LETTERS))
    max_matches = f"(length({label_col}) - bit_count(_own & ~key))"
    max_jaro = f"""({max_matches} / greatest(length({label_col}), 1)
                + {max_matches} / greatest({max_matches} + bit_count(key & ~_own), 1) + 1) / 3"""
    max_score = f"1 - {1 - PREFIX_WEIGHT * MAX_PREFIX_LENGTH}D * (1 - {max_jaro})"
    return (
        labels.selectExpr("*", f"{letter_partition_sql(label_col, depth)} AS _own")
        .selectExpr("*", f"explode(sequence(0, {n_partitions - 1})) AS key")
        .filter(f"key != _own AND {max_score} + {_FLOAT_TOLERANCE}D >= {score_sql}")
        .drop("_own")
    )


def _max_mismatch_ratio(prefix_length: int) -> float:
    """Return the upper bound on ``(1 - m/a) + (1 - m/b)`` per unit of ``1 - score``."""
    return 3 / (1 - PREFIX_WEIGHT * prefix_length)


def _int_array_sql(values: Iterable[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"


def _sorted_char_codes_sql(text_col: str) -> str:
    return f"sort_array(transform(split({text_col}, ''), letter -> ascii(letter)))"


def _explode_blocking_keys(
    df: DataFrame, text_col: str, output_cols: list[str]
) -> DataFrame:
    scheme = f"_head, left({text_col}, _head), _length, _groups"
    group_codes = "filter(_codes, code -> _groups > 0 AND code % _groups = _nth)"
    exploded = df.selectExpr(
        "*", "explode(sequence(0, greatest(_groups, 1) - 1)) AS _nth"
    )
    return exploded.selectExpr(
        *output_cols, f"xxhash64({scheme}, _nth, {group_codes}) AS key"
    )
