"""Exact Jaro-Winkler joins between labels (``city``) and places (``city_name``, ``state``).

Labels are first matched on equal names, since only those score 1. The remaining labels search a
`name_trie` of the places, which prunes branches that cannot beat a label's current best match.

When there are too many places for one task, they are partitioned at the top of that trie by the
letters they contain. The search then runs in steps, and a label exits once its result is final:

1. Look it up by `blocking` keys, which find every place that scores at least 0.95.
2. Search its own partition, which gives a good lower bound on its score.
3. Search the other partitions that could beat that bound, which makes the result exact.

Skewed keys are split into tiles, and each tile returns only the top-k pairs per label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.similarity import SCORE_DECIMALS, round_score
from pricepanel.operators.blocking import (
    letter_partition_sql,
    affix_keys,
    explode_index_keys,
    explode_other_partitions,
    explode_probe_keys,
)
from pricepanel.operators.graph import connected_components
from pricepanel.operators.name_trie import SearchMetrics, search_tries
from pricepanel.operators.tile_search import link_tiles, search_tiles
from pricepanel.operators.tiles import cogroup_tiles
from pricepanel.runtime import checkpoint, measured, cpu_bound_task_count

HIGH_SIMILARITY = 0.95
MEDIUM_SIMILARITY = 0.9

# Names are short and cheap to compare, so tiles can be large, which limits row replication.
TILE_ROWS = 8192

# A trie is more efficient the more names it holds, so its tiles are larger by this factor.
_TRIE_WIDTH = 8

# Labels are spread across all tasks, but fewer than this don't justify building a trie.
_MIN_LABELS = 512

# Takes labels with their minimum score (``floor``) and the label count; returns matched pairs.
_SearchStep = Callable[[DataFrame, int], DataFrame]


def find_best_matches(
    labels: DataFrame,
    places: DataFrame,
    *,
    k: int = 1,
    within: Sequence[str] = (),
    at_least: Column | float = 0.0,
    exhaustive: bool = True,
    tile_rows: int = TILE_ROWS,
    metrics: SearchMetrics | None = None,
) -> DataFrame:
    """Return the ``k`` most similar places for each label, with ``jw`` and ``match_rank``.

    Ties are broken by ascending name, then state. An unmatched label keeps one row, with nulls.

    Args:
        labels: one row per ``within`` and ``city``. Other columns are passed through.
        places: ``within``, ``city_name`` and ``state``. Duplicates are allowed.
        within: columns that must be equal between a label and its places.
        at_least: the minimum score for a match, which may be a column of ``labels``.
        exhaustive: whether to run the full search. Otherwise only blocking keys are used, and a
            label with no place reaching ``MEDIUM_SIMILARITY`` may get a suboptimal match or none.
        metrics: accumulators for trie search statistics.
    """
    cogrouped, stats = measured(
        checkpoint,
        _cogroup_by_text(labels, places, within, k, F.lit(at_least)),
        n_open=F.count_if(F.expr(f"label IS NOT NULL AND size(states) < {k}")),
        n_places=F.expr("ifnull(sum(size(states)), 0)"),
        lengths=F.expr("collect_set(if(size(states) > 0, length(city), NULL))"),
    )
    places = cogrouped.selectExpr(
        *within, "city AS city_name", "explode(states) AS state"
    )
    fuzzy_join = _FuzzyJoin(
        places, stats["n_places"], stats["lengths"], within, k, tile_rows, metrics
    )
    exact_matches_sql = (
        f"transform(states, state -> {_match_struct_sql('city', '1D')}) AS best"
    )
    matches = cogrouped.filter("label IS NOT NULL").selectExpr(
        *within, "city", "label", exact_matches_sql
    )

    is_pending = F.size("best") < k
    n_pending = stats["n_open"] if stats["n_places"] else 0
    steps = fuzzy_join.steps(exhaustive) if n_pending else []
    while n_pending and steps:
        step, exit_threshold = steps.pop(0)
        matches = fuzzy_join.improve(matches, is_pending, n_pending, step)
        is_pending = fuzzy_join.floor() < exit_threshold
        if steps:
            matches, step_stats = measured(
                checkpoint, matches, n_open=F.count_if(is_pending)
            )
            n_pending = step_stats["n_open"]

    return matches.selectExpr("label", "posexplode_outer(best)").selectExpr(
        *[f"label.`{column}`" for column in labels.columns],
        *("col.city_name", "col.state", "col.jw", "pos + 1 AS match_rank"),
    )


def find_similar_names(
    names: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Self-join a single column of names, returning pairs ``a <= b`` with ``jw >= threshold``."""
    tiles = _self_join_tiles(names, threshold, tile_rows)
    return (
        search_tiles(tiles, "a", "b", k=None)
        .filter("a <= b")
        .select("a", "b", "jw")
        .distinct()
    )


def cluster_similar_names(
    names: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``connected_components`` of the names that are similar to another name.

    The pairs within a cluster grow quadratically with its size, so they are never materialized.
    """
    return connected_components(
        link_tiles(_self_join_tiles(names, threshold, tile_rows), "a", "b")
    )


def _self_join_tiles(names: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    names, stats = measured(
        checkpoint,
        names.toDF("b").filter("b != ''").distinct(),
        n_names=F.count("*"),
        lengths=F.collect_set(F.length("b")),
    )
    probes = names.select(F.col("b").alias("a"), F.lit(float(threshold)).alias("floor"))
    return cogroup_tiles(
        explode_probe_keys(probes, "a", "floor", stats["lengths"]),
        explode_index_keys(names, "b", threshold),
        ["key"],
        tile_rows,
        most_rows=stats["n_names"],
    )


@dataclass(frozen=True)
class _FuzzyJoin:
    """A fuzzy join of labels to places. Updates one row per label with its ``best`` matches."""

    places: DataFrame
    n_places: int
    lengths: Sequence[int]
    within: Sequence[str]
    k: int
    tile_rows: int
    work: SearchMetrics | None

    @property
    def trie_rows(self) -> int:
        return _TRIE_WIDTH * self.tile_rows

    def floor(self) -> Column:
        """Return the minimum score a place needs to enter a label's top ``k``."""
        return F.expr(f"greatest(label._at_least, -get(best, {self.k - 1}).order, 0)")

    def steps(self, exhaustive: bool) -> list[tuple[_SearchStep, float]]:
        """Return the search steps, each with the ``floor`` at which a label can exit after it."""
        blocking_step = partial(self._by_keys, HIGH_SIMILARITY), HIGH_SIMILARITY
        if not exhaustive:
            return [
                blocking_step,
                (partial(self._by_keys, MEDIUM_SIMILARITY), MEDIUM_SIMILARITY),
            ]
        n_places = self.n_places
        if self.within and n_places > self.trie_rows:
            (n_places,) = (
                self.places.groupBy(*self.within).count().agg(F.max("count")).first()
            )
        if n_places <= self.trie_rows:
            return [(partial(self._in_own_branch, 0), 0.0)]
        depth = math.ceil(math.log2(n_places / self.trie_rows))
        search_own = partial(self._in_own_branch, depth)
        search_others = partial(self._in_other_branches, depth)
        return [blocking_step, (search_own, HIGH_SIMILARITY), (search_others, 0.0)]

    def improve(
        self, matches: DataFrame, is_pending: Column, n_pending: int, step: _SearchStep
    ) -> DataFrame:
        """Run ``step`` on the pending labels and merge its results into ``matches``."""
        label_key = [*self.within, "city"]
        labels = matches.filter(is_pending).select(
            *label_key, self.floor().alias("floor")
        )
        new_matches = step(labels, n_pending).selectExpr(
            *label_key, f"array({_match_struct_sql('city_name', 'jw')}) AS best"
        )
        ranked = F.expr("sort_array(array_distinct(flatten(collect_list(best))))")
        return (
            matches.unionByName(new_matches, allowMissingColumns=True)
            .groupBy(*label_key)
            .agg(
                F.first("label", ignorenulls=True).alias("label"),
                F.slice(ranked, 1, self.k).alias("best"),
            )
        )

    def _by_keys(self, threshold: float, labels: DataFrame, n_labels: int) -> DataFrame:
        probes = explode_probe_keys(
            labels, "city", f"greatest(floor, {threshold}D)", self.lengths
        )
        index = explode_index_keys(self.places, "city_name", threshold)
        if threshold == HIGH_SIMILARITY:
            probes = probes.union(
                labels.withColumn("key", F.explode(affix_keys("city")))
            )
            index = index.union(
                self.places.withColumn("key", F.explode(affix_keys("city_name")))
            )
        max_rows = max(n_labels, self.n_places)
        tiles = cogroup_tiles(
            probes, index, [*self.within, "key"], self.tile_rows, max_rows
        )
        return search_tiles(tiles, "city", "city_name", self.k)

    def _in_own_branch(self, depth: int, labels: DataFrame, n_labels: int) -> DataFrame:
        probes = labels.withColumn("key", F.expr(letter_partition_sql("city", depth)))
        return self._in_tries(depth, probes, n_labels)

    def _in_other_branches(
        self, depth: int, labels: DataFrame, n_labels: int
    ) -> DataFrame:
        return self._in_tries(
            depth, explode_other_partitions(labels, "city", "floor", depth), n_labels
        )

    def _in_tries(self, depth: int, probes: DataFrame, n_labels: int) -> DataFrame:
        index = self.places.withColumn(
            "key", F.expr(letter_partition_sql("city_name", depth))
        )
        labels_per_task = max(
            n_labels // cpu_bound_task_count(probes.sparkSession) + 1, _MIN_LABELS
        )
        tile_shape = min(labels_per_task, self.trie_rows), self.trie_rows
        tiles = cogroup_tiles(
            probes, index, [*self.within, "key"], tile_shape, (n_labels, self.n_places)
        )
        return search_tries(tiles, "city", "city_name", self.k, self.work)


def _cogroup_by_text(
    labels: DataFrame,
    places: DataFrame,
    within: Sequence[str],
    k: int,
    at_least: Column,
) -> DataFrame:
    """Cogroup labels and places by ``city``, keeping the ``label`` and first ``k`` ``states``."""
    label_struct = F.struct(*labels.columns, round_score(at_least).alias("_at_least"))
    place_names = places.filter("city_name != ''").selectExpr(
        *within, "city_name AS city", "state"
    )
    return (
        labels.select(*within, "city", label_struct.alias("label"))
        .unionByName(place_names, allowMissingColumns=True)
        .groupBy(*within, "city")
        .agg(
            F.first("label", ignorenulls=True).alias("label"),
            F.slice(F.sort_array(F.collect_set("state")), 1, k).alias("states"),
        )
    )


def _match_struct_sql(name_col: str, score_sql: str) -> str:
    """Build the SQL for a struct of a place and its score that sorts the best match first."""
    return f"struct(-round({score_sql}, {SCORE_DECIMALS}) AS order, {name_col} AS city_name, state, {score_sql} AS jw)"
