"""Cluster near-duplicate documents using LSH on SetSketch registers, with exact verification.

Documents with identical word sequences collapse into one node. Nodes that match on a band of
registers share a bucket. Only the connected components are needed, not every edge, so nodes
already known to be connected are never compared:

1. Each bucket member is compared with the bucket's leader, which resolves most buckets.
2. In small buckets that still span several components, cross-component pairs are compared.
3. Members of oversized buckets are regrouped by `rare_shingles`, which loses no similar pair. They
   are compared with their new leader, and those still unlinked with their possible matches.
4. If many remain unlinked, as with pages from one template, `crowds` generates the candidate pairs.

Each pair's similarity is first estimated from its sketches; texts are joined only if it passes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    CHUNK_BYTES,
    concat_texts,
    iter_chunk_slices,
    iter_text_chunks,
)
from pricepanel.llm.crowds import choose_band_shape, find_candidate_pairs
from pricepanel.llm.frames import (
    DOC_KEY,
    attach,
    select_keyed_text,
    join_skewed,
    keep,
    materialize_and_count,
    with_group_aggregates,
)
from pricepanel.llm.rare_shingles import group_by_rare_shingles
from pricepanel.llm.set_sketch import REGISTER_DTYPE, SetSketcher, estimate_similarity
from pricepanel.llm.shingles import ShingleSimilarity
from pricepanel.operators.graph import MAX_EDGES_PER_BATCH, connected_components
from pricepanel.operators.lookup import Lookup
from pricepanel.runtime import repartition_payloads, cpu_bound_task_count

# A pair is pruned before verification only if its estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 6


@dataclass(frozen=True)
class LshConfig:
    """LSH banding parameters. A pair with similarity s is missed with probability (1 - s^rows)^bands.

    With the defaults that is one in two million at 0.8, and one in eight billion at 0.85.
    ``crowd`` is the maximum size of a small bucket; it only selects between two exact strategies.
    """

    bands: int = 48
    rows: int = 6
    crowd: int = 16

    @property
    def n_registers(self) -> int:
        return self.bands * self.rows


def group_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` to ``docs``.

    A group is a connected component of the similarity graph. Each edge is verified on the exact
    shingle sets of the untruncated texts, or by the SHA-256 of all their words. ``kept`` marks rows
    whose id is the group's minimum. A null text or one without words has no shingles and forms a
    singleton group. Each input row produces exactly one output row, so empty input gives empty
    output, and duplicate rows get the same result. Null ids sort last.
    """
    groups = _groups(docs, resemblance, lsh_config).select(
        *DOC_KEY, "n_shingles", F.col("first.doc_id").alias("component_id")
    )
    return attach(docs, groups.distinct()).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return exactly one unmodified row per ``group_near_duplicates`` group, with the minimum id."""
    canonical_keys = (
        _groups(docs, resemblance, lsh_config)
        .filter("doc_id <=> first.doc_id AND text_hash = first.text_hash")
        .groupBy(*DOC_KEY)
        .count()
    )
    canonical_keys = keep(canonical_keys)
    deduped = attach(docs, canonical_keys.select(*DOC_KEY), "left_semi")
    return (
        deduped
        if canonical_keys.filter("count > 1").isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def _groups(
    docs: DataFrame, resemblance: ShingleSimilarity, lsh_config: LshConfig
) -> DataFrame:
    """Return each row's key and ``n_shingles``, with the key of its group's canonical row as ``first``."""
    sketches = keep(_compute_sketches(docs, resemblance, lsh_config.n_registers))
    row_nodes = keep(
        with_group_aggregates(
            sketches.drop("registers"), "digest", ["row"], node=F.min("row")
        ).drop("digest")
    )
    nodes = sketches.selectExpr(*DOC_KEY, "row AS node", "n_shingles", "registers")
    exact_duplicates = row_nodes.filter("row != node").selectExpr("row AS node")
    unique_nodes = nodes.filter("n_shingles > 0").join(
        exact_duplicates, "node", "left_anti"
    )
    buckets = keep(_buckets(unique_nodes, lsh_config))
    candidates = attach(
        select_keyed_text(docs), nodes.join(buckets, "node", "left_semi"), "inner"
    )
    linker = _ComponentLinker(
        keep(candidates.drop(*DOC_KEY).dropDuplicates(["node"])),
        resemblance,
        lsh_config,
    )
    assignments = join_skewed(
        row_nodes, linker.connect(buckets), ["node"], ["row"], "left"
    )
    min_key = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY))
    return with_group_aggregates(
        _fill_singleton_components(assignments), "component", ["row"], first=min_key
    )


def _fill_singleton_components(df: DataFrame) -> DataFrame:
    return df.withColumn("component", F.ifnull("component", "node"))


def _compute_sketches(
    docs: DataFrame, resemblance: ShingleSimilarity, n_registers: int
) -> DataFrame:
    """Compute each row's unique id, shingle count, sketch ``registers`` and normalised-text ``digest``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = SetSketcher(n_registers)
        for chunk in iter_text_chunks(batches):
            shingle_sets = resemblance.hashed_sets(chunk["text"])
            texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            normalised_texts = (b" ".join(text.lower().split()) for text in texts)
            sketch_columns = {
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "registers": [
                    registers.tobytes() for registers in sketcher.sketches(shingle_sets)
                ],
                "digest": [
                    hashlib.sha256(words).digest() for words in normalised_texts
                ],
            }
            yield pa.record_batch(
                {name: chunk[name] for name in DOC_KEY} | sketch_columns
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, registers binary, digest binary"
    )
    # Documents with empty shingle sets are not duplicates of each other.
    digest = F.expr(
        "IF(n_shingles > 0, digest, binary(concat_ws(' ', doc_id, text_hash)))"
    )
    return (
        repartition_payloads(select_keyed_text(docs))
        .mapInArrow(sketch_batches, schema)
        .withColumns({"digest": digest, "row": F.monotonically_increasing_id()})
    )


def _buckets(nodes: DataFrame, lsh_config: LshConfig) -> DataFrame:
    """Return one row per ``node`` and LSH bucket (``group``) of size ``n`` > 1, with its ``leader``."""
    band_bytes = lsh_config.rows * REGISTER_DTYPE.itemsize
    bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {lsh_config.bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, 1 + band * {band_bytes}, {band_bytes})) AS group",
    )
    return with_group_aggregates(
        bands, "group", ["node"], n=F.count("*"), leader=F.min("node"), having="n > 1"
    )


class _ComponentLinker:
    """Builds connected components over ``candidates``, which have a ``node``, sketch and ``text``."""

    def __init__(
        self,
        candidates: DataFrame,
        resemblance: ShingleSimilarity,
        lsh_config: LshConfig,
    ) -> None:
        self._suspects = candidates
        self._resemblance = resemblance
        self._banding = lsh_config
        self._components = candidates.selectExpr("node", "node AS component").limit(0)
        self._n_links = 0

    def connect(self, buckets: DataFrame) -> DataFrame:
        """Link all similar nodes that share a bucket and return each linked ``node``'s ``component``."""
        self._link(_pair_with_leader(buckets))
        unresolved = self._unsettled(buckets)
        small_buckets = unresolved.filter(F.col("n") <= self._banding.crowd)
        self_joined = _as_join_side(small_buckets, "a").join(
            _as_join_side(small_buckets, "b"), "group"
        )
        pairs = self_joined.filter("a.component < b.component").selectExpr(
            "a.node a", "b.node b"
        )
        large_buckets = unresolved.filter(F.col("n") > self._banding.crowd)
        if not large_buckets.isEmpty():
            node_texts = keep(
                self._suspects.join(large_buckets, "node", "left_semi").select(
                    "node", "text"
                )
            )
            groups = group_by_rare_shingles(node_texts, self._resemblance)
            self._link(pairs.union(_pair_with_leader(groups)))
            pairs = self._last_pairs(self._unsettled(groups), node_texts)
        self._link(pairs)
        return self._components

    def _unsettled(self, groups: DataFrame) -> DataFrame:
        """Return the non-leader members of groups where those members span several components.

        The leader has already been compared with all of them; ``home`` is the leader's component.
        """
        non_leader_component = F.expr("IF(node = leader, NULL, component)")
        members = with_group_aggregates(
            _fill_singleton_components(groups.join(self._components, "node", "left")),
            "group",
            ["node"],
            home=F.max_by("component", F.expr("node = leader")),
            is_mixed=F.min(non_leader_component) != F.max(non_leader_component),
            having="is_mixed",
        )
        return keep(members.filter("node != leader"))

    def _last_pairs(self, members: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Return the candidate pairs that remain after comparing ``members`` with their leader."""
        unlinked_counts = members.filter("component != home").groupBy("group").count()
        large_groups = Lookup.of(
            unlinked_counts.filter(F.col("count") > self._banding.crowd),
            keep,
            n_alike=F.max("count"),
        )
        if not large_groups.measures["n_alike"]:
            return _pair_unlinked_members(members)
        large_group_nodes, n_nodes = materialize_and_count(
            large_groups.join(members, ["group"], "left_semi")
            .groupBy("node", "component", "size")
            .agg(
                F.expr("max(reach) AS reach"),
                F.expr("max(component != home) AS is_apart"),
            )
        )
        band_shape = choose_band_shape(
            n_nodes, large_groups.measures["n_alike"], self._resemblance.threshold
        )
        pairs = find_candidate_pairs(
            node_texts.join(large_group_nodes, "node"), self._resemblance, band_shape
        )
        return pairs.union(
            _pair_unlinked_members(large_groups.join(members, ["group"], "left_anti"))
        )

    def _link(self, pairs: DataFrame) -> None:
        """Verify the (``a``, ``b``) pairs and merge their components. Only ``a`` may be skewed."""
        sketch_filter = partial(
            _passes_sketch_filter,
            self._resemblance.threshold,
            self._banding.n_registers,
        )
        prefiltered = _filter_pairs(
            pairs,
            self._suspects.select("node", "n_shingles", "registers"),
            sketch_filter,
        )
        exact_filter = partial(_passes_exact_similarity, self._resemblance)
        edges, n_edges = materialize_and_count(
            _filter_pairs(
                prefiltered, self._suspects.select("node", "text"), exact_filter
            )
        )
        if n_edges:
            self._n_links += n_edges
            # More edges per partition means fewer rounds of graph contraction.
            n_partitions = math.ceil(2 * self._n_links / MAX_EDGES_PER_BATCH)
            edges = edges.union(self._components.toDF("a", "b")).coalesce(n_partitions)
            self._components = keep(connected_components(edges))


def _filter_pairs(
    pairs: DataFrame, nodes: DataFrame, predicate: Callable[..., Iterable[bool]]
) -> DataFrame:
    """Return the distinct pairs that satisfy ``predicate``.

    ``predicate`` receives a batch of ``nodes`` and the row indices of both sides of each pair.
    Each ``b`` is assigned to one salt of its ``a``, and ``a`` is replicated once per salt in use.
    Batches are sized by the last column of ``nodes``.
    """
    payload_col = nodes.columns[-1]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            for rows in iter_chunk_slices(batch[payload_col], 4 * CHUNK_BYTES):
                chunk = pa.concat_batches([*carryover, batch[rows]])
                node_ids = chunk["node"].to_numpy()
                is_a = node_ids == chunk["a"].to_numpy()
                group_start = np.flatnonzero(is_a)[np.cumsum(is_a) - 1]
                carryover = [chunk.slice(group_start[-1], 1)]
                a, b = group_start[~is_a], np.flatnonzero(~is_a)
                mask = pa.array(predicate(chunk, a, b), pa.bool_())
                yield pa.record_batch([node_ids[a], node_ids[b]], ["a", "b"]).filter(
                    mask
                )

    salt = F.pmod(F.hash("b"), F.lit(cpu_bound_task_count(pairs.sparkSession)))
    return (
        pairs.select(
            "a", salt.alias("salt"), F.explode(F.array("a", "b")).alias("node")
        )
        .distinct()
        .join(nodes, "node")
        .repartition("a", "salt")
        .sortWithinPartitions("a", F.expr("node != a"))
        .mapInArrow(filter_batches, "a long, b long")
    )


def _passes_sketch_filter(
    threshold: float,
    n_registers: int,
    lot: pa.RecordBatch,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    variance = max(threshold * (1 - threshold), 0.05) / n_registers
    lower_bound = threshold - _MARGIN_STD_ERRORS * math.sqrt(variance)
    registers = np.frombuffer(
        concat_texts(lot["registers"])[0], REGISTER_DTYPE
    ).reshape(len(lot), -1)
    sizes = lot["n_shingles"].to_numpy()
    return (
        estimate_similarity(registers[a], registers[b], sizes[a], sizes[b])
        > lower_bound
    )


def _passes_exact_similarity(
    resemblance: ShingleSimilarity, lot: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> list[bool]:
    texts = lot["text"].cast(pa.large_binary()).to_pylist()
    get_shingles = lru_cache(2)(lambda idx: resemblance.shingles(texts[idx]))
    return [resemblance.holds(get_shingles(i), get_shingles(j)) for i, j in zip(a, b)]


def _pair_unlinked_members(members: DataFrame) -> DataFrame:
    """Pair members outside their leader's component with group members of compatible ``size`` and ``reach``."""
    unlinked = _as_join_side(members.filter("component != home"), "a")
    return (
        join_skewed(_as_join_side(members, "b"), unlinked, ["group"], ["b.node"])
        .filter("b.component = b.home OR a.component < b.component")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.node a", "b.node b")
    )


def _pair_with_leader(groups: DataFrame) -> DataFrame:
    return groups.filter("node != leader").selectExpr("leader AS a", "node AS b")


def _as_join_side(members: DataFrame, alias: str) -> DataFrame:
    return members.select("group", F.struct("*").alias(alias))
