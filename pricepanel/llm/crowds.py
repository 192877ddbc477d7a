"""Candidate pair generation for dense clusters of similar sets, such as templated pages.

These sets have no rare shingles, and short LSH bands don't separate them. They get a longer sketch
instead, keeping one bit per register (b-bit minwise hashing; Li and König, 2010). Banding splits a
cluster into buckets, using more and longer bands for larger clusters, and each tile of a bucket
compares only the bit signatures. A tile emits only pairs whose estimated similarity is near or
above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.llm.arrays import concat_texts, mix64, iter_text_chunks
from pricepanel.llm.frames import materialize_and_count
from pricepanel.llm.set_sketch import SetSketcher
from pricepanel.llm.shingles import ShingleSimilarity
from pricepanel.operators.tiles import cogroup_tiles
from pricepanel.runtime import slice_batches, cpu_bound_task_count

N_REGISTERS = 2048

# Sets per side of a tile. Tiles are made smaller if task slots would otherwise be idle.
TILE_ROWS = 4096
_MIN_TILE_ROWS = 64

# Probability that banding misses a pair whose similarity is exactly at the threshold.
MISS_PROBABILITY = 1e-6

_MARGIN_STD_ERRORS = 5

# Cost model for band length: the assumed similarity within a cluster, as a fraction of the
# threshold, and the cost of replicating a set to one more bucket, measured in comparisons.
_CLUSTER_SIMILARITY = 0.75
_REPLICATION_COST = 1000

_SETS_PER_BATCH = 256
_PAIRS_PER_BATCH = 1 << 15


def choose_band_shape(
    n_sets: int, max_cluster_size: int, threshold: float
) -> tuple[int, int]:
    """Return the cheapest (bands, rows) for ``n_sets`` in clusters of up to ``max_cluster_size``.

    A single bucket is cheapest for small inputs. Beyond that, cost grows roughly as n^1.5.
    """
    costs = {(1, 0): n_sets + _REPLICATION_COST}
    for rows in range(4, 41):
        bands = math.ceil(
            math.log(MISS_PROBABILITY)
            / math.log1p(-min(threshold**rows, 1 - MISS_PROBABILITY))
        )
        costs[bands, rows] = bands * (
            max_cluster_size * (_CLUSTER_SIMILARITY * threshold) ** rows
            + _REPLICATION_COST
        )
    return min(costs, key=costs.get)


def find_candidate_pairs(
    sets: DataFrame, similarity: ShingleSimilarity, band_shape: tuple[int, int]
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) from different components, possibly with duplicates.

    ``sets`` has the columns ``node``, ``text``, ``component``, ``size`` and ``reach`` (both from
    `rare_shingles`), and ``is_apart``. Two sets are compared only if at least one has ``is_apart``.
    """
    metadata_cols = ["node", "component", "size", "reach", "is_apart"]

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketcher = SetSketcher(N_REGISTERS)
        rng = np.random.default_rng(0)
        bands = np.array(
            [
                rng.choice(N_REGISTERS, band_shape[1], False)
                for _ in range(band_shape[0])
            ]
        )
        register_offsets = np.arange(N_REGISTERS, dtype=np.uint64) << 16
        for chunk in slice_batches(iter_text_chunks(batches), _SETS_PER_BATCH):
            registers = sketcher.sketches(similarity.hashed_sets(chunk["text"]))
            hashes = mix64(register_offsets + registers)
            keys = np.zeros((len(chunk), len(bands)), np.uint64)
            for register_idx in bands.T:
                keys += hashes[:, register_idx]
            bits = [signature.tobytes() for signature in np.packbits(registers & 1, 1)]
            columns = [
                *chunk.select(metadata_cols).columns,
                bits,
                list(keys.view(np.int64)),
            ]
            yield pa.record_batch(columns, [*metadata_cols, "bits", "keys"])

    schema = f"{sets.select(*metadata_cols).schema.toNullable().toDDL()}, bits binary, keys array<long>"
    banded, n_sets = materialize_and_count(sets.mapInArrow(compute_signatures, schema))
    banded = banded.selectExpr(*metadata_cols, "bits", "explode(keys) AS key")
    balanced_tile_rows = max(
        n_sets // math.isqrt(cpu_bound_task_count(sets.sparkSession)), _MIN_TILE_ROWS
    )
    tiles = cogroup_tiles(
        banded.filter("is_apart"), banded, ["key"], min(balanced_tile_rows, TILE_ROWS)
    )
    return tiles.mapInArrow(
        partial(_compare_bit_signatures, similarity.threshold), "a long, b long"
    )


def _compare_bit_signatures(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    p_mismatch = (1 - threshold) / 2
    max_distance = N_REGISTERS * p_mismatch + _MARGIN_STD_ERRORS * math.sqrt(
        N_REGISTERS * p_mismatch * (1 - p_mismatch)
    )
    for tile in slice_batches(batches, 1):
        left, right = (_columns(tile[side].flatten()) for side in ("lefts", "rights"))
        step = _PAIRS_PER_BATCH // len(right["node"]) + 1
        for start in range(0, len(left["node"]), step):
            left_bits = left["bits"][:, start : start + step, None]
            distance = np.zeros((left_bits.shape[1], len(right["node"])), np.uint16)
            for left_word, right_word in zip(left_bits, right["bits"]):
                distance += np.bitwise_count(left_word ^ right_word)
            a, b = np.nonzero(distance <= max_distance)
            a += start
            if len(a):
                component_a = left["component"][a]
                component_b = right["component"][b]
                mask = np.where(
                    right["is_apart"][b],
                    component_a < component_b,
                    component_a != component_b,
                )
                mask &= left["size"][a] <= right["reach"][b]
                mask &= right["size"][b] <= left["reach"][a]
                pairs = [left["node"][a[mask]], right["node"][b[mask]]]
                yield pa.record_batch(pairs, ["a", "b"])


def _columns(sets: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert one side of a tile to NumPy columns, with ``bits`` shaped (64-bit words, sets)."""
    names = [field.name for field in sets.type if field.name != "bits"]
    words = np.frombuffer(concat_texts(sets.field("bits"))[0], np.uint64).reshape(
        len(sets), -1
    )
    return {name: np.asarray(sets.field(name)) for name in names} | {
        "bits": words.T.copy()
    }
