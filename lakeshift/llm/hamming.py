"""Find all 64-bit fingerprints within a given Hamming distance of each other, using exact tiled comparison.

Flipping a bit changes a popcount by one, so the per-segment popcounts of two fingerprints within the radius
differ by at most the radius in total. A tile holds fingerprints with the same per-segment popcounts, called its
*profile*. Two tiles are compared only if their profiles are within the radius. An equi-join on neighbouring
profiles generates these candidate pairs, which avoids a cross join.

The segment count grows with the number of fingerprints to keep each profile at about one tile. At a radius of 3,
each tile is compared with about 60 others for a million fingerprints, and about 600 for a billion. The resulting
connectivity does not depend on the segment count or the tile size.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.operators.lookup import Lookup

TILE_SIZE = 1024

_MAX_SEGMENTS = 16
_MAX_NEIGHBOURS = 10_000
_LINK_BATCH_SIZE = 1 << 20


def find_near_duplicate_links(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task reduces its matching
    pairs to one edge per fingerprint, so a dense cluster does not emit every pair.
    """
    if not 0 <= radius <= 64:
        raise ValueError(f"The radius must be from 0 to 64 bits, not {radius}")
    num_segments = choose_segment_count(fingerprints.count(), radius, tile_size)
    # Profiles are encoded with one digit per segment, in a base large enough that offsets never carry between digits.
    base = math.ceil(64 / num_segments) + radius + 1
    tiles = workspace.materialize(
        _assign_tiles(
            fingerprints.withColumn("profile", _popcount_profile(num_segments, base)),
            tile_size,
        )
    )

    def alias_tiles(side: str) -> DataFrame:
        return tiles.select(
            F.col("tile").alias(f"{side}_tile"), F.col("fingerprints").alias(side)
        ).hint("merge")

    pairs = _candidate_tile_pairs(
        tiles, compute_profile_offsets(num_segments, radius, base)
    )
    joined = (
        pairs.join(alias_tiles("left"), "left_tile")
        .join(alias_tiles("right"), "right_tile")
        .select("left", "right")
    )
    return joined.mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "node long, other long"
    )


def choose_segment_count(num_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the smallest segment count at which a random fingerprint's profile is expected to fit in one tile."""
    for num_segments in range(1, _MAX_SEGMENTS):
        widths = [stop - start for start, stop in _segment_bounds(num_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        next_fan_out = sum(
            2**k * math.comb(num_segments + 1, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        if (
            num_fingerprints * collision_prob <= tile_size
            or next_fan_out > _MAX_NEIGHBOURS
        ):
            return num_segments
    return _MAX_SEGMENTS


def compute_profile_offsets(num_segments: int, radius: int, base: int) -> list[int]:
    """Return the offsets from a profile to itself and to every larger profile within the radius."""
    states = [(0, radius)]
    for _ in range(num_segments):
        states = [
            (offset * base + d, budget - abs(d))
            for offset, budget in states
            for d in range(-budget, budget + 1)
        ]
    return sorted({offset for offset, _ in states if offset >= 0})


def _segment_bounds(num_segments: int) -> list[tuple[int, int]]:
    return list(pairwise(64 * i // num_segments for i in range(num_segments + 1)))


def _popcount_profile(num_segments: int, base: int) -> Column:
    profile = F.lit(0).cast("long")
    for start, stop in _segment_bounds(num_segments):
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), 64 - (stop - start)
        )
        profile = profile * base + F.bit_count(segment)
    return profile


def _assign_tiles(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each profile's fingerprints into tiles. Larger profiles get more tiles, which limits skew."""
    tile_counts = fingerprints.groupBy("profile").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile = F.struct(
        "profile", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("number")
    )
    with_tile_counts = Lookup.of(tile_counts, ["profile"]).join(fingerprints)
    return with_tile_counts.groupBy(tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("fingerprints")
    )


def _candidate_tile_pairs(tiles: DataFrame, offsets: list[int]) -> DataFrame:
    offset = F.explode(F.from_json(F.lit(str(offsets)), "array<long>"))
    left = tiles.select(F.col("tile").alias("left_tile"), offset.alias("step"))
    right = tiles.select(F.col("tile").alias("right_tile"))
    neighbours = left.join(
        right, F.col("left_tile.profile") + F.col("step") == F.col("right_tile.profile")
    )
    return neighbours.filter(F.col("left_tile") <= F.col("right_tile")).drop("step")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    pairs, num_pairs = [], 0
    for batch in batches:
        for left, right in zip(
            _iter_numpy_arrays(batch["left"]), _iter_numpy_arrays(batch["right"])
        ):
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            if len(matches):
                pairs.append(
                    np.stack([left[matches // len(right)], right[matches % len(right)]])
                )
                num_pairs += len(matches)
            if num_pairs >= _LINK_BATCH_SIZE:
                yield _local_connected_components(np.hstack(pairs))
                pairs, num_pairs = [], 0
    if pairs:
        yield _local_connected_components(np.hstack(pairs))


def _iter_numpy_arrays(list_array: pa.Array) -> Iterator[np.ndarray]:
    values = list_array.values.to_numpy().view(np.uint64)
    return (
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_pylist())
    )


def _local_connected_components(pairs: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots][is_leaf]})
