"""Hamming distance self-join of 64-bit fingerprints using deletion variants (Zhang et al. 2013).

Fingerprints are split into k // 2 + 1 segments, so any pair within distance k has a segment that
differs in at most one bit. A variant is a segment value with one bit replaced by a wildcard. Two
distinct values differ in one bit if and only if they share a variant, which an equi-join finds.

Variants are generated from distinct segment values rather than fingerprints, so each matches at
most one other and the join has no skew. Fingerprints that share a value are verified in tiles of
bounded size, which spreads a hot key across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskloom.errors import JobError
from riskloom.llm.batches import map_batches
from riskloom.llm.components import compute_local_components
from riskloom.llm.documents import aggregate_for_skew_join
from riskloom.llm.words import ranks_within_groups
from riskloom.runtime import materialize_columnar

BITS = 64
TILE_SIZE = 512

_SEGMENT_KEYS = ["value", "segment"]
_COMPARISONS_PER_CHUNK = 1 << 20


def _segment_boundaries(max_distance: int) -> list[int]:
    n_segments = max_distance // 2 + 1
    return [BITS * segment // n_segments for segment in range(n_segments + 1)]


def _build_tiles(
    fingerprints: DataFrame, edges: list[int], tile_size: int
) -> DataFrame:
    """Group each segment value's fingerprints into tiles of up to about `tile_size` `members`."""
    masks = np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(edges)], np.uint64
    )
    values = array(*map(col("fingerprint").bitwiseAND, masks.view(np.int64).tolist()))
    members = fingerprints.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )
    tile_counts = aggregate_for_skew_join(
        members, _SEGMENT_KEYS, tiles=ceil(count("*") / tile_size)
    )
    tile_id = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1)))
    return (
        members.join(tile_counts.filter("tiles > 1"), _SEGMENT_KEYS, "left")
        .groupBy(struct(*_SEGMENT_KEYS, tile_id.alias("tile")).alias("key"))
        .agg(collect_list("fingerprint").alias("members"))
        .select("key.*", "members")
    )


def _find_one_bit_neighbours(values: DataFrame, edges: list[int]) -> DataFrame:
    """Return (`value`, `segment`, `other`) for pairs of values that differ in exactly one bit."""
    low, high = (lit(edges)[col("segment") + offset] for offset in (0, 1))
    variants = values.withColumn(
        "wildcard", explode(sequence(low, high - 1))
    ).selectExpr(
        "value & ~shiftleft(1L, wildcard) as variant",
        "wildcard",
        "segment",
        "bit_get(value, wildcard) as hidden",
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would otherwise
    # broadcast dozens of rows per value.
    matches = variants.filter("hidden = 0").join(
        variants.filter("hidden = 1").hint("merge"),
        ["variant", "wildcard"],
        "left_semi",
    )
    return matches.selectExpr(
        "variant as value", "segment", "variant | shiftleft(1L, wildcard) as other"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two tiles and yield local components of pairs within `max_distance`."""
    for batch in batches:
        tile_sizes = [
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        ]
        pair_counts = tile_sizes[0] * tile_sizes[1]
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(pair_counts) // _COMPARISONS_PER_CHUNK, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            row_indices = np.repeat(np.arange(start, end), pair_counts[start:end])
            member_indices = np.divmod(
                ranks_within_groups(pair_counts[start:end]), tile_sizes[1][row_indices]
            )
            left, right = (
                column.values.to_numpy()[
                    column.offsets.to_numpy()[row_indices] + indices
                ]
                for column, indices in zip(batch.columns, member_indices)
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(compute_local_components(left[is_match], right[is_match])),
                ["node", "root"],
            )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`node`, `root`) over a column of distinct `fingerprint` values.

    The edges have the same connected components as the graph of all pairs within Hamming distance
    `max_distance`.
    """
    if not 0 <= max_distance < BITS:
        raise JobError(f"the distance must be from 0 to {BITS - 1} bits")
    boundaries = _segment_boundaries(max_distance)
    tiles = materialize_columnar(_build_tiles(fingerprints, boundaries, tile_size))
    value_counts = tiles.groupBy(*_SEGMENT_KEYS).agg(
        F.sum(size("members")).alias("members")
    )
    exact_matches = value_counts.filter("members > 1").select(
        *_SEGMENT_KEYS, col("value").alias("other")
    )
    candidates = exact_matches.unionByName(
        _find_one_bit_neighbours(value_counts, boundaries)
    )
    other_tiles = tiles.toDF("other", "segment", "other_tile", "other_members")
    # Avoid broadcasting tiles too, as they are many times larger in memory than on disk.
    tile_pairs = (
        candidates.join(tiles.hint("merge"), _SEGMENT_KEYS)
        .join(other_tiles.hint("merge"), ["other", "segment"])
        .filter("value != other or tile <= other_tile")
        .repartition("value", "other", "tile", "other_tile")
        .select("members", "other_members")
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_batches(tile_pairs, verify, [], "node bigint, root bigint")
