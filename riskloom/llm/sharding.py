"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Keys and each shard's virtual nodes are hashed to points on a ring. Keys are assigned in ring order
to the next node clockwise whose shard has spare capacity. No shard exceeds its capacity, and
changing the keys or shards causes few unnecessary reassignments.

All keys at a point share a probe sequence, so overflow is computed from per-point row counts. Each
row then only needs its rank within its point.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskloom.errors import JobError
from riskloom.llm.documents import unpack_rows
from riskloom.runtime import create_local_dataframe, materialize
from riskloom.schema import quoted, require_columns

_MAX_RING_BITS = 20
# Points with more than this fraction of the rows are salted. Only a few points can exceed it.
_CROWDED_SHARE = 1 / 256
_SALT_BITS = 10

# Consecutive rows within a point and salt bucket: (start rank, shard, start slot).
Run = tuple[int, int, int]


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of 2^`bits` points, with `virtual_nodes` nodes per shard.

    Each shard holds at most 1 + `slack` times the mean load, rounded up. With no slack, loads
    differ by at most one. More slack means fewer reassignments when the ring or the keys change.
    """

    shards: int = 16
    virtual_nodes: int = 256
    slack: float = 0.0
    bits: int = 16

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise JobError(
                "a ring needs shards, virtual nodes and a slack of at least 0"
            )
        if not 1 <= self.bits <= _MAX_RING_BITS:
            raise JobError(f"a ring has from 1 to {_MAX_RING_BITS} bits")

    def nodes(self) -> list[tuple[int, int]]:
        """Return (point, shard) for every virtual node, in clockwise order."""
        node_hashes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}:{node}".encode()), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return [
            (node_hash >> (64 - self.bits), shard) for node_hash, shard in node_hashes
        ]

    def point_of(self, keys: Sequence[str]) -> Column:
        """Hash the key columns to a point on the ring."""
        return shiftrightunsigned(xxhash64(*map(quoted, keys)), 64 - self.bits)

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(n_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def place(
        self, point_counts: Iterable[tuple[int, int]], n_rows: int
    ) -> Iterator[list[Run]]:
        """Yield the shard assignments for each (point, count). Points must be sorted ascending."""
        points, shards = zip(*self.nodes())
        capacities = self.capacities(n_rows)
        loads = [0] * self.shards
        # Earlier nodes either precede the current point or are full, so the cursor only advances.
        cursor = 0
        for point, count in point_counts:
            cursor = max(cursor, bisect_left(points, point))
            runs, rank = [], 0
            while rank < count:
                shard = shards[cursor % len(shards)]
                if run_length := min(count - rank, capacities[shard] - loads[shard]):
                    runs.append((rank, shard, loads[shard]))
                    loads[shard] += run_length
                    rank += run_length
                else:
                    cursor += 1
            yield runs


def _salt_hot_points(df: DataFrame, is_hot: Column, skew_threshold: float) -> DataFrame:
    """Split hot points into salt buckets (`lane`) that preserve the sort order within a point.

    Sorting cannot separate identical rows. Those occurring more than `skew_threshold` times are
    distributed round-robin over dedicated buckets that sort last within their point. That
    assignment is materialized so that every task sees the same salts.
    """
    salt = when(is_hot, shiftright("tie", 64 - _SALT_BITS)).otherwise(0)
    hot_hash_counts = (
        df.filter(is_hot).groupBy("tie").count().filter(col("count") > skew_threshold)
    )
    hot_hashes = sorted(row.tie for row in hot_hash_counts.collect())
    if not hot_hashes:
        return df.withColumn("lane", salt)
    base_salt = shiftleft(array_position(lit(hot_hashes), col("tie")), _SALT_BITS)
    duplicate_salt = base_salt + monotonically_increasing_id() % (1 << _SALT_BITS)
    return materialize(
        df.withColumn("lane", when(base_salt > 0, duplicate_salt).otherwise(salt))
    )


def _salt_and_count(df: DataFrame) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Return `df` with the salt column `lane`, and a sorted list of (point, salt, count)."""
    counts = {
        (point, 0): count for point, count in df.groupBy("point").count().collect()
    }
    skew_threshold = max(_CROWDED_SHARE * sum(counts.values()), 1 << _SALT_BITS)
    hot_points = [
        point for (point, _), count in counts.items() if count > skew_threshold
    ]
    df = df.withColumn("lane", lit(0).cast("bigint"))
    if hot_points:
        is_hot = col("point").isin(hot_points)
        df = _salt_hot_points(df, is_hot, skew_threshold)
        salt_counts = df.filter(is_hot).groupBy("point", "lane").count().collect()
        counts |= {(point, 0): 0 for point in hot_points} | {
            (p, salt): n for p, salt, n in salt_counts
        }
    return df, sorted((*bucket, count) for bucket, count in counts.items())


def assign_shards(
    df: DataFrame, ring: HashRing = HashRing(), keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Within a point, rows are ordered by content hash, so the result does not depend on
    partitioning. `df` is evaluated more than once and must be deterministic.

    Rows with null keys and duplicate rows each get their own slot. Text length does not affect the
    assignment. Other columns are preserved unless named shard or slot. Empty input returns no rows.
    """
    require_columns(df, keys, "the table to shard")
    packed = df.select(struct("*").alias("row"), ring.point_of(keys).alias("point"))
    salted, buckets = _salt_and_count(
        packed.withColumn("tie", xxhash64(col("row").cast("string")))
    )
    bucket_runs = ring.place(
        ((point, n) for point, _, n in buckets), sum(n for *_, n in buckets)
    )
    # One row per point or salt bucket, so this is bounded by the ring size, not the data size.
    assignments = create_local_dataframe(
        df.sparkSession,
        [(point, salt, runs) for (point, salt, _), runs in zip(buckets, bucket_runs)],
        "point bigint, lane bigint, runs array<struct<rank: bigint, shard: int, slot: bigint>>",
    )
    rank = row_number().over(Window.partitionBy("point", "lane").orderBy("tie")) - 1
    matching_run = array_max(F.filter("runs", lambda run: run.rank <= col("rank")))
    ranked = salted.withColumn("rank", rank).join(
        broadcast(assignments), ["point", "lane"]
    )
    return unpack_rows(
        ranked.withColumn("run", matching_run),
        shard=col("run.shard"),
        slot=expr("run.slot + rank - run.rank"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files in ascending slot ranges."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
