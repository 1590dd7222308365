"""Pack labelled rows into sparse blocks and run tree aggregations over them."""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With more rows, the single-precision sums in `statistics` would no longer be exact.
_MAX_BLOCK_ROWS = 4096
_MAX_BLOCK_CELLS = 1 << 22
# Maximum number of partial results merged in one task or on the client.
_FAN_IN = 16


@dataclass(frozen=True)
class Block:
    """A block of rows from one `part` of the data, in compressed sparse column (CSC) format."""

    part: int
    labels: np.ndarray
    # Per-row hashes used for deterministic sampling.
    keys: np.ndarray
    # Column offsets: feature f has the entries in [bounds[f], bounds[f + 1]), sorted ascending.
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def column(self, feature_index: int) -> np.ndarray:
        """Return one feature's values as a dense array."""
        entries = slice(self.bounds[feature_index], self.bounds[feature_index + 1])
        dense = np.zeros(len(self.labels))
        dense.put(self.rows[entries], self.values[entries])
        return dense


def _serialise_to_batch(content: object) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps(content)]})


def _deserialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["content"]
    )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise blocks from record batches produced by `pack_blocks`."""
    return (
        Block(*fields, values.repeat(run_lengths))
        for *fields, values, run_lengths in _deserialise_batches(batches)
    )


def _pack_block(part: int, table: pa.Table) -> pa.RecordBatch:
    """Pack rows into a block, run-length encoding values as flags and counts are low-cardinality."""
    dense = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
    feature_indices, row_indices = np.divmod(np.flatnonzero((dense != 0).T), len(table))
    values = dense[row_indices, feature_indices]
    bounds = feature_indices.searchsorted(np.arange(dense.shape[1] + 1))
    order = np.concatenate(
        [start + values[start:end].argsort() for start, end in pairwise(bounds)]
    )
    row_indices, values = row_indices[order].astype(np.uint16), values[order]
    run_starts = np.flatnonzero(values != np.append(0, values[:-1]))
    run_lengths = np.diff(run_starts, append=len(values)).astype(np.uint16)
    labels = table["label"].to_numpy()
    keys = table["key"].to_numpy()
    return _serialise_to_batch(
        (part, labels, keys, bounds, row_indices, values[run_starts], run_lengths)
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    """Buffer rows across batches to fill blocks, since each block adds fixed overhead per pass."""
    block_size = min(_MAX_BLOCK_ROWS, math.ceil(_MAX_BLOCK_CELLS / n_features))
    buffers: dict[int, pa.Table] = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        for part in np.unique(parts).tolist():
            table = pa.table(batch.take(np.flatnonzero(parts == part)))
            table = (
                pa.concat_tables([buffers.pop(part), table])
                if part in buffers
                else table
            )
            while len(table) >= block_size:
                yield _pack_block(part, table.slice(0, block_size))
                table = table.slice(block_size)
            if len(table):
                buffers[part] = table
    yield from (_pack_block(*remainder) for remainder in buffers.items())


def pack_blocks(df: DataFrame, n_features: int) -> DataFrame:
    """Pack rows of `part`, `label`, `key` and a `features` array into a DataFrame of blocks."""
    return df.mapInArrow(
        partial(_pack_batches, n_features=n_features), "content binary"
    )


def _merge_partial_results(combine: Callable, total: dict, more: dict) -> dict:
    for key, value in more.items():
        total[key] = combine(total[key], value) if key in total else value
    return total


def fold(
    blocks_df: DataFrame,
    n_partitions: int,
    aggregator: Callable[[Block], dict],
    combine: Callable = np.add,
) -> dict:
    """Apply `aggregator` to every block and tree-reduce the results by key with `combine`."""
    merge = partial(_merge_partial_results, combine)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialise_to_batch(
            reduce(merge, map(aggregator, unpack_blocks(batches)), {})
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialise_to_batch(reduce(merge, _deserialise_batches(batches), {}))

    partials_df = blocks_df.mapInArrow(aggregate_partition, blocks_df.schema)
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partition, blocks_df.schema
        )
    return reduce(merge, _deserialise_batches(partials_df.toArrow().to_batches()), {})
