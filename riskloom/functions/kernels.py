"""NumPy kernels for tree scoring and bootstrap resampling over Arrow batches.

Built-in expressions would be at least ten times as expensive: a few hundred trees generate a
method too large to JIT-compile, and a hundred replicates mean sorting a hundred times the rows.
The module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is (input column indices, thresholds, leaf values). A model groups its trees by iteration.
PackedTree = tuple[Sequence[int], Sequence[float], np.ndarray]
PackedModel = Sequence[Sequence[PackedTree]]

_UNIFORM_LEVELS = 1 << 16
_MAX_TABULATED_MEAN = 32
_CELLS_PER_CHUNK = 2048


def _iter_cumulative_margins(
    model: PackedModel, inputs: list[np.ndarray]
) -> Iterator[np.ndarray]:
    margin = np.zeros(len(inputs[0]))
    for trees in model:
        for column_indices, thresholds, leaf_values in trees:
            leaf_idx = np.zeros(len(margin), np.uint16)
            for bit, (column_idx, threshold) in enumerate(
                zip(column_indices, thresholds)
            ):
                leaf_idx += (inputs[column_idx] > threshold) * np.uint16(1 << bit)
            margin += leaf_values.take(leaf_idx)
        yield margin


def make_margin_kernel(model: PackedModel) -> Callable[..., pa.Array]:
    """Build a kernel that computes the model's margin from its input columns."""

    def margin(*columns: pa.Array) -> pa.Array:
        *_, final_margin = _iter_cumulative_margins(
            model, [column.to_numpy() for column in columns]
        )
        return pa.array(final_margin)

    return margin


def make_staged_margins_kernel(
    models: Sequence[PackedModel],
) -> Callable[..., pa.Array]:
    """Build a kernel that returns, per row, the margins after each iteration of each model."""
    stage_count = sum(map(len, models))

    def staged_margins(*columns: pa.Array) -> pa.Array:
        inputs = [column.to_numpy() for column in columns]
        stages = np.empty((stage_count, len(inputs[0])))
        margins = (
            margin
            for model in models
            for margin in _iter_cumulative_margins(model, inputs)
        )
        for stage, margin in enumerate(margins):
            stages[stage] = margin
        offsets = np.arange(0, stages.size + 1, stage_count, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, stages.T.ravel())

    return staged_margins


def build_poisson_table() -> np.ndarray:
    """Build a Poisson inverse CDF lookup table, indexed by small integer mean and 16-bit draw."""
    counts = np.arange(4 * _MAX_TABULATED_MEAN)
    table = np.zeros((_MAX_TABULATED_MEAN + 1, _UNIFORM_LEVELS), np.uint8)
    for mean in range(1, len(table)):
        pmf = np.exp(-mean) * np.cumprod(np.append(1.0, mean / counts[1:]))
        cdf_bounds = np.rint(np.cumsum(pmf) * _UNIFORM_LEVELS).astype(int)
        table[mean] = np.repeat(counts.astype(np.uint8), np.diff(cdf_bounds, prepend=0))
    return table


def _random_uint16(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` 16-bit draws per key, using SplitMix64 seeded with that key."""
    steps = np.arange(1, (count + 3) // 4 + 1, dtype=np.uint64)
    bits = keys[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :count]


def resample_counts(
    counts: np.ndarray, keys: np.ndarray, n_replicates: int, poisson_table: np.ndarray
) -> np.ndarray:
    """Return one row per cell: its observed count, then a Poisson(count) draw per replicate."""
    result = np.empty((len(counts), n_replicates + 1), np.int64)
    result[:, 0] = counts
    row_offsets = np.minimum(counts, _MAX_TABULATED_MEAN)[:, None] * _UNIFORM_LEVELS
    result[:, 1:] = poisson_table.take(row_offsets + _random_uint16(keys, n_replicates))
    for cell in np.flatnonzero(counts > _MAX_TABULATED_MEAN):
        result[cell, 1:] = np.random.default_rng(keys[cell]).poisson(
            counts[cell], n_replicates
        )
    return result


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches into cache-sized chunks that never cross a group boundary."""
    for batch in batches:
        group_keys = batch["group_key"].to_numpy()
        group_starts = np.flatnonzero(group_keys[1:] != group_keys[:-1]) + 1
        boundaries = sorted(
            {*group_starts, *range(0, len(batch), _CELLS_PER_CHUNK), len(batch)}
        )
        for start, end in pairwise(boundaries):
            yield group_keys[start], batch.slice(start, end - start)


def make_bootstrap_kernel(
    group_cols: Sequence[str], n_replicates: int
) -> Callable[[Iterator], Iterator]:
    """Build a kernel that aggregates one partition of score counts, sorted by group and score.

    For each group in the partition and each replicate, it yields the resampled `defaults`
    (positives) and `repaid` (negatives), and their Mann-Whitney U statistic as `wins`. The
    partition is processed one chunk at a time to limit memory use.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        poisson_table = build_poisson_table()
        for _, chunks in groupby(_iter_group_chunks(batches), key=itemgetter(0)):
            defaults, repaid = np.zeros((2, n_replicates + 1), np.int64)
            wins = np.zeros(n_replicates + 1)
            for _, chunk in chunks:
                keys = chunk["cell_key"].to_numpy().view(np.uint64)
                pos_counts = chunk["defaults"].to_numpy()
                neg_counts = chunk["repaid"].to_numpy()
                pos_idx = np.flatnonzero(pos_counts)
                neg_idx = np.flatnonzero(neg_counts)
                pos_resampled = resample_counts(
                    pos_counts[pos_idx], keys[pos_idx], n_replicates, poisson_table
                )
                neg_resampled = resample_counts(
                    neg_counts[neg_idx], ~keys[neg_idx], n_replicates, poisson_table
                )
                neg_cumsum = np.vstack([repaid, neg_resampled]).cumsum(axis=0)
                neg_below = neg_cumsum[np.searchsorted(neg_idx, pos_idx, "left")]
                neg_at_or_below = neg_cumsum[np.searchsorted(neg_idx, pos_idx, "right")]
                wins += (pos_resampled * ((neg_below + neg_at_or_below) / 2)).sum(
                    axis=0
                )
                defaults += pos_resampled.sum(axis=0)
                repaid = neg_cumsum[-1]
            sort_keys = chunk.select([*group_cols, "score"]).take(
                np.zeros(n_replicates + 1, np.int32)
            )
            replicate_ids = np.arange(n_replicates + 1, dtype=np.int32)
            yield pa.record_batch(
                [*sort_keys.columns, replicate_ids, defaults, repaid, wins],
                names=[*group_cols, "score", "replicate", "defaults", "repaid", "wins"],
            )

    return summarise
