"""Exact held-out AUC after each boosting iteration (stage) of models in training.

As in `operators.roc`, ties are merged first, each score range is sorted in its own task, and
cross-range pairs are derived from the range totals. Here each row has hundreds of scores, too many
to shuffle. However, over a span of iterations a row's score falls in only one or a few ranges, so
the row itself is encoded at one byte per feature and shuffled to each of them. Each range's task
recomputes the scores, holding one iteration in memory at a time. Rows that a model cannot
distinguish are deduplicated with counts, then sent sorted and compressed.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.models.blocks import Block, fold, unpack_blocks
from riskloom.models.statistics import Forest, Splits
from riskloom.runtime import parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These bound the compute cost and the memory use of a range, respectively.
SCORES_PER_RANGE = 1 << 26
ROWS_PER_RANGE = 1 << 18

_SAMPLES_PER_RANGE = 64
# Maximum ratio of the rows a range receives over a span to the rows it holds at a single stage.
_MAX_RANGE_SKEW = 4
_FIRST_SPAN = 4
_SPAN_GROWTH = 4
_LONGEST_SPAN = 256
# Trees repeat within a batch of iterations, so cache the leaf indices of the most recent ones.
_MAX_CACHED_TREES = 32
# Counts for this many rows plus one more block still fit in 16 bits.
_MAX_BUFFERED_ROWS = 60_000
_MAX_BUFFERED_BYTES = 1 << 24
_SCORING_BATCH_SIZE = 4096
# Codes use few distinct byte values, which Spark's default LZ4 codec does not exploit.
_CODEC = "zstd"

_RANGE_KEYS = ("watch", "span", "range_no")
_RANGE_ROWS_SCHEMA = (
    "watch int, span int, range_no int, n_rows int, codes binary, counts binary"
)
_RANGE_TOTALS_SCHEMA = (
    "watch int, range_no int, stage int, defaults double, repaid double, wins double"
)

# Ascending score range boundaries from -inf to +inf, indexed by eval spec, span and stage.
_Edges = Sequence[Sequence[np.ndarray]]


@dataclass(frozen=True)
class EvalSpec:
    """A model to evaluate on the `n_rows` of `part`, with `judged` iterations already evaluated."""

    forest: Forest
    judged: int
    part: int
    n_rows: int

    @cached_property
    def _splits(self) -> Splits:
        return Splits(self.forest.trees)

    @cached_property
    def _coded_trees(self) -> list[tuple[tuple[int, int], ...]]:
        """Each tree's splits in reverse, as (feature index in `codes`, code to exceed) pairs."""
        by_feature = enumerate(self._splits.thresholds)
        splits = [
            (feature, code) for feature, cuts in by_feature for code in range(len(cuts))
        ]
        return [
            tuple(splits[i] for i in tree[::-1])
            for tree in self._splits.places.tolist()
        ]

    @cached_property
    def code_type(self) -> np.dtype:
        """The dtype of one row's `codes` in the shuffle."""
        thresholds = self._splits.thresholds
        return np.dtype(
            (np.min_scalar_type(max(map(len, thresholds))), (len(thresholds),))
        )

    @cached_property
    def spans(self) -> list[range]:
        """Spans of unevaluated stages. Early spans are short as early trees change scores most."""
        bounds = [self.judged]
        n_trees = len(self.forest.trees)
        while (start := bounds[-1]) < n_trees:
            bounds.append(
                min(
                    max(_SPAN_GROWTH * start, _FIRST_SPAN),
                    start + _LONGEST_SPAN,
                    n_trees,
                )
            )
        return [range(*ends) for ends in pairwise(bounds)]

    def codes(self, block: Block) -> np.ndarray:
        """Encode each feature the model splits on as the number of thresholds each row exceeds."""
        by_feature = zip(
            map(block.column, self._splits.features), self._splits.thresholds
        )
        dtype = self.code_type.base
        return np.array(
            [(values > cuts[:, None]).sum(0, dtype) for values, cuts in by_feature]
        )

    def margins(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the margins of the encoded rows after each iteration, starting from the first."""
        margins, leaf_cache = np.zeros(codes.shape[1]), {}
        for tree, leaf_values in zip(self._coded_trees, self.forest.leaves):
            if tree not in leaf_cache:
                if len(leaf_cache) == _MAX_CACHED_TREES:
                    del leaf_cache[next(iter(leaf_cache))]
                leaf_indices = leaf_cache[tree] = np.zeros(len(margins), np.uint8)
                for feature, code in tree:
                    leaf_indices += leaf_indices + (codes[feature] > code).view(
                        np.uint8
                    )
            margins = margins + leaf_values.take(leaf_cache[tree])
            yield margins

    def scores(self, codes: np.ndarray, lengths: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the unevaluated `margins` as (stage, row) arrays, in spans of the given lengths."""
        margins = islice(self.margins(codes), self.judged, None)
        stage_dtype = np.dtype((np.float64, codes.shape[1:]))
        return (np.fromiter(margins, stage_dtype, length) for length in lengths)

    def n_ranges(self) -> int:
        """Return the number of ranges to partition a span's scores into."""
        n_scores = self.n_rows * max(map(len, self.spans))
        return math.ceil(max(n_scores / SCORES_PER_RANGE, self.n_rows / ROWS_PER_RANGE))


def _quantile_edges(scores: np.ndarray, n_ranges: int) -> np.ndarray:
    """Return the edges that partition each stage's scores into equal-frequency ranges."""
    quantiles = np.sort(scores)[:, np.arange(1, n_ranges) * scores.shape[1] // n_ranges]
    return np.pad(quantiles, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))


def _limit_range_skew(scores: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """Bisect a span until no range receives too many sampled rows, and return the sub-span edges.

    A task holds every row assigned to its range, and rows cross narrower ranges more often.
    """
    rows, _ = _merge_ties(scores, np.ones_like(scores[:1]))
    _, rows_by_range = _assign_ranges(scores, rows, edges)
    expected_rows = math.ceil(scores.shape[1] / (edges.shape[1] - 1))
    if max(map(len, rows_by_range)) <= _MAX_RANGE_SKEW * expected_rows:
        return [edges]
    halves = zip(np.array_split(scores, 2), np.array_split(edges, 2))
    return [span_edges for half in halves for span_edges in _limit_range_skew(*half)]


def _estimate_range_edges(
    blocks: DataFrame, n_tasks: int, watches: Sequence[EvalSpec]
) -> _Edges:
    """Estimate range edges from a row sample. They affect load balancing only, never results.

    Each stage has its own edges, so rows move between ranges by rank rather than by raw score.
    """
    range_counts = [spec.n_ranges() for spec in watches]

    def sample_codes(block: Block) -> dict[int, np.ndarray]:
        draws = np.random.default_rng(block.keys[:1].view(np.uint64)).random(
            len(block.keys)
        )
        masks = {
            spec_idx: draws < _SAMPLES_PER_RANGE * range_counts[spec_idx] / spec.n_rows
            for spec_idx, spec in enumerate(watches)
            if spec.part == block.part and range_counts[spec_idx] > 1
        }
        return {
            i: watches[i].codes(block)[:, mask]
            for i, mask in masks.items()
            if mask.any()
        }

    def compute_edges(spec_idx: int) -> list[np.ndarray]:
        spec = watches[spec_idx]
        if spec_idx not in samples:
            return [np.tile([-np.inf, np.inf], (len(span), 1)) for span in spec.spans]
        return [
            span_edges
            for scores in spec.scores(samples[spec_idx], map(len, spec.spans))
            for span_edges in _limit_range_skew(
                scores, _quantile_edges(scores, range_counts[spec_idx])
            )
        ]

    samples = (
        fold(blocks, n_tasks, sample_codes, partial(np.append, axis=1))
        if max(range_counts) > 1
        else {}
    )
    return list(map(compute_edges, range(len(watches))))


def _count_distinct_codes(
    buffer: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes of the buffered blocks, with default and repaid counts."""
    codes, labels = map(np.hstack, zip(*buffer))
    order = np.lexsort(codes)
    codes = codes.take(order, axis=1)
    labels = labels[order]
    starts = np.flatnonzero(
        np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0))
    )
    return codes.take(starts, axis=1), np.add.reduceat(
        [labels, 1 - labels], starts, axis=1
    )


def _aggregate_blocks(
    blocks: Iterator[Block], watches: Sequence[EvalSpec]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (spec index, distinct codes, label counts) for each bounded buffer of blocks."""
    row_bytes = sum(spec.code_type.itemsize for spec in watches)
    max_rows = min(_MAX_BUFFERED_ROWS, _MAX_BUFFERED_BYTES // row_bytes)
    buffers = defaultdict(list)
    for block in blocks:
        for spec_idx, spec in enumerate(watches):
            if spec.part != block.part:
                continue
            buffers[spec_idx].append((spec.codes(block), block.labels))
            if sum(len(labels) for _, labels in buffers[spec_idx]) >= max_rows:
                yield spec_idx, *_count_distinct_codes(buffers.pop(spec_idx))
    yield from (
        (spec_idx, *_count_distinct_codes(buffer))
        for spec_idx, buffer in buffers.items()
    )


def _merge_ties(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows that tie at every stage, returning canonical row indices and summed counts."""
    _, first_indices, inverse = np.unique(
        scores[-1], return_index=True, return_inverse=True
    )
    canonical = first_indices[inverse]
    all_rows = np.arange(len(inverse))
    tied = np.flatnonzero(canonical != all_rows)
    mismatched = tied[
        (scores.take(tied, axis=1) != scores.take(canonical[tied], axis=1)).any(axis=0)
    ]
    canonical[mismatched] = mismatched
    rows = np.flatnonzero(canonical == all_rows)
    return rows, np.array(
        [np.bincount(canonical, weights)[rows] for weights in counts], np.uint16
    )


def _assign_ranges(
    scores: np.ndarray, rows: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the ranges that the rows' scores fall in, and each range's indices into `rows`."""
    min_range = edges.max(axis=0)[1:].searchsorted(scores.min(axis=0)[rows])
    max_range = edges.min(axis=0)[1:].searchsorted(scores.max(axis=0)[rows])
    stable = np.flatnonzero(min_range == max_range)
    ambiguous = np.flatnonzero(min_range < max_range)
    by_stage = zip(edges[:, 1:], scores.take(rows[ambiguous], axis=1))
    stage_ranges = np.array(
        [ends.searchsorted(values) for ends, values in by_stage], np.int32
    )
    stages, changed = np.nonzero(np.diff(stage_ranges, axis=0, prepend=np.int32(-1)))
    transition_keys = (
        stage_ranges[stages, changed].astype(np.int64) * len(rows) + ambiguous[changed]
    )
    keys = np.sort(np.append(min_range[stable] * len(rows) + stable, transition_keys))
    range_ids, row_indices = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(rows))
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    return range_ids[starts], np.split(row_indices, starts[1:])


def _compress_array(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), _CODEC, asbytes=True)


def _decompress_column(table: pa.Table, column: str, kind: np.dtype) -> np.ndarray:
    """Decompress and concatenate a column's `_compress_array` chunks. `kind` is one row's dtype."""
    cells = zip(table[column], table["n_rows"].to_pylist())
    chunks = (
        pa.decompress(cell.as_buffer(), n * kind.itemsize, _CODEC) for cell, n in cells
    )
    return np.hstack(
        [np.frombuffer(chunk, kind.base).reshape(*kind.shape, -1) for chunk in chunks]
    )


def _partition_rows_by_range(
    batches: Iterator[pa.RecordBatch], watches: Sequence[EvalSpec], edges: _Edges
) -> Iterator[pa.RecordBatch]:
    for spec_idx, codes, counts in _aggregate_blocks(unpack_blocks(batches), watches):
        rows_by_range, counts_by_range = defaultdict(list), defaultdict(list)
        for start in range(0, codes.shape[1], _SCORING_BATCH_SIZE):
            batch_slice = slice(start, start + _SCORING_BATCH_SIZE)
            by_span = watches[spec_idx].scores(
                codes[:, batch_slice], map(len, edges[spec_idx])
            )
            for span, scores in enumerate(by_span):
                rows, merged_counts = _merge_ties(scores, counts[:, batch_slice])
                for range_no, indices in zip(
                    *_assign_ranges(scores, rows, edges[spec_idx][span])
                ):
                    rows_by_range[span, range_no].append(
                        (start + rows[indices]).astype(np.uint16)
                    )
                    counts_by_range[span, range_no].append(
                        merged_counts.take(indices, axis=1)
                    )
        row_indices = list(map(np.hstack, rows_by_range.values()))
        yield pa.record_batch(
            {
                "watch": np.full(len(row_indices), spec_idx, np.int32),
                "span": np.array([span for span, _ in rows_by_range], np.int32),
                "range_no": np.array(
                    [range_no for _, range_no in rows_by_range], np.int32
                ),
                "n_rows": np.array(list(map(len, row_indices)), np.int32),
                "codes": [
                    _compress_array(codes.take(rows, axis=1)) for rows in row_indices
                ],
                "counts": [
                    _compress_array(np.hstack(chunks))
                    for chunks in counts_by_range.values()
                ],
            }
        )


def _sorted_cumulative_counts(
    scores: np.ndarray, counts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted scores in the interval `(ends[0], ends[1]]` and their cumulative counts.

    Counts must be either all 1 or all greater than 1. Unit counts do not need to be reordered.
    """
    if len(counts) and counts[0] > 1:
        order = scores.argsort()
        scores = scores[order]
        cum_counts = np.append(0, counts[order].cumsum(dtype=np.int64))
    else:
        scores, cum_counts = np.sort(scores), np.arange(len(scores) + 1)
    start, stop = scores.searchsorted(ends, "right")
    return scores[start:stop], cum_counts[start : stop + 1]


def _mann_whitney_u(
    defaults: tuple[np.ndarray, np.ndarray], repaid: tuple[np.ndarray, np.ndarray]
) -> float:
    """Count the pairs in which a default outscores a repaid loan, with ties counting as half.

    Both arguments are results of `_sorted_cumulative_counts`.
    """
    (pos_scores, pos_cumsum), (neg_scores, neg_cumsum) = defaults, repaid
    if not len(neg_scores):
        return 0.0
    left = neg_scores.searchsorted(pos_scores)
    right = left.copy()
    tied = neg_scores.take(left, mode="clip") == pos_scores
    right[tied] = neg_scores.searchsorted(pos_scores[tied], "right")
    return np.diff(pos_cumsum) @ (
        (neg_cumsum[left] + neg_cumsum[right]) / 2 - neg_cumsum[0]
    )


def _compute_range_totals(
    table: pa.Table, watches: Sequence[EvalSpec], edges: _Edges
) -> pa.Table:
    """Compute one range's label counts and Mann-Whitney U statistic (`wins`) at each stage."""
    spec_idx, span, range_no = (table[name][0].as_py() for name in _RANGE_KEYS)
    spec = watches[spec_idx]
    stage_bounds = edges[spec_idx][span][:, range_no : range_no + 2]
    first_stage = spec.judged + sum(map(len, edges[spec_idx][:span]))
    stages = range(first_stage, first_stage + len(stage_bounds))
    codes = _decompress_column(table, "codes", spec.code_type)
    label_counts = _decompress_column(table, "counts", np.dtype((np.uint16, (2,))))
    # Four groups: single and merged defaults, then single and merged repaid loans.
    groups = [
        (weights, np.flatnonzero(mask))
        for weights in label_counts
        for mask in (weights == 1, weights > 1)
    ]
    codes = codes.take(np.concatenate([rows for _, rows in groups]), axis=1)
    counts = [weights[rows] for weights, rows in groups]
    slices = [slice(*bounds) for bounds in pairwise(np.cumsum([0, *map(len, counts)]))]
    totals = []
    for ends, scores in zip(
        stage_bounds, islice(spec.margins(codes), stages.start, None)
    ):
        runs = [
            _sorted_cumulative_counts(scores[rows], weights, ends)
            for rows, weights in zip(slices, counts)
        ]
        sizes = [cum_counts[-1] - cum_counts[0] for _, cum_counts in runs]
        u_statistic = sum(
            _mann_whitney_u(*pair) for pair in product(runs[:2], runs[2:])
        )
        totals.append((sum(sizes[:2]), sum(sizes[2:]), u_statistic))
    keys = {
        name: pa.repeat(table[name][0], len(stages)) for name in ("watch", "range_no")
    }
    sums = dict(zip(("defaults", "repaid", "wins"), np.array(totals, np.float64).T))
    return pa.table({**keys, "stage": np.array(stages, np.int32), **sums})


def compute_staged_aucs(
    blocks: DataFrame, n_tasks: int, watches: Sequence[EvalSpec]
) -> list[np.ndarray]:
    """Return each spec's AUC at every unevaluated iteration. Its part must contain both classes."""
    edges = _estimate_range_edges(blocks, n_tasks, watches)
    totals = (
        blocks.mapInArrow(
            partial(_partition_rows_by_range, watches=watches, edges=edges),
            _RANGE_ROWS_SCHEMA,
        )
        # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
        .repartition(parallelism(blocks.sparkSession), *_RANGE_KEYS)
        .groupBy(*_RANGE_KEYS)
        .applyInArrow(
            lambda table: _compute_range_totals(table, watches, edges),
            _RANGE_TOTALS_SCHEMA,
        )
    )
    cum_repaid = F.sum("repaid").over(
        Window.partitionBy("watch", "stage").orderBy("range_no")
    )
    aucs = (
        totals.withColumn(
            "wins", col("wins") + col("defaults") * (cum_repaid - col("repaid"))
        )
        .groupBy("watch", "stage")
        .agg((F.sum("wins") / (F.sum("defaults") * F.sum("repaid"))).alias("auc"))
        .toArrow()
        .sort_by([("watch", "ascending"), ("stage", "ascending")])
    )
    return np.split(aucs["auc"].to_numpy(), np.flatnonzero(np.diff(aucs["watch"])) + 1)
