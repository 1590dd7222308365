"""Per-block statistics for gradient boosting. Results are bounded in size and merge across blocks."""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

from riskloom.models.blocks import Block

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a block to one array per applicable request, keyed by request index.
BlockAggregator = Callable[[Block], dict[int, np.ndarray]]

# A split checks whether a feature exceeds a threshold. The no-op split is always false.
SPLIT_DTYPE = np.dtype([("feature", np.int64), ("threshold", np.float64)])
NOOP_SPLIT = np.array((0, np.inf), SPLIT_DTYPE)

_SAMPLED_CELL_DTYPE = np.dtype(
    [("feature", np.int32), ("key", np.int64), ("value", np.float64)]
)
_SAMPLES_PER_FEATURE = 512

# Gradients and Hessians are quantised to this step so their sums are exact and order-independent.
_QUANTISATION_STEP = 2.0**-14

# At one bit per split, a bundle's leaf index fits in one byte.
_SPLITS_PER_BUNDLE = 8


def _limit_samples_per_feature(samples: np.ndarray) -> np.ndarray:
    samples = samples[np.lexsort((samples["key"], samples["feature"]))]
    features = np.ascontiguousarray(samples["feature"])
    return samples[
        np.arange(len(samples)) - features.searchsorted(features) < _SAMPLES_PER_FEATURE
    ]


def profile(block: Block) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return label counts and a sample of each feature's non-zero values, keyed by part."""
    ranks = block.keys.argsort().argsort().astype(np.uint16)
    per_feature = [
        start
        + ranks.take(block.rows[start:end]).argsort(stable=True)[:_SAMPLES_PER_FEATURE]
        for start, end in pairwise(block.bounds)
    ]
    indices = np.concatenate(per_feature)
    samples = np.empty(len(indices), _SAMPLED_CELL_DTYPE)
    samples["feature"] = np.repeat(
        np.arange(len(per_feature)), list(map(len, per_feature))
    )
    samples["key"], samples["value"] = (
        block.keys[block.rows[indices]],
        block.values[indices],
    )
    return {block.part: (np.bincount(block.labels, minlength=2), samples)}


def merge_profiles(
    *profiles: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge profiles by summing their label counts and capping the combined feature samples."""
    label_counts, samples = zip(*profiles)
    return sum(label_counts), _limit_samples_per_feature(np.concatenate(samples))


def bin_edges(samples: np.ndarray, n_features: int, n_bins: int) -> np.ndarray:
    """Return each feature's bin edges (quantiles and both sides of zero), padded with infinity."""
    edges = np.full((n_features, n_bins + 2), np.inf)
    bounds = samples["feature"].searchsorted(np.arange(1, n_features))
    for feature_edges, values in zip(edges, np.split(samples["value"], bounds)):
        thresholds = np.unique(values)
        if len(thresholds) > n_bins:
            thresholds = np.sort(values)[
                np.arange(1, n_bins + 1) * len(values) // (n_bins + 1)
            ]
        thresholds = np.unique([*thresholds, *np.sort(values[values < 0])[-1:], 0.0])
        feature_edges[: len(thresholds)] = thresholds
    return edges


def _bin_bounds(block: Block, edges: np.ndarray) -> np.ndarray:
    """Return each feature bin's start offset in the block's values, plus the final end offset."""
    by_feature = zip(edges, pairwise(block.bounds.tolist()))
    offsets = [
        block.values[start:end].searchsorted(cuts, "right")
        for cuts, (start, end) in by_feature
    ]
    return np.append(
        0, np.column_stack([offsets + block.bounds[:-1, None], block.bounds[1:]])
    )


def compute_leaf_indices(
    split_masks: np.ndarray, split_indices: np.ndarray
) -> np.ndarray:
    """Return leaf indices by tree and row, given each tree's indices into `split_masks`."""
    leaf_indices = np.zeros((len(split_indices), split_masks.shape[1]), np.uint8)
    for level_splits in split_indices.T[::-1]:
        leaf_indices += leaf_indices
        leaf_indices += split_masks.view(np.uint8)[level_splits]
    return leaf_indices


class Splits:
    """Tree splits, deduplicated and sorted by feature and threshold so each is evaluated once."""

    def __init__(self, trees: np.ndarray) -> None:
        all_splits = trees.ravel().tolist()
        split_to_index = {
            split: index for index, split in enumerate(sorted(set(all_splits)))
        }
        unique_splits = np.array(list(split_to_index), SPLIT_DTYPE)
        self.places = np.reshape(
            [split_to_index[split] for split in all_splits], trees.shape
        )
        self.features, starts = np.unique(unique_splits["feature"], return_index=True)
        self.thresholds = np.split(unique_splits["threshold"], starts[1:])

    def passed(self, block: Block) -> np.ndarray:
        """Return a boolean mask per split, marking the rows that exceed its threshold."""
        by_feature = zip(map(block.column, self.features), self.thresholds)
        return np.concatenate(
            [values > thresholds[:, None] for values, thresholds in by_feature]
        )

    def leaves(self, block: Block) -> np.ndarray:
        """Return the leaf index of every row in each tree."""
        return compute_leaf_indices(self.passed(block), self.places)


def _bundle_trees(
    split_indices: np.ndarray, leaf_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split indices and leaf values of fewer, deeper trees with the same margins."""
    trees, inverse = np.unique(split_indices, axis=0, return_inverse=True)
    leaf_sums = np.zeros((len(trees), leaf_values.shape[1]))
    np.add.at(leaf_sums, inverse.ravel(), leaf_values)
    bundles, starts, slots = [], [], []
    for tree_idx, tree in enumerate(trees.tolist()):
        if not bundles or len({*bundles[-1], *tree}) > _SPLITS_PER_BUNDLE:
            bundles.append({})
            starts.append(tree_idx)
        slots.append(
            [bundles[-1].setdefault(split, len(bundles[-1])) for split in tree]
        )
    split_bits = (
        np.arange(1 << _SPLITS_PER_BUNDLE) >> np.arange(_SPLITS_PER_BUNDLE)[:, None] & 1
    )
    values = np.take_along_axis(
        leaf_sums, compute_leaf_indices(split_bits > 0, np.array(slots)), axis=1
    )
    padded = [
        [*splits, *[0] * (_SPLITS_PER_BUNDLE - len(splits))] for splits in bundles
    ]
    return np.array(padded), np.add.reduceat(values, starts)


@dataclass(frozen=True)
class Forest:
    """A partially trained ensemble. The first tree's leaf values include the `prior` log-odds."""

    prior: float
    trees: np.ndarray
    leaves: np.ndarray

    @cached_property
    def _bundles(self) -> tuple[Splits, np.ndarray, np.ndarray]:
        splits = Splits(self.trees)
        return splits, *_bundle_trees(splits.places, self.leaves)

    def margins(self, block: Block) -> np.ndarray:
        """Return each row's raw margin, the sum of its leaf values over all trees."""
        if not len(self.trees):
            return np.full(len(block.labels), self.prior)
        splits, split_indices, leaf_values = self._bundles
        margins = np.zeros(len(block.labels))
        for values, indices in zip(
            leaf_values, compute_leaf_indices(splits.passed(block), split_indices)
        ):
            margins += values.take(indices)
        return margins

    def slopes(self, block: Block) -> np.ndarray:
        """Return each row's log-loss gradient and Hessian w.r.t. its margin, in quantised units."""
        prob = 0.5 + 0.5 * np.tanh(self.margins(block) / 2)
        derivatives = [
            prob - block.labels,
            np.maximum(prob * (1 - prob), _QUANTISATION_STEP),
        ]
        return np.rint(np.divide(derivatives, _QUANTISATION_STEP)).astype(np.int64)


@dataclass(frozen=True)
class StatsRequest:
    """A model's training parts, feature count and forest, and the trees to compute stats for."""

    fitted: frozenset[int]
    n_features: int
    forest: Forest
    trees: np.ndarray

    @cached_property
    def _splits(self) -> Splits:
        return Splits(self.trees)

    def members(self, block: Block) -> np.ndarray:
        """Return a row membership mask for each leaf of each tree."""
        leaf_indices = np.arange(1 << self.trees.shape[1], dtype=np.uint8)[:, None]
        return self._splits.leaves(block)[:, None] == leaf_indices


def _compute_block_histograms(
    block: Block, request: StatsRequest, edges: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    n_features = len(edges)
    n_bins = edges.shape[1] + 1
    nonempty_bins = np.flatnonzero(np.diff(bounds[: n_features * n_bins + 1]))
    starts = bounds[nonempty_bins]
    rows = block.rows[: block.bounds[n_features]].astype(np.intp)
    zero_bins = np.arange(n_features) * n_bins + (edges < 0).sum(axis=1)

    def build_histogram(weights: np.ndarray) -> np.ndarray:
        bins = np.zeros(n_features * n_bins, np.int64)
        bins[nonempty_bins] = np.add.reduceat(weights.take(rows), starts)
        bins[zero_bins] += weights.sum() - bins.reshape(n_features, n_bins).sum(axis=1)
        return bins

    # Pack both into one integer. The Hessian is positive, so it never borrows from the gradient.
    grad, hess = request.forest.slopes(block)
    packed = (grad << 32) + hess
    membership = request.members(block)
    root_hist = build_histogram(packed)
    sums = np.empty((2, *membership.shape[:2], len(root_hist)))
    for tree, leaf_masks in enumerate(membership):
        other_hists = [
            build_histogram(packed * mask) if mask.any() else 0
            for mask in leaf_masks[1:]
        ]
        for leaf, bins in enumerate([root_hist - sum(other_hists), *other_hists]):
            sums[0, tree, leaf], sums[1, tree, leaf] = bins >> 32, bins & 0xFFFFFFFF
            sums[:, tree, leaf] *= _QUANTISATION_STEP
    return sums.reshape(*sums.shape[:3], n_features, n_bins)


def _compute_block_moments(block: Block, request: StatsRequest) -> np.ndarray:
    # float32 is exact up to 2**24 quantised units. Only gradient sums can exceed that limit.
    grad, hess = request.forest.slopes(block)
    membership = request.members(block).reshape(-1, len(grad)).astype(np.float32)
    grad_high, grad_low = (
        membership @ bits.astype(np.float32) for bits in (grad >> 8, grad & 255)
    )
    leaf_hessian = (membership * hess.astype(np.float32)) @ membership.T
    return (
        np.vstack([grad_high.astype(np.float64) * 256 + grad_low, leaf_hessian])
        * _QUANTISATION_STEP
    )


def split_histograms(
    requests: Sequence[StatsRequest], edges: Mapping[frozenset[int], np.ndarray]
) -> BlockAggregator:
    """Return an aggregator that sums gradients and Hessians by tree, leaf, feature and bin.

    Models trained on the same parts share `edges`.
    """

    def aggregate(block: Block) -> dict[int, np.ndarray]:
        training_sets = {
            request.fitted for request in requests if block.part in request.fitted
        }
        bounds = {parts: _bin_bounds(block, edges[parts]) for parts in training_sets}
        return {
            i: _compute_block_histograms(
                block,
                request,
                edges[request.fitted][: request.n_features],
                bounds[request.fitted],
            )
            for i, request in enumerate(requests)
            if request.fitted in training_sets
        }

    return aggregate


def leaf_moments(requests: Sequence[StatsRequest]) -> BlockAggregator:
    """Return an aggregator that stacks the gradient row on the joint Hessian of all tree leaves."""
    return lambda block: {
        i: _compute_block_moments(block, request)
        for i, request in enumerate(requests)
        if block.part in request.fitted
    }
