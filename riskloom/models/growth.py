"""Select a model's trees from statistics aggregated over all its training rows.

Data passes dominate the cost, so boosting iterations run in batches, with two passes per batch.
The first extends a few base trees (the trailing splits of earlier trees) with the best split on
each feature and keeps the most promising as candidates. The second computes the joint gradient and
Hessian of the loss over all candidate leaves. Boosting on this quadratic approximation needs no
data access: pick the best candidate, add a Newton step with shrinkage, update the gradient, repeat.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.models.ensemble import Tree, TreeEnsemble
from riskloom.models.statistics import NOOP_SPLIT, SPLIT_DTYPE, Forest
from riskloom.settings import Settings

_STEMS = 4
_CANDIDATES = 32
# Batches start small: early trees shift the margins so much that the approximation degrades fast.
_FIRST_SPURT, _LONGEST_SPURT = 8, 64


class FitResult(NamedTuple):
    """A fitted model and each feature's share of its total gain."""

    model: TreeEnsemble
    importances: dict[str, float]

    def ranking(self, limit: int) -> list[tuple[str, float]]:
        """Return the top `limit` features with non-zero importance, breaking ties by name."""
        used_features = [
            (name, share) for name, share in self.importances.items() if share > 0
        ]
        return sorted(used_features, key=lambda item: (-item[1], item[0]))[:limit]


class BoostingState:
    """The training state of one model. `edges` holds each feature's candidate split thresholds."""

    def __init__(self, prior: float, edges: np.ndarray, settings: Settings) -> None:
        self._boosting = settings.boosting
        self._random = np.random.default_rng(abs(settings.seed))
        self._leaf_sums: list[np.ndarray] = []
        self._idle_tree = np.full((1, self._boosting.depth), NOOP_SPLIT)
        self.edges = edges
        self.forest = Forest(
            prior, self._idle_tree[:0], np.empty((0, 1 << self._boosting.depth))
        )

    def __len__(self) -> int:
        return len(self.forest.trees)

    def stems(self) -> np.ndarray:
        """Sample the next batch's base trees. The first is a no-op, to try each feature alone."""
        sampled_trees = self._random.choice(
            self.forest.trees if len(self) else self._idle_tree, _STEMS
        )
        return np.concatenate([self._idle_tree, sampled_trees])[:, 1:]

    def candidates(self, base_trees: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Select the best extensions of the base trees, diversified by feature and threshold.

        Trees with similar splits would quickly exhaust each other's gain, so each sampled base tree
        searches its own threshold range, and additional trees on a feature are down-weighted.
        """
        left_sums = histograms.cumsum(axis=-1)
        totals = left_sums[..., -1:]
        gains = (
            self._gain(*left_sums)
            + self._gain(*(totals - left_sums))
            - self._gain(*totals)
        ).sum(axis=1)
        range_ids = (
            np.arange(gains.shape[-1])
            * _STEMS
            // (self.edges < np.inf).sum(axis=1)[:, None]
        )
        gains[1:] *= range_ids == np.arange(_STEMS)[:, None, None]
        best_bins = gains.argmax(axis=-1)
        best_gains = gains.max(axis=-1)
        ranks = (-best_gains).argsort(axis=0, stable=True).argsort(axis=0)
        order = (-best_gains / (1 + ranks)).argsort(axis=None, stable=True)
        base_ids, feature_ids = np.unravel_index(
            order[best_gains.ravel()[order] > 0][:_CANDIDATES], best_gains.shape
        )
        splits = np.empty(len(base_ids), SPLIT_DTYPE)
        splits["feature"], splits["threshold"] = (
            feature_ids,
            self.edges[feature_ids, best_bins[base_ids, feature_ids]],
        )
        return (
            np.column_stack([base_trees[base_ids], splits])
            if len(splits)
            else self._idle_tree
        )

    def add_spurt(self, candidates: np.ndarray, moments: np.ndarray) -> None:
        """Run one batch of boosting iterations using the candidates' `leaf_moments`."""
        gradient = moments[0].reshape(len(candidates), -1).copy()
        hessian_diag = moments[1:].diagonal().reshape(gradient.shape)
        hessian = moments[1:].reshape(*gradient.shape, -1)
        selected, leaves = [], []
        for _ in range(min(max(2 * len(self), _FIRST_SPURT), _LONGEST_SPURT)):
            best = self._gain(gradient, hessian_diag).sum(axis=1).argmax()
            step = (
                -self._boosting.step_size
                * gradient[best]
                / (hessian_diag[best] + self._boosting.l2)
            )
            self._leaf_sums.append(np.array([gradient[best], hessian_diag[best]]))
            gradient += (step @ hessian[best]).reshape(gradient.shape)
            selected.append(best)
            leaves.append(step)
        if not len(self):
            leaves[0] += self.forest.prior
        trees = np.concatenate([self.forest.trees, candidates[selected]])
        self.forest = Forest(
            self.forest.prior, trees, np.vstack([self.forest.leaves, *leaves])
        )

    def result(self, features: Sequence[str], n_iterations: int) -> FitResult:
        """Return the model and its feature importances after `n_iterations` iterations."""
        trees = self.forest.trees[:n_iterations]
        feature_names = tuple(features[: len(self.edges)])
        leaf_sums = np.stack(self._leaf_sums[:n_iterations], axis=1)
        # Compute each tree's gain at every depth, then credit each split with its incremental gain.
        gains_by_level = [
            self._gain(
                *leaf_sums.reshape(2, len(trees), -1, 1 << level).sum(axis=2)
            ).sum(axis=1)
            for level in range(trees.shape[1] + 1)
        ]
        split_gains = np.diff(gains_by_level, axis=0).clip(min=0).T * (
            trees != NOOP_SPLIT
        )
        gains = np.bincount(
            trees["feature"].ravel(), split_gains.ravel(), len(feature_names)
        )
        exported = (
            _export_tree(*tree, feature_names)
            for tree in zip(trees.tolist(), self.forest.leaves.tolist())
        )
        model = TreeEnsemble(feature_names, tuple((tree,) for tree in exported))
        return FitResult(
            model, dict(zip(feature_names, (gains / (gains.sum() or 1)).tolist()))
        )

    def _gain(self, gradient: np.ndarray, hessian_diag: np.ndarray) -> np.ndarray:
        return gradient * gradient / (hessian_diag + self._boosting.l2)


def _export_tree(
    splits: list[tuple[int, float]], leaves: list[float], feature_names: Sequence[str]
) -> Tree:
    """Build a `Tree`, pruning no-op splits and their unreachable leaves."""
    noop_mask = sum(
        1 << level for level, (_, threshold) in enumerate(splits) if threshold == np.inf
    )
    active_splits = [
        split for level, split in enumerate(splits) if not noop_mask >> level & 1
    ]
    return Tree(
        tuple(feature_names[feature] for feature, _ in active_splits),
        tuple(threshold for _, threshold in active_splits),
        tuple(value for leaf, value in enumerate(leaves) if not leaf & noop_mask),
    )
