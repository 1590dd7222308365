"""Test boosting statistics on packed blocks against reference sums over the raw rows."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models import blocks, statistics

ALL = frozenset({0})


def pack_blocks(features, labels, rows_per_batch=10_000) -> list[pa.RecordBatch]:
    keys = np.random.default_rng(0).permutation(len(labels))
    table = pa.table(
        {"part": 0 * labels, "label": labels, "key": keys, "features": list(features)}
    )
    return list(
        blocks._pack_batches(table.to_batches(rows_per_batch), features.shape[1])
    )


def make_examples(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features (two continuous, one discrete, one sparse binary, one all-zero) and labels."""
    rng = np.random.default_rng(1)
    a, b, c, d = rng.normal(size=(4, n_rows))
    return np.column_stack([a, b, c.round(), d > 2, 0 * a]), (a + d > 1).astype(
        np.int32
    )


def make_forest(n_trees: int, depth: int = 2, prior: float = -1.0) -> statistics.Forest:
    rng = np.random.default_rng(n_trees)
    trees = np.empty((n_trees, depth), statistics.SPLIT_DTYPE)
    trees["feature"] = rng.integers(0, 5, trees.shape)
    trees["threshold"] = rng.integers(-8, 8, trees.shape) / 4
    leaves = rng.normal(size=(n_trees, 1 << depth)) / np.arange(1, n_trees + 1)[:, None]
    leaves[:1] += prior
    return statistics.Forest(prior, trees, leaves)


def reference_leaf_indices(trees, features) -> np.ndarray:
    split_bits = features[:, trees["feature"]] > trees["threshold"]
    return (split_bits << np.arange(trees.shape[1])).sum(axis=2).T


def reference_staged_margins(forest, features) -> np.ndarray:
    return np.take_along_axis(
        forest.leaves, reference_leaf_indices(forest.trees, features), 1
    ).cumsum(axis=0)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_blocks_are_filled_across_small_batches():
    unpacked_blocks = blocks.unpack_blocks(
        pack_blocks(*make_examples(5000), rows_per_batch=300)
    )
    assert [len(block.labels) for block in unpacked_blocks] == [4096, 904]


@pytest.mark.parametrize("depth, prior", [(1, 0.0), (2, -1.0), (2, 6.0), (6, -1.0)])
def test_full_block_moments_and_histograms_are_exact(depth, prior):
    features, labels = make_examples(4096)
    (block,) = blocks.unpack_blocks(pack_blocks(features, labels))
    forest = make_forest(50, depth, prior)
    trees = make_forest(3, depth).trees
    probabilities = 1 / (1 + np.exp(-reference_staged_margins(forest, features)[-1]))
    derivatives = np.array(
        [
            probabilities - labels,
            np.maximum(probabilities * (1 - probabilities), 2**-14),
        ]
    )
    gradients, hessians = quantised = np.rint(derivatives * 2**14) / 2**14
    leaf_masks = (
        reference_leaf_indices(trees, features)[:, None]
        == np.arange(1 << depth)[:, None]
    )
    leaf_masks = leaf_masks.reshape(-1, len(labels))
    requests = [statistics.StatsRequest(ALL, 5, forest, trees)]
    moments = statistics.leaf_moments(requests)(block)[0]
    assert np.array_equal(
        moments,
        np.vstack([leaf_masks @ gradients, (leaf_masks * hessians) @ leaf_masks.T]),
    )

    edges = statistics.bin_edges(statistics.profile(block)[0][1], 5, 8)
    bins = [
        feature_edges.searchsorted(column)
        for feature_edges, column in zip(edges, features.T)
    ]
    expected = [
        np.bincount(bin_ids, weights * mask, 11)
        for weights, mask, bin_ids in product(quantised, leaf_masks, bins)
    ]
    histograms = statistics.split_histograms(requests, {ALL: edges})(block)[0]
    assert np.array_equal(histograms.reshape(-1, 11), expected)


def test_gradient_pass_uses_under_two_bytes_per_tree_per_row():
    (block,) = blocks.unpack_blocks(pack_blocks(*make_examples(4096)))
    forest = make_forest(1000)
    assert measure_peak_bytes(lambda: forest.slopes(block)) < 2 * 1000 * 4096
