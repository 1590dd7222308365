"""Tests for per-iteration holdout AUC: exactness, shuffle size and memory usage."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models import watching
from tests.support import pairwise_auc
from tests.test_blocks import (
    make_examples,
    pack_blocks,
    measure_peak_bytes,
    reference_staged_margins,
    make_forest,
)


def judged(spark, features, labels, watches) -> list[np.ndarray]:
    batches = [
        batch
        for start in range(3)
        for batch in pack_blocks(features[start::3], labels[start::3])
    ]
    return watching.compute_staged_aucs(
        spark.createDataFrame(pa.Table.from_batches(batches)), 3, watches
    )


@pytest.fixture
def dealing(spark, monkeypatch):
    """Return a function that computes staged AUCs and captures the map step before the shuffle.

    Calling the captured step reruns it locally and returns its output size in bytes.
    """
    dataframe_cls, kernels = type(spark.range(0)), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, kernel, schema):
        kernels.append(kernel)
        return original_map_in_arrow(df, kernel, schema)

    def capture_map_step(features, labels, watches):
        judged(spark, features, labels, watches)
        batches = pack_blocks(features, labels)
        kernel = kernels[-1]
        return lambda: sum(batch.nbytes for batch in kernel(batches))

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return capture_map_step


def test_rows_that_move_between_ranges_are_counted_once_per_stage(spark, monkeypatch):
    monkeypatch.setattr(watching, "SCORES_PER_RANGE", 20_000)
    features, labels = make_examples(600)
    features[:150] = features[150]
    forest = make_forest(330)
    watches = [
        watching.EvalSpec(forest, start_iteration, 0, 600)
        for start_iteration in (0, 70)
    ]
    expected = [
        pairwise_auc(margins, labels)
        for margins in reference_staged_margins(forest, features)
    ]
    all_aucs, resumed_aucs = judged(spark, features, labels, watches)
    assert all_aucs.tolist() == expected and resumed_aucs.tolist() == expected[70:]


def test_shuffles_less_than_one_byte_per_score(dealing):
    map_step = dealing(
        *make_examples(4000), [watching.EvalSpec(make_forest(216), 0, 0, 4000)]
    )
    assert map_step() < 4000 * 216


def test_shuffle_bytes_per_row_per_model_are_bounded(dealing):
    watches = [
        watching.EvalSpec(make_forest(400 + model_index), 216, 0, 4000)
        for model_index in range(9)
    ]
    assert dealing(*make_examples(4000), watches)() < 9 * 4000 * 12


def test_shuffle_size_does_not_grow_with_iterations_per_span(dealing):
    short_span_bytes, long_span_bytes = (
        dealing(
            *make_examples(4000),
            [watching.EvalSpec(make_forest(600), start_iteration, 0, 4000)],
        )()
        for start_iteration in (590, 400)
    )
    assert long_span_bytes <= short_span_bytes


def test_task_does_not_materialize_scores_for_all_iterations(dealing):
    map_step = dealing(
        *make_examples(4096), [watching.EvalSpec(make_forest(1000), 0, 0, 4096)]
    )
    assert measure_peak_bytes(map_step) < 8 * 1000 * 4096


def test_single_feature_model_deduplicates_rows_across_blocks(dealing):
    forest = make_forest(300)
    forest.trees["feature"] = 0
    small_shuffle_bytes, large_shuffle_bytes = (
        dealing(*make_examples(n_rows), [watching.EvalSpec(forest, 216, 0, n_rows)])()
        for n_rows in (4000, 56_000)
    )
    assert large_shuffle_bytes < 2 * small_shuffle_bytes


def test_shuffles_less_than_one_byte_per_row(dealing):
    map_step = dealing(
        *make_examples(50_000), [watching.EvalSpec(make_forest(300), 216, 0, 50_000)]
    )
    assert map_step() < 50_000


def test_duplicate_rows_exceeding_pool_capacity_are_all_counted(spark):
    features, labels = make_examples(50)
    repeats = np.append(150_000, np.ones(49, int))
    forest = make_forest(6)
    batches = pack_blocks(features.repeat(repeats, axis=0), labels.repeat(repeats))
    blocks_df = spark.createDataFrame(pa.Table.from_batches(batches)).coalesce(1)
    (aucs,) = watching.compute_staged_aucs(
        blocks_df, 1, [watching.EvalSpec(forest, 0, 0, repeats.sum())]
    )
    staged_margins = reference_staged_margins(forest, features).repeat(repeats, axis=1)
    assert aucs.tolist() == [
        pairwise_auc(margins, labels.repeat(repeats)) for margins in staged_margins
    ]


def test_uniform_score_drift_does_not_inflate_shuffle_size(dealing, monkeypatch):
    monkeypatch.setattr(watching, "ROWS_PER_RANGE", 250)
    baseline_forest = make_forest(400)
    drifting_forest = make_forest(400)
    drifting_forest.leaves[216:] += 1 / 64
    baseline_bytes, drifting_bytes = (
        dealing(*make_examples(4000), [watching.EvalSpec(forest, 216, 0, 4000)])()
        for forest in (baseline_forest, drifting_forest)
    )
    assert drifting_bytes < 1.1 * baseline_bytes


def test_auc_is_exact_for_large_pool_of_distinct_rows_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(watching, "ROWS_PER_RANGE", 1000)
    features = np.random.default_rng(2).normal(size=(15_000, 5))
    labels = (features.sum(axis=1) > 5.5).astype(np.int32)
    forest = make_forest(80)
    (aucs,) = judged(
        spark, features, labels, [watching.EvalSpec(forest, 0, 0, len(labels))]
    )
    assert aucs.tolist() == [
        pairwise_auc(margins, labels)
        for margins in reference_staged_margins(forest, features)
    ]


def test_rows_per_range_stay_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(watching, "ROWS_PER_RANGE", 250)
    for n_rows in (4000, 16_000):
        features = np.random.default_rng(2).normal(size=(n_rows, 5))
        batches = pack_blocks(features, (features[:, 0] > 1).astype(np.int32))
        blocks_df = spark.createDataFrame(pa.Table.from_batches(batches))
        watches = [watching.EvalSpec(make_forest(256), 16, 0, n_rows)]
        edges = watching._estimate_range_edges(blocks_df, 1, watches)
        partitioned_pdf = pa.Table.from_batches(
            watching._partition_rows_by_range(batches, watches, edges)
        ).to_pandas()
        assert (
            partitioned_pdf.groupby(["span", "range_no"]).n_rows.sum().max() < 6 * 250
        )
