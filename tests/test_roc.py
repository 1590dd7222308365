"""Tests for AUC and ROC curves against pairwise AUC and Spark ML's evaluator."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from riskloom.operators import curves, roc
from riskloom.queries import evaluation, evaluation_sql
from riskloom.runtime import create_local_dataframe
from tests.support import INF, NAN, as_pandas, assert_same_rows, pairwise_auc


@pytest.fixture(scope="module")
def cases():
    """Return (scores, labels) by case name. The large cases stress binning and downsampling."""
    rng = np.random.default_rng(3)
    labels = (rng.random(4000) < 0.2).astype(int)
    smooth_scores = 1 / (1 + np.exp(-rng.normal(labels, 1.0)))
    imbalanced_labels = (np.arange(4000) % 1300 == 7).astype(int)
    return {
        "smooth": (smooth_scores, labels),
        "one score holds a third": (
            np.where(np.arange(4000) % 3, smooth_scores, 0.6),
            labels,
        ),
        "crowded": (0.3 + smooth_scores * 1e-9, labels),
        "beyond the unit interval": (200 * smooth_scores - 100, labels),
        "four defaults": (smooth_scores, imbalanced_labels),
        "perfect": ([0.1, 0.2, 0.9], [0, 0, 1]),
        "inverted": ([0.9, 0.8, 0.1], [0, 0, 1]),
        "constant": ([0.4] * 4, [0, 1, 0, 1]),
        "extremes": ([-INF, -0.0, 0.0, 5e-324, INF, INF, NAN], [1, 1, 0, 1, 0, 1, 1]),
        "one class": ([0.1, 0.2], [0, 0]),
    }


@pytest.fixture(scope="module")
def scored(spark, cases):
    rows = [(name, *pair) for name, case in cases.items() for pair in zip(*case)]
    return create_local_dataframe(spark, rows, "name string, score double, label int")


def area_under_curve(curve: pd.DataFrame) -> float:
    return float(np.trapezoid(curve.tpr, curve.fpr))


def curves_by_group(points, group_cols) -> dict:
    return dict(iter(points.sort_values("point_no").groupby(group_cols)))


def assert_valid_downsampled_curve(
    downsampled: pd.DataFrame, exact: pd.DataFrame
) -> None:
    sampled_points, all_points = (
        curve[["fpr", "tpr"]].to_numpy() for curve in (downsampled, exact[:-1])
    )
    assert downsampled.point_no.tolist() == list(range(len(sampled_points)))
    if len(all_points) <= 1001:
        assert sampled_points == pytest.approx(all_points)
        return
    distances = np.abs(all_points[:, None] - sampled_points).max(axis=2)
    assert len(sampled_points) == len(np.unique(sampled_points, axis=0)) <= 1002
    assert sampled_points[[0, -1]].tolist() == [[0, 0], [1, 1]]
    assert distances.min(axis=0).max() < 1e-12
    assert distances.min(axis=1).max() <= 0.02
    assert area_under_curve(downsampled) == pytest.approx(
        area_under_curve(exact), abs=0.001
    )


@pytest.mark.parametrize("edges", [None, [], [-50.0, 0.0, 0.3, 0.6]])
def test_exact_auc_matches_pairwise_auc_for_any_range_boundaries(scored, cases, edges):
    actual = roc.exact_auc(scored, ["name"], edges).select("name", "auc")
    assert_same_rows(
        actual, [(name, pairwise_auc(*case)) for name, case in cases.items()]
    )


def test_exact_auc_matches_unbinned_evaluator(scored):
    df = scored.where(col("name") == "one score holds a third")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(df)
    assert roc.exact_auc(df).first().auc == pytest.approx(expected, abs=1e-12)


def test_pair_counts_beyond_64_bits_stay_exact(spark):
    large_count = 10**12
    counts = create_local_dataframe(
        spark,
        [(0.2, large_count, 3 * large_count), (0.8, 3 * large_count, large_count)],
        "score double, defaults bigint, repaid bigint",
    )
    actual = roc.auc_from_counts(counts, [], [0.5]).first()
    assert (actual.half_wins, actual.auc) == (24 * large_count**2, 0.75)


def test_auc_is_null_for_empty_input(scored):
    assert_same_rows(roc.exact_auc(scored.limit(0)).drop("half_wins"), [(0, 0, None)])


def test_approximate_auc_is_within_tolerance(scored, cases):
    actual = dict(
        roc.approximate_auc(scored, ["name"]).select("name", "auc_approx").collect()
    )
    expected = {name: pairwise_auc(*case) for name, case in cases.items()}
    assert actual == pytest.approx(expected, abs=roc.AUC_TOLERANCE)


def test_curve_area_matches_auc_and_downsampling_preserves_shape(scored, cases):
    counts = roc.score_counts(scored, ["name"])
    exact = curves_by_group(as_pandas(curves.roc_curve(counts, ["name"])), "name")
    segments = curves.curve_segments(counts, ["name"])
    downsampled = curves_by_group(
        as_pandas(curves.downsample_curve(segments, ["name"])), "name"
    )
    aucs = [(name, pairwise_auc(*case)) for name, case in cases.items()]
    assert_same_rows(curves.curve_area(segments, ["name"]), aucs)
    assert exact.keys() == downsampled.keys() == cases.keys() - {"one class"}
    for name, curve in exact.items():
        assert curve.fpr.is_monotonic_increasing and curve.tpr.is_monotonic_increasing
        assert area_under_curve(curve) == pytest.approx(pairwise_auc(*cases[name]))
        assert_valid_downsampled_curve(downsampled[name], curve)


def test_approximate_auc_on_score_log(spark, tables):
    exact = tables.sql(evaluation_sql.AUC_BY_RUN_AND_MODEL).to_pandas()
    actual = as_pandas(evaluation.roc_auc_approx(spark, tables.folder))
    merged = actual.merge(exact, on=["run_id", "model", "n_rows", "n_defaults"])
    assert len(merged) == len(actual) == len(exact)
    np.testing.assert_allclose(merged.auc_approx, merged.auc, atol=0.001)


def test_downsampled_curves_on_score_log(spark, tables):
    group_cols = ["run_id", "model"]
    exact = curves_by_group(
        tables.sql(evaluation_sql.ROC_POINTS).to_pandas(), group_cols
    )
    downsampled = curves_by_group(
        as_pandas(evaluation.roc_curve_thinned(spark, tables.folder)), group_cols
    )
    assert downsampled.keys() == exact.keys()
    for group, curve in exact.items():
        assert_valid_downsampled_curve(downsampled[group], curve)
