"""Tests for the model training queries, evaluated on held-out loans."""

import numpy as np
import pandas as pd
import pytest

from riskloom.queries import modelling, operations, operations_sql, profiling_sql
from riskloom.queries.tables import create_workspace
from riskloom.schema import PRODUCTION_FEATURES
from tests.support import (
    as_pandas,
    assert_binomial,
    best_single_feature_auc,
    pairwise_auc,
    reference_margins,
)

# How far a model's AUC may fall below the best single-feature AUC due to sampling noise.
TOLERANCE = 0.03


@pytest.fixture(scope="module")
def train(sample):
    return sample.labelled("loan_train")


def best_point(curve, step_col, metric_col):
    """Return the row flagged is_best, asserting that it is unique and maximises the metric."""
    curve = curve.sort_values(step_col, ignore_index=True)
    assert list(curve[step_col]) == list(range(1, len(curve) + 1))
    assert list(curve.index[curve.is_best]) == [curve[metric_col].idxmax()]
    return curve[curve.is_best].iloc[0]


def test_baseline_model(spark, sample, train):
    rows = as_pandas(modelling.baseline_model(spark, sample.folder))
    rows = rows.merge(train, on=["id", "label"])
    test_rows = rows[rows.subset == "test"]
    assert len(rows) == len(train) and rows.probability.notna().equals(
        rows.subset == "test"
    )
    assert_binomial(len(test_rows), len(rows), 0.3)
    assert test_rows.prediction.equals((test_rows.probability > 0.5).astype(float))
    (auc,) = set(rows.auc)
    assert auc == pytest.approx(pairwise_auc(test_rows.probability, test_rows.label))
    assert auc >= best_single_feature_auc(test_rows) - TOLERANCE


def test_fit_save_and_score(spark, sample, train):
    scored = as_pandas(modelling.fit_save_and_score(spark, sample.folder))
    assert sorted(scored.id) == sorted(sample.frame("loan_holdout").id)
    assert scored.probability.between(0, 1).all()
    labelled = sample.labelled("loan_holdout").merge(scored, on=["id", "label"])
    assert (
        pairwise_auc(labelled.probability, labelled.label)
        >= best_single_feature_auc(labelled) - TOLERANCE
    )
    assert labelled.probability.mean() == pytest.approx(train.label.mean(), abs=0.05)


def test_fit_with_eval_set(spark, sample):
    curve = as_pandas(modelling.fit_with_eval_set(spark, sample.folder))
    holdout = sample.labelled("loan_holdout")
    assert set(curve.n_eval) == {len(holdout)}
    assert (
        best_point(curve, "iteration", "eval_auc").eval_auc
        >= best_single_feature_auc(holdout) - TOLERANCE
    )


def test_release_final_model(spark, sample, train):
    curve = as_pandas(modelling.release_final_model(spark, sample.folder))
    best = best_point(curve, "iteration", "watched_auc")
    holdout = sample.labelled("loan_holdout")
    unseen = holdout[~holdout.id.isin(sample.frame("loan_train").id)]
    assert len(curve) == best.iteration + 200 < 1000
    assert (best.n_fit + best.n_watched, best.n_test) == (len(train), len(unseen))
    assert best.n_watched == pytest.approx(0.3 * len(train), abs=1)
    assert best.test_auc >= best_single_feature_auc(unseen) - TOLERANCE


def test_walk_forward_backtest(spark, tables):
    daily_results = as_pandas(modelling.walk_forward_backtest(spark, tables.folder))
    train = tables.frame("loan_train")
    batches = tables.frame("loan_batches")
    reports = tables.frame("loan_labels").dropna().sort_values(["reported_at", "loss"])
    new_loans = batches[~batches.id.isin(train.id)].sort_values(
        ["batch_date", "arrived_at"]
    )
    new_loans = new_loans.drop_duplicates("id")
    base_model = create_workspace(spark, tables.folder).saved_model("base")

    def get_latest_losses(loans, known_reports):
        return loans.id.map(known_reports.groupby("id").loss.last()).fillna(loans.loss)

    assert sorted(daily_results.batch_date) == sorted(set(batches.batch_date))
    for day in daily_results.itertuples():
        cutoff = pd.Timestamp(day.batch_date, tz="UTC")
        prior_loans = new_loans[
            (new_loans.batch_date < day.batch_date) & (new_loans.arrived_at < cutoff)
        ]
        train_losses = np.append(
            train.loss,
            get_latest_losses(prior_loans, reports[reports.reported_at < cutoff]),
        )
        assert (day.n_fit, day.n_fit_defaults) == (
            (~np.isnan(train_losses)).sum(),
            (train_losses > 0).sum(),
        )
        test_rows = new_loans[new_loans.batch_date == day.batch_date]
        test_rows = test_rows.assign(loss=get_latest_losses(test_rows, reports)).dropna(
            subset="loss"
        )
        auc = pairwise_auc(reference_margins(base_model, test_rows), test_rows.loss > 0)
        assert day.n_test == len(test_rows) and np.isnan(day.auc_refit) == (auc is None)
        assert day.auc_base == pytest.approx(
            np.nan if auc is None else auc, nan_ok=True
        )
    if daily_results.n_test.sum() > 400:
        assert (
            daily_results.auc_refit.mean()
            >= best_single_feature_auc(tables.labelled("loan_batches")) - TOLERANCE
        )


def test_feature_importance_includes_top_univariate_features(spark, sample):
    ranking = as_pandas(modelling.feature_importance_top30(spark, sample.folder))
    ranking = ranking.sort_values("feature_rank")
    assert list(ranking.feature_rank) == list(range(1, 31))
    assert (
        ranking.importance.is_monotonic_decreasing and 0 < ranking.importance.sum() <= 1
    )
    top_features = (
        sample.sql(profiling_sql.TOP_FEATURES_BY_AUC)
        .to_pandas()
        .query("feature_rank <= 5")
    )
    assert top_features.feature.isin(ranking.feature).sum() >= 3


def test_cv_auc_curve(spark, sample, train):
    curve = as_pandas(modelling.cv_auc_curve(spark, sample.folder))
    np.testing.assert_allclose(
        curve.mean_auc, curve.filter(like="auc_fold").mean(axis=1)
    )
    assert (
        best_point(curve, "iteration", "mean_auc").mean_auc
        >= best_single_feature_auc(train) - TOLERANCE
    )


def test_cv_auc_feature_sets(spark, sample, train):
    feature_sets = as_pandas(
        modelling.cv_auc_feature_sets(spark, sample.folder)
    ).set_index("feature_set")
    assert dict(feature_sets.n_features) == {"all": 800, "production": 9}
    assert set(feature_sets.n_rows) == {len(train)}
    assert feature_sets.cv_auc.min() >= best_single_feature_auc(train) - TOLERANCE


def test_forward_selection_curve(spark, sample, train):
    curve = as_pandas(
        modelling.forward_selection_curve(spark, sample.folder)
    ).sort_values("k")
    assert tuple(curve.added_feature) == PRODUCTION_FEATURES
    assert best_point(curve, "k", "cv_auc").k > 1
    for point in curve.itertuples():
        assert (
            point.cv_auc
            >= best_single_feature_auc(train, PRODUCTION_FEATURES[: point.k]) - 0.1
        )
    assert curve.cv_auc.iloc[-1] >= best_single_feature_auc(train) - TOLERANCE


def test_explore_and_select_features(spark, sample):
    selection = as_pandas(modelling.explore_and_select_features(spark, sample.folder))
    assert sorted(selection.feature_rank) == list(range(1, 31))
    assert (
        selection.selected.equals(selection.feature_rank <= 9)
        and selection.cv_auc.between(0, 1).all()
    )
    max_strength = (
        sample.sql(profiling_sql.TOP_FEATURES_BY_AUC).to_pandas().strength.max()
    )
    (holdout_auc,) = set(selection.holdout_auc)
    assert holdout_auc >= 0.5 + max_strength - TOLERANCE


def test_retrain_and_promote(spark, sample):
    rows = as_pandas(operations.retrain_and_promote(spark, sample.folder))
    assert sorted(rows.id) == sorted(sample.labelled("loan_batches").id)
    base_probabilities = (
        sample.sql(operations_sql.BATCH_PREDICTIONS).to_pandas().probability.to_numpy()
    )
    assert (
        np.isclose(
            rows.old_probability.to_numpy()[:, None], base_probabilities, rtol=1e-12
        )
        .any(axis=1)
        .all()
    )

    validation = rows[rows.subset == "validation"]
    assert_binomial(len(validation), len(rows), 0.3)
    decision = rows.iloc[0]
    for version in ("old", "new"):
        auc = pairwise_auc(validation[f"{version}_probability"], validation.label)
        assert decision[f"auc_{version}"] == pytest.approx(auc)
    assert decision.promoted == (
        decision.p_value < 0.05 and decision.auc_new >= decision.auc_old
    )
    assert decision.auc_best == (
        decision.auc_new if decision.promoted else decision.auc_old
    )
    features = sample.frame("loan_batches").drop_duplicates(["id", "batch_date"])
    assert (
        decision.auc_new
        >= best_single_feature_auc(validation.merge(features)) - TOLERANCE
    )
