"""Tests for model fitting, persistence, scoring and cross-validation against reference implementations."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskloom.errors import DataError, MissingInputError, SchemaError
from riskloom.models import blocks, validation, watching
from riskloom.models.boosting import find_best_and_stop_iterations, fit
from riskloom.models.ensemble import Tree, TreeEnsemble
from riskloom.models.scoring import staged_auc, with_predictions
from riskloom.operators.preparation import labelled
from riskloom.plans import modelling
from riskloom.runtime import create_local_dataframe, shared_folder
from riskloom.settings import BoostingSettings
from tests.small_lender import FAST_SETTINGS
from tests.support import (
    INF,
    NAN,
    as_pandas,
    assert_same_rows,
    pairwise_auc,
    reference_margins,
)

STEP_ENSEMBLE = TreeEnsemble(
    ("f1", "f2", "f3"),
    (
        (Tree(("f1", "f2"), (0.0, 1.0), (-2.0, 0.0, -1.0, 1.5)),),
        (Tree(("f1",), (-1.0,), (-0.5, 0.0)), Tree((), (), (0.0,))),
    ),
)


def test_first_tree_matches_optimal_newton_step(spark):
    rows = [
        (float(value), int(n < value)) for value in (-2, 0, 1, 7, 8) for n in range(10)
    ]
    train_df = create_local_dataframe(spark, rows, "f1 double, label int")
    (tree,), *_ = fit(train_df, ["f1"], FAST_SETTINGS).model.iterations
    base_rate = 16 / 50
    boosting = FAST_SETTINGS.boosting
    steps = [
        (k - n * base_rate) / (n * base_rate * (1 - base_rate) + boosting.l2)
        for k, n in ((1, 30), (15, 20))
    ]
    expected_leaves = math.log(16 / 34) + boosting.step_size * np.array(steps)
    assert (tree.features, tree.thresholds) == (("f1",), (1.0,))
    assert tree.leaves == pytest.approx(expected_leaves, abs=1e-3)


def test_deeper_trees_learn_an_interaction(spark):
    rows = [
        (a, b, int(a != b)) for a, b in [(0, 0)] * 3 + [(0, 1), (1, 0), (1, 1)]
    ] * 50
    train_df = create_local_dataframe(spark, rows, "f1 int, f2 int, label int")
    model = fit(
        train_df,
        ["f1", "f2"],
        replace(FAST_SETTINGS, boosting=BoostingSettings(iterations=24)),
    ).model
    assert with_predictions(train_df, model).where("prediction != label").isEmpty()


def test_fit_is_independent_of_partitioning_and_cleans_up_temp_files(
    spark, workspace, monkeypatch
):
    train_df = labelled(workspace.read_train())
    features = ["f1", "f2", "f50"]
    settings = replace(FAST_SETTINGS, boosting=BoostingSettings(iterations=24, depth=3))
    paths_before = set(Path(shared_folder(spark)).glob("columns-*"))
    expected = fit(train_df, features, settings)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    assert fit(train_df.repartition(7), features, settings) == expected
    assert set(Path(shared_folder(spark)).glob("columns-*")) == paths_before


@pytest.mark.parametrize(
    ("curve", "ends"),
    [
        ([], (1, 3)),
        ([5, 6, 6, 4, 9], (2, 4)),
        ([5, 4, 6], (3, 5)),
        (range(1, 9), (6, 6)),
    ],
)
def test_early_stopping_counts_patience_from_first_best_iteration(curve, ends):
    assert (
        find_best_and_stop_iterations(
            curve, BoostingSettings(patience=2, most_iterations=6)
        )
        == ends
    )


def test_thresholds_are_strict_and_missing_features_are_zero(spark):
    rows = [(0.0, 1), (None, None), (NAN, 2), (0.1, 1), (0.1, 2), (-1.0, 0)]
    scored_df = with_predictions(
        create_local_dataframe(spark, rows, "f1 double, f2 int"), STEP_ENSEMBLE
    )
    margins = [-2.0, -2.0, -1.0, 0.0, 1.5, -2.5]
    expected = [
        (*row, 1 / (1 + math.exp(-m)), float(m > 0)) for row, m in zip(rows, margins)
    ]
    assert_same_rows(scored_df, expected)


def test_scoring_error_names_missing_feature_column(spark):
    with pytest.raises(SchemaError, match="f2"):
        with_predictions(create_local_dataframe(spark, [], "f1 double"), STEP_ENSEMBLE)


def test_tree_rejects_wrong_leaf_count():
    with pytest.raises(DataError, match="leaves"):
        Tree(("f1",), (0.0,), (1.0, 2.0, 3.0))


def test_model_store_loads_latest_model_with_feature_list(workspace):
    store = workspace.model_store("stairs")
    with pytest.raises(MissingInputError):
        store.load()
    store.save(STEP_ENSEMBLE.cut(1))
    store.save(STEP_ENSEMBLE)
    assert store.load() == STEP_ENSEMBLE


def test_staged_auc_matches_truncated_models(workspace):
    rows = as_pandas(labelled(workspace.read_holdout()))
    aucs = [
        pairwise_auc(reference_margins(STEP_ENSEMBLE.cut(iteration), rows), rows.label)
        for iteration in (1, 2)
    ]
    assert_same_rows(
        staged_auc(workspace.read_holdout(), {"stairs": STEP_ENSEMBLE}),
        [
            ("stairs", iteration, len(rows), auc, auc == max(aucs))
            for iteration, auc in enumerate(aucs, 1)
        ],
    )


def test_fit_requires_both_classes(workspace):
    with pytest.raises(DataError, match="0 defaults"):
        fit(labelled(workspace.read_train()).where("label = 0"), ["f1"], FAST_SETTINGS)


def test_fit_treats_infinities_as_extreme_values(spark):
    rows = [(INF, 1), (-INF, 1), (1.0, 0), (None, 0)] * 10
    train_df = create_local_dataframe(spark, rows, "f1 double, label int")
    scored_df = with_predictions(train_df, fit(train_df, ["f1"], FAST_SETTINGS).model)
    assert scored_df.where("prediction != label").isEmpty()


def test_constant_features_produce_constant_scores(workspace):
    train_df = labelled(workspace.read_train())
    scored_df = with_predictions(train_df, fit(train_df, ["f3"], FAST_SETTINGS).model)
    assert scored_df.select("probability").distinct().count() == 1


def test_feature_ranking_excludes_constant_features(workspace):
    fit_result = fit(
        labelled(workspace.read_train()), ["f3", "f2", "f1"], FAST_SETTINGS
    )
    names, importances = zip(*fit_result.ranking(30))
    assert names[0] == "f1" and "f3" not in names
    assert sum(importances) == pytest.approx(1)


def test_cross_validation_uses_out_of_fold_scores(workspace, monkeypatch):
    monkeypatch.setattr(watching, "SCORES_PER_RANGE", 500)
    folds = validation.make_folds(labelled(workspace.read_train()), FAST_SETTINGS)
    rows = as_pandas(folds)
    n_rows, cv_results = validation.cross_validate(
        folds, ["f2", "f1"], FAST_SETTINGS, lengths=[1, 2]
    )
    assert n_rows == len(rows) and cv_results[1].fits[0].model.features == ("f2",)
    for fits, aucs, best_iteration in cv_results.values():
        assert best_iteration == np.mean(aucs, axis=0).argmax() + 1
        for fit_result, curve, (_, held_out) in zip(fits, aucs, rows.groupby("fold")):
            staged_margins = [
                reference_margins(fit_result.model.cut(n + 1), held_out)
                for n in range(best_iteration)
            ]
            assert curve[:best_iteration] == pytest.approx(
                [pairwise_auc(m, held_out.label) for m in staged_margins]
            )
    refit_settings = replace(
        FAST_SETTINGS,
        boosting=replace(FAST_SETTINGS.boosting, iterations=cv_results[2].best),
    )
    assert cv_results[2].fits[1] == fit(
        folds.where("fold != 1"), ["f2", "f1"], refit_settings
    )


def test_no_cv_score_when_class_has_fewer_rows_than_folds(spark):
    rows = [(loan_id, float(loan_id), int(loan_id < 2)) for loan_id in range(9)]
    folds = validation.make_folds(
        create_local_dataframe(spark, rows, "id long, f1 double, label int"),
        FAST_SETTINGS,
    )
    assert validation.cv_curve(folds, ["f1"], FAST_SETTINGS).isEmpty()
    curve = validation.forward_selection(folds, ["f1"], FAST_SETTINGS)
    assert_same_rows(curve, [(1, "f1", 9, None, False)])


def test_saved_model_is_truncated_to_best_iteration(workspace):
    overfit_settings = replace(
        FAST_SETTINGS, boosting=replace(FAST_SETTINGS.boosting, step_size=1.0, l2=0.1)
    )
    best = (
        modelling.fit_with_eval_set(workspace, "cut", overfit_settings)
        .where("is_best")
        .first()
    )
    saved_model = workspace.model_store("cut").load()
    rows = as_pandas(labelled(workspace.read_holdout()))
    assert len(saved_model.iterations) == best.iteration
    assert pairwise_auc(
        reference_margins(saved_model, rows), rows.label
    ) == pytest.approx(best.eval_auc)


def test_model_is_not_released_with_too_few_defaults(workspace, tmp_path):
    loans = workspace.read_train()
    few_defaults_df = loans.where("loss = 0").union(loans.where("loss > 0").limit(3))
    few_defaults_df.write.parquet(str(tmp_path / "few"))
    workspace = replace(workspace, train=str(tmp_path / "few"))
    assert modelling.release_model(workspace, "new", FAST_SETTINGS).isEmpty()
    assert workspace.model_store("new").latest() is None
