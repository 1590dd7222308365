"""Stratified cross-validation with per-iteration AUC, and forward feature selection.

`folds` holds labelled rows with a `fold` column. Use the same folds when comparing feature sets.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.models.boosting import (
    TrialGroupResult,
    Trial,
    mean_auc_curve,
    training_data,
)
from riskloom.operators.joins import union_named
from riskloom.operators.ordering import mark_best
from riskloom.operators.sampling import stratified_folds
from riskloom.runtime import run_concurrently, create_local_dataframe
from riskloom.settings import Settings


def make_folds(examples: DataFrame, settings: Settings) -> DataFrame:
    """Randomly assign labelled rows to stratified folds with equal default rates."""
    return stratified_folds(examples, settings.folds, settings.seed)


def cross_validate(
    folds: DataFrame,
    features: Sequence[str],
    settings: Settings,
    lengths: Sequence[int],
) -> tuple[int, dict[int, TrialGroupResult]]:
    """Return the row count and the CV result for the first n features, for each n in `lengths`.

    The results are empty if a class is too small to appear in every fold.
    """
    all_folds = frozenset(range(settings.folds))
    trial_groups = [
        [Trial(all_folds - {fold}, fold, length) for fold in range(settings.folds)]
        for length in lengths
    ]
    with training_data(folds.withColumn("part", col("fold")), features) as data:
        label_counts = data.sizes(all_folds)
        results = (
            data.boost(trial_groups, settings)
            if min(label_counts) >= settings.folds
            else []
        )
    return sum(label_counts), dict(zip(lengths, results))


def cv_curve(
    folds: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Return one row per `iteration` with `auc_fold<i>` for each fold, `mean_auc` and `is_best`.

    Training stops early after `settings.boosting.patience` iterations without improvement.
    """
    _, results = cross_validate(folds, features, settings, [len(features)])
    rows = [
        (iteration, *aucs, iteration == result.best)
        for result in results.values()
        for iteration, aucs in enumerate(
            zip(*result.aucs, mean_auc_curve(result.aucs)), start=1
        )
    ]
    fold_fields = ", ".join(f"auc_fold{fold} double" for fold in range(settings.folds))
    schema = f"iteration int, {fold_fields}, mean_auc double, is_best boolean"
    return create_local_dataframe(folds.sparkSession, rows, schema)


def cv_scores(
    folds: DataFrame,
    features: Sequence[str],
    settings: Settings,
    lengths: Sequence[int] = (),
) -> DataFrame:
    """Return `n_rows`, the `best_iteration` and its `cv_auc` for each `n_features`.

    `cv_auc` and `best_iteration` are null if cross-validation produced no curve.
    """
    lengths = lengths or [len(features)]
    n_rows, results = cross_validate(folds, features, settings, lengths)
    best_scores = {
        n: (max(mean_auc_curve(result.aucs)), result.best)
        for n, result in results.items()
    }
    return create_local_dataframe(
        folds.sparkSession,
        [
            (length, n_rows, *best_scores.get(length, (None, None)))
            for length in lengths
        ],
        "n_features int, n_rows bigint, cv_auc double, best_iteration int",
    )


def compare_feature_sets(
    folds: DataFrame, feature_sets: Mapping[str, Sequence[str]], settings: Settings
) -> DataFrame:
    """Compute `cv_scores` for each named `feature_set` on the same folds."""
    jobs = [
        partial(cv_scores, folds, features, settings)
        for features in feature_sets.values()
    ]
    scores = run_concurrently(folds.sparkSession, *jobs)
    return union_named(dict(zip(feature_sets, scores)), "feature_set")


def forward_selection(
    folds: DataFrame, ranked_features: Sequence[str], settings: Settings
) -> DataFrame:
    """Return `k`, `added_feature`, `n_rows`, `cv_auc` and `is_best` for each top-k feature set."""
    added_features = create_local_dataframe(
        folds.sparkSession, enumerate(ranked_features, 1), "k int, added_feature string"
    )
    scores = cv_scores(
        folds, ranked_features, settings, range(1, len(ranked_features) + 1)
    )
    curve = added_features.join(scores.withColumnRenamed("n_features", "k"), "k").drop(
        "best_iteration"
    )
    return mark_best(curve, [], "cv_auc", "k")
