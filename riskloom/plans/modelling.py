"""Single-model training jobs: baseline, full fit, early stopping and release."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, lit

from riskloom.errors import DataError
from riskloom.models.boosting import Trial, fit, training_data
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import with_predictions
from riskloom.operators.joins import union_named
from riskloom.operators.preparation import labelled
from riskloom.operators.profiling import column_kinds
from riskloom.operators.retraining import prepare_examples
from riskloom.operators.roc import exact_auc
from riskloom.operators.sampling import random_split, stratified_split
from riskloom.runtime import run_concurrently, create_local_dataframe, materialize
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace

COLUMN_KINDS = "column_kinds"

# A class with fewer loans cannot be adequately represented on both sides of a split.
MIN_ROWS_PER_CLASS = 4

_CURVE_SCHEMA = "iteration int, auc double, is_best boolean"


class EarlyStoppingResult(NamedTuple):
    """A model truncated at its best iteration, its AUC curve, and the train and validation sizes."""

    model: TreeEnsemble
    curve: list[tuple[int, float | None, bool]]
    n_fit: int
    n_watched: int


def fit_with_early_stopping(
    split: DataFrame, features: Sequence[str], settings: Settings
) -> EarlyStoppingResult:
    """Fit on the `train` subset until the AUC on the remaining labelled rows stops improving.

    If those rows are missing a class, there is no AUC or best iteration, and the full model is
    returned.
    """
    examples = split.withColumn("part", (col("subset") != "train").cast("int"))
    with training_data(examples, features) as data:
        (fit_result,), (aucs,), best_iteration = data.boost(
            [[Trial(frozenset({0}), watched=1)]], settings
        )[0]
        sizes = [sum(data.sizes([part])) for part in (0, 1)]
    points = enumerate(aucs or [None] * len(fit_result.model.iterations), start=1)
    return EarlyStoppingResult(
        fit_result.model, [(i, auc, i == best_iteration) for i, auc in points], *sizes
    )


def evaluate(
    examples: DataFrame, model: TreeEnsemble
) -> tuple[float | None, DataFrame]:
    """Return the AUC on labelled rows, and their `id`, `label`, `probability` and `prediction`."""
    predictions = materialize(
        with_predictions(examples, model).select(
            "id", "label", "probability", "prediction"
        )
    )
    metrics = exact_auc(predictions.withColumnRenamed("probability", "score"))
    return metrics.first()["auc"], predictions


def fit_baseline(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> tuple[float | None, DataFrame]:
    """Fit and evaluate a model on a random train/test split, and store the column kinds report.

    Returns the test AUC, and every labelled loan with its `subset` and, for test rows, predictions.
    """
    loans = workspace.read_train(settings.features, many_passes=True)
    examples = labelled(loans.select("id", *settings.features, "loss"))
    split = random_split(examples, settings.test_share, settings.seed)
    train, test = (
        split.filter(col("subset") == subset) for subset in ("train", "test")
    )
    (auc, predictions), _ = run_concurrently(
        workspace.spark,
        lambda: evaluate(test, fit(train, settings.features, settings).model),
        lambda: workspace.store_report(COLUMN_KINDS, column_kinds(loans)),
    )
    test_rows = predictions.withColumn("subset", lit("test"))
    train_rows = train.select("id", "label", "subset")
    return auc, train_rows.unionByName(test_rows, allowMissingColumns=True)


def fit_and_save(
    workspace: Workspace, name: str, settings: Settings = DEFAULTS
) -> TreeEnsemble:
    """Fit on the full training set, save the model as `name`, and return the reloaded model."""
    examples = labelled(
        workspace.read_train(settings.features).select(*settings.features, "loss")
    )
    model = fit(examples, settings.features, settings).model
    store = workspace.model_store(name)
    store.save(model)
    loaded = store.load()
    if loaded != model:
        raise DataError(
            f"the model loaded as '{name}' is not the one that was just saved"
        )
    return loaded


def fit_with_eval_set(
    workspace: Workspace, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on the training set and save the model truncated at its best holdout AUC.

    Returns `iteration`, `n_eval`, `eval_auc` and `is_best`. If the holdout set is missing a class,
    there is no best iteration and the full model is saved.
    """
    features = settings.features
    subsets = {
        "train": workspace.read_train(features),
        "watched": workspace.read_holdout(features),
    }
    examples = {
        subset: prepare_examples(loans, features) for subset, loans in subsets.items()
    }
    result = fit_with_early_stopping(
        union_named(examples, "subset"), features, settings
    )
    workspace.model_store(name).save(result.model)
    return create_local_dataframe(
        workspace.spark, result.curve, _CURVE_SCHEMA
    ).selectExpr(
        "iteration", f"{result.n_watched}L AS n_eval", "auc AS eval_auc", "is_best"
    )


def release_model(
    workspace: Workspace, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit with early stopping on a stratified validation split, then save and test the best model.

    The saved model is evaluated once, on the holdout loans that are not in the training set.
    Returns `iteration`, `watched_auc`, `is_best`, `n_fit`, `n_watched`, `n_test` and `test_auc`.
    If a class has fewer than `MIN_ROWS_PER_CLASS` loans, no model is saved and the result is empty.
    """
    spark = workspace.spark
    features = settings.features
    train = workspace.read_train(features)
    holdout = workspace.read_holdout(features)
    examples = prepare_examples(train, features)
    minority_count = least(count_if(col("label") == 0), count_if(col("label") == 1))
    rows = []
    if examples.agg(minority_count).first()[0] >= MIN_ROWS_PER_CLASS:
        split = stratified_split(examples, settings.test_share, settings.seed)
        model, curve, *sizes = fit_with_early_stopping(split, features, settings)
        store = workspace.model_store(name)
        store.save(model)
        test_examples = prepare_examples(holdout, features).join(
            train.select("id"), "id", "left_anti"
        )
        test_auc, predictions = evaluate(test_examples, store.load())
        metrics = (*sizes, predictions.count(), test_auc)
        rows = [point + metrics for point in curve]
    schema = f"{_CURVE_SCHEMA}, n_fit bigint, n_watched bigint, n_test bigint, test_auc double"
    return create_local_dataframe(spark, rows, schema).withColumnRenamed(
        "auc", "watched_auc"
    )
