"""Model evaluation queries over the score log and saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.ensemble import models_from_table
from riskloom.models.scoring import (
    feature_ablation_importance,
    quality_by_model,
    scores_by_model,
    staged_auc,
)
from riskloom.operators import curves, roc
from riskloom.operators.histograms import histogram
from riskloom.operators.labels import revised_auc
from riskloom.operators.monitoring import confusion_counts
from riskloom.operators.preparation import with_label
from riskloom.plans.backfill import store_roc_curves
from riskloom.queries.tables import create_workspace, table
from riskloom.runtime import materialize
from riskloom.schema import RUN_AND_MODEL


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the old and new models over all logged scores."""
    scored = with_label(table(spark, data_dir, "score_log"))
    return roc.exact_auc(scored, ["model"]).drop("half_wins")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC per run and model to within 0.001, without ranking the scores."""
    return roc.approximate_auc(
        with_label(table(spark, data_dir, "score_log")), RUN_AND_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per run and model."""
    scored = with_label(table(spark, data_dir, "score_log"))
    counts = roc.score_counts(scored, RUN_AND_MODEL)
    return curves.roc_curve(counts, RUN_AND_MODEL, roc.score_edges(scored))


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ROC curves, downsampled to about 1,000 points each for plotting."""
    return store_roc_curves(
        create_workspace(spark, data_dir), table(spark, data_dir, "score_log")
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin score histogram per run and model."""
    bins = histogram(table(spark, data_dir, "score_log"), RUN_AND_MODEL, "score")
    return bins.drop("bin_low", "bin_high")


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and model."""
    return confusion_counts(
        with_label(table(spark, data_dir, "score_log")), RUN_AND_MODEL
    )


def auc_with_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC per run and model, before and after applying late-arriving labels."""
    scores = table(spark, data_dir, "score_log")
    loss_reports = table(spark, data_dir, "loan_labels")
    return revised_auc(scores, loss_reports, RUN_AND_MODEL)


def batch_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics and AUC per saved model and daily batch."""
    models = models_from_table(table(spark, data_dir, "model_trees"))
    return quality_by_model(
        table(spark, data_dir, "loan_batches"), models, ["batch_date"]
    )


def batch_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per saved model and daily batch."""
    models = models_from_table(table(spark, data_dir, "model_trees"))
    loans = with_label(table(spark, data_dir, "loan_batches"))
    group_keys = ["batch_date", "model"]
    scored = scores_by_model(loans, models, ["batch_date", "label"])
    return curves.roc_curve(
        materialize(roc.score_counts(scored, group_keys)), group_keys
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's drop in holdout AUC when each of its features is ablated."""
    models = models_from_table(table(spark, data_dir, "model_trees"))
    return feature_ablation_importance(table(spark, data_dir, "loan_holdout"), models)


def staged_auc_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's holdout AUC per boosting iteration and flag the best iteration."""
    models = models_from_table(table(spark, data_dir, "model_trees"))
    return staged_auc(table(spark, data_dir, "loan_holdout"), models).drop("n_rows")
