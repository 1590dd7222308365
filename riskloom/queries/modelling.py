"""Model training, cross-validation and feature selection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.scoring import with_predictions
from riskloom.models.validation import (
    compare_feature_sets,
    cv_curve,
    forward_selection,
    make_folds,
)
from riskloom.operators.preparation import labelled, with_label
from riskloom.plans import modelling, study
from riskloom.plans.backtest import walk_forward
from riskloom.queries.tables import OUTPUT_COLUMNS, create_workspace, table
from riskloom.runtime import create_local_dataframe
from riskloom.schema import PRODUCTION_FEATURES, feature_columns
from riskloom.settings import DEFAULTS

_MODEL_NAME = "fitted"


def _production_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_folds(
        labelled(table(spark, data_dir, "loan_train").select("id", *OUTPUT_COLUMNS)),
        DEFAULTS,
    )


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 70% of the training loans and return predictions and AUC for the test split."""
    auc, predictions = modelling.fit_baseline(create_workspace(spark, data_dir))
    return predictions.withColumn("auc", lit(auc).cast("double"))


def fit_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all training loans, save and reload the model, and score the holdout set."""
    model = modelling.fit_and_save(create_workspace(spark, data_dir), _MODEL_NAME)
    holdout = with_label(
        table(spark, data_dir, "loan_holdout").select("id", *OUTPUT_COLUMNS)
    )
    return with_predictions(holdout, model).select(
        "id", "label", "probability", "prediction"
    )


def fit_with_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model, save it at its best iteration, and return the holdout AUC per iteration."""
    return modelling.fit_with_eval_set(create_workspace(spark, data_dir), _MODEL_NAME)


def release_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with early stopping on validation AUC, save the best iteration, and test on new loans."""
    return modelling.release_model(create_workspace(spark, data_dir), _MODEL_NAME)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily AUC of the base model and one fitted on data known at the start of each day."""
    return walk_forward(
        create_workspace(spark, data_dir), table(spark, data_dir, "loan_labels")
    )


def feature_importance_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all features and return the top 30 by importance."""
    ranking = study.rank_features(labelled(table(spark, data_dir, "loan_train")))
    return create_local_dataframe(spark, ranking, study.RANKING_SCHEMA)


def cv_auc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation on the production features; return AUC per fold and iteration."""
    return cv_curve(_production_folds(spark, data_dir), PRODUCTION_FEATURES, DEFAULTS)


def cv_auc_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cross-validated AUC of the full and production feature sets."""
    loans = table(spark, data_dir, "loan_train")
    folds = make_folds(labelled(loans), DEFAULTS)
    feature_sets = {"all": feature_columns(loans), "production": PRODUCTION_FEATURES}
    return compare_feature_sets(folds, feature_sets, DEFAULTS)


def forward_selection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC as the production features are added one at a time."""
    return forward_selection(
        _production_folds(spark, data_dir), PRODUCTION_FEATURES, DEFAULTS
    )


def explore_and_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection: rank all features, validate top-k subsets, then select and test nine."""
    return study.select_features(create_workspace(spark, data_dir), _MODEL_NAME)
