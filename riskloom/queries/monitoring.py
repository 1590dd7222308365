"""Monitoring queries for quality alerts, model ageing, feature drift and data leakage."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, leakage, monitoring
from riskloom.operators.preparation import with_label
from riskloom.operators.roc import exact_auc
from riskloom.queries.tables import LOAN_TABLES, table
from riskloom.schema import (
    NUMERIC_TYPES,
    PRODUCTION_FEATURES,
    RUN_AND_MODEL,
    feature_columns,
)
from riskloom.settings import DEFAULTS


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exact AUC per run and model against that day's alert threshold."""
    aucs = exact_auc(with_label(table(spark, data_dir, "score_log")), RUN_AND_MODEL)
    statuses = monitoring.with_quality_status(
        aucs, table(spark, data_dir, "scoring_runs")
    )
    return statuses.select(*RUN_AND_MODEL, "run_date", "auc", "border", "status")


def model_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's AUC over its days in production."""
    scored = with_label(table(spark, data_dir, "score_log"))
    return monitoring.model_ageing(scored, table(spark, data_dir, "scoring_runs"))


def feature_shift_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test per numeric feature for a mean shift between training and new loans."""
    train = table(spark, data_dir, "loan_train")
    batches = table(spark, data_dir, "loan_batches")
    return drift.mean_shift_test(
        train, batches, feature_columns(train, NUMERIC_TYPES), DEFAULTS.alpha
    )


def batch_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each production feature's daily drift from the training set."""
    train = table(spark, data_dir, "loan_train")
    batches = table(spark, data_dir, "loan_batches")
    return drift.daily_shift(train, batches, PRODUCTION_FEATURES)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout and new loans that also appear in the training set or an earlier batch."""
    return leakage.leakage_report(
        *(table(spark, data_dir, name) for name in LOAN_TABLES)
    )


def auc_first_seen_vs_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation AUC on first-seen and repeated loans to measure inflation from leakage."""
    scores = table(spark, data_dir, "score_log")
    schedule = table(spark, data_dir, "scoring_runs")
    return leakage.first_seen_and_repeat_auc(scores, schedule)
