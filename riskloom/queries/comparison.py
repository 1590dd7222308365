"""The bootstrap A/B test between the old and new models, across all logged runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import bootstrap
from riskloom.operators.preparation import with_label
from riskloom.operators.roc import score_counts
from riskloom.plans.backfill import store_bootstrap_histograms
from riskloom.queries.tables import create_workspace, table
from riskloom.schema import RUN_AND_MODEL
from riskloom.settings import DEFAULTS


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_counts(with_label(table(spark, data_dir, "score_log")), RUN_AND_MODEL)


def _bootstrap_replicates(counts: DataFrame) -> DataFrame:
    return bootstrap.bootstrap_auc(
        counts, RUN_AND_MODEL, DEFAULTS.replicates, DEFAULTS.seed
    )


def _compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    aucs = _bootstrap_replicates(_load_score_counts(spark, data_dir))
    return bootstrap.compare_models(aucs, ["run_id"], DEFAULTS.alpha)


def bootstrap_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and AUC of 100 bootstrap replicates per run and model with valid scores."""
    valid_counts = _load_score_counts(spark, data_dir).filter("defaults + repaid > 0")
    return bootstrap.drop_original_replicate(_bootstrap_replicates(valid_counts))


def bootstrap_auc_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-bin histograms of the bootstrap AUCs, as stored with each comparison."""
    scores = table(spark, data_dir, "score_log")
    return store_bootstrap_histograms(create_workspace(spark, data_dir), scores)


def bootstrap_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bootstrap AUCs of each run's two models with Student's t-test."""
    stat_columns = [
        f"{stat}_{model}" for model in ("old", "new") for stat in ("n", "mean", "sd")
    ]
    return _compare_logged_models(spark, data_dir).select(
        "run_id", *stat_columns, "t_statistic", "p_value"
    )


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run's retrained model should have replaced the production model."""
    model_changed = (col("decision") == "promote").cast("int").alias("model_changed")
    return _compare_logged_models(spark, data_dir).select(
        "run_id", "auc_old", "auc_new", "p_value", "decision", model_changed, "auc_best"
    )
