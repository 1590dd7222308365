"""Queries that run the daily jobs, each in an empty workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.plans import contest
from riskloom.plans.backfill import backfill
from riskloom.plans.daily import catch_up, run_day
from riskloom.plans.new_data import draw_batch
from riskloom.plans.retraining import retrain
from riskloom.plans.scoring import score_batches
from riskloom.queries.tables import OUTPUT_COLUMNS, create_workspace, table
from riskloom.runtime import create_local_dataframe


def draw_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the holdout loans into the batch directory and return its contents."""
    return draw_batch(create_workspace(spark, data_dir)).select("id", *OUTPUT_COLUMNS)


def score_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered row with the base model, publish the predictions and log their AUC."""
    return score_batches(create_workspace(spark, data_dir), model_name="base").drop(
        "label"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with all batches; return new labelled rows with both scores and the promotion result."""
    workspace = create_workspace(spark, data_dir)
    comparison, scored = retrain(workspace, workspace.calendar().latest())
    metric_columns = {
        name: lit(getattr(comparison, name)).cast(
            "boolean" if name == "promoted" else "double"
        )
        for name in ("auc_old", "auc_new", "p_value", "promoted", "auc_best")
    }
    predictions = scored.select(
        "id", "batch_date", "label", "subset", "old_probability", "new_probability"
    )
    return predictions.withColumns(metric_columns)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved candidate model with the base model on the holdout set."""
    workspace = create_workspace(spark, data_dir, scheduled=True)
    comparison = contest.compare_saved_models(
        workspace, workspace.calendar().latest(), "candidate"
    )
    if comparison.status not in ("good", "alert"):
        comparison = comparison._replace(status="unknown")
    return create_local_dataframe(spark, [comparison], contest.COMPARISON_RESULT_SCHEMA)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for the latest scheduled date and return the run log."""
    workspace = create_workspace(spark, data_dir, scheduled=True)
    run_day(workspace, workspace.calendar().latest())
    return workspace.run_log.read().select("log_key", "log_value")


def catch_up_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each batch date in order, carrying the model and training set forward."""
    history = catch_up(create_workspace(spark, data_dir, scheduled=True))
    metric_columns = [
        "n_batch",
        "n_train_after",
        "old_from",
        "auc_old",
        "auc_new",
        "p_value",
        "promoted",
    ]
    return history.select(col("run_date").alias("batch_date"), *metric_columns)


def backfill_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the run log and ROC curves from the score log and return the run log."""
    workspace = create_workspace(spark, data_dir, scheduled=True)
    return backfill(workspace, table(spark, data_dir, "score_log"))
