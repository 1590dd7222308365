"""Detect data leakage from loans that a model may have seen before evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, count_if, desc, lit, when

from riskloom.functions.outcomes import default_label
from riskloom.operators.joins import first_per_key, lookup_join, salted_join, union_all
from riskloom.operators.roc import exact_auc, score_edges
from riskloom.runtime import create_local_dataframe


def unseen_loans(batches: DataFrame, train: DataFrame) -> DataFrame:
    """For each delivered loan not in `train`, return the latest record from its earliest batch date."""
    deduplicated_loans = first_per_key(
        batches, ["id"], [asc("batch_date"), desc("arrived_at")]
    )
    # Spark greatly underestimates the size of one column of a wide table and might broadcast all training IDs.
    return deduplicated_loans.join(train.select("id").hint("merge"), "id", "left_anti")


def leakage_report(
    train: DataFrame, holdout: DataFrame, batches: DataFrame
) -> DataFrame:
    """For the holdout and each batch, count loans in training, in an earlier batch, or unseen."""
    null_date = lit(None).cast("date").alias("batch_date")
    occurrences = union_all(
        loans.select("id", lit(name).alias("data_set"), date)
        for loans, name, date in [
            (train, "train", null_date),
            (holdout, "holdout", null_date),
            (batches, "batch", "batch_date"),
        ]
    )
    # After aggregation, a loan has at most one row per day, however often it was delivered.
    loan_window = Window.partitionBy("id")
    leakage_status = (
        when(bool_or(col("data_set") == "train").over(loan_window), "in_train")
        .when(
            F.min("batch_date").over(loan_window) < col("batch_date"),
            "in_earlier_batch",
        )
        .otherwise("unseen")
    )
    classified_loans = (
        occurrences.groupBy("id", "data_set", "batch_date")
        .count()
        .withColumn("seen", leakage_status)
        .filter(col("data_set") != "train")
    )
    holdout_placeholder = create_local_dataframe(
        train.sparkSession, [("holdout", 0)], "data_set string, count bigint"
    )
    return (
        classified_loans.unionByName(holdout_placeholder, allowMissingColumns=True)
        .groupBy("data_set", "batch_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count("seen").alias("n_loans"),
            *(
                count_if(col("seen") == status).alias(f"n_{status}")
                for status in ("in_train", "in_earlier_batch", "unseen")
            ),
        )
    )


def first_seen_and_repeat_auc(scores: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute AUC per run and model, separately for loans first scored that day and scored earlier."""
    dated_scores = lookup_join(
        scores, schedule.select("run_id", "run_date"), ["run_id"]
    )
    dated_scores = dated_scores.filter(col("run_date").isNotNull())
    first_dates = dated_scores.groupBy("id").agg(F.min("run_date").alias("first_date"))
    is_repeat = col("run_date") > col("first_date")
    labelled_scores = salted_join(dated_scores, first_dates, "id").withColumns(
        {
            "label_first": when(~is_repeat, default_label()),
            "label_repeat": when(is_repeat, default_label()),
        }
    )
    group_cols = ["run_id", "model"]
    return exact_auc(
        labelled_scores, group_cols, score_edges(scores), ["_first", "_repeat"]
    ).select(
        *group_cols,
        col("n_rows_first").alias("n_first"),
        "auc_first",
        col("n_rows_repeat").alias("n_repeat"),
        "auc_repeat",
    )
