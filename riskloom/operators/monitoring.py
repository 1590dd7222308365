"""Production model monitoring: alerts, model ageing and confusion matrices.

The schedule has one row per daily run, so it stays small regardless of the number of loans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, first, lit, nanvl

from riskloom.functions.numbers import parse_number
from riskloom.functions.outcomes import predicted_default, quality_status
from riskloom.operators.bootstrap import OLD
from riskloom.operators.roc import exact_auc


def run_auc_thresholds(schedule: DataFrame) -> DataFrame:
    """Return `run_id`, `run_date` and `border`, the minimum acceptable AUC (null if unparseable)."""
    return schedule.selectExpr(
        "run_id", "run_date", f"{parse_number('border_text')} AS border"
    )


def with_quality_status(
    aucs: DataFrame, schedule: DataFrame, auc_col: str = "auc"
) -> DataFrame:
    """Add each run's `run_date`, `border` and `status` to `aucs`, joining on `run_id`."""
    aucs_with_thresholds = aucs.join(run_auc_thresholds(schedule), "run_id", "left")
    return aucs_with_thresholds.withColumn(
        "status", quality_status(col(auc_col), col("border"))
    )


def model_ageing(scores: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the production model's AUC, age, first AUC and peak AUC to date for each run."""
    aucs = exact_auc(scores.filter(col("model") == OLD), ["run_id"]).dropna(
        subset="auc"
    )
    runs = aucs.join(schedule.dropna(subset="old_version"), "run_id")
    version_window = Window.partitionBy("old_version")
    cumulative_window = version_window.orderBy("run_date")
    return runs.select(
        "run_id",
        "run_date",
        "old_version",
        datediff("run_date", F.min("run_date").over(cumulative_window)).alias(
            "age_days"
        ),
        "auc",
        first("auc")
        .over(version_window.orderBy("run_date", "run_id"))
        .alias("auc_first"),
        F.max("auc").over(cumulative_window).alias("auc_peak"),
    )


def confusion_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix per group; `n_skipped` counts rows missing a score or label."""
    predicted = predicted_default(nanvl("score", lit(None)))
    actual = col("label") == 1
    return scores.groupBy(*group_cols).agg(
        count_if(predicted & actual).alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        count_if(~predicted & actual).alias("false_negatives"),
        count_if(~predicted & ~actual).alias("true_negatives"),
        count_if(predicted.isNull() | actual.isNull()).alias("n_skipped"),
    )
