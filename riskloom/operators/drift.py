"""Measure feature drift between new loans and the training set, which makes models go stale."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    nanvl,
    try_divide,
    when,
)

from riskloom.functions.student import (
    SampleStats,
    degrees_of_freedom,
    pooled_t_statistic,
    sample_variance,
    two_sided_p_value,
)
from riskloom.operators.ordering import (
    median_from_running_totals,
    running_totals,
    with_range,
)
from riskloom.operators.wide import melt, complete_column_profile, string_at
from riskloom.runtime import materialize

# Reported p-values are clamped to this minimum.
MIN_P_VALUE = 1e-9


def _moments(loans: DataFrame, features: Sequence[str], suffix: str) -> DataFrame:
    finite_values = melt(loans, features, "double").filter(F.abs("value") < math.inf)
    return finite_values.groupBy("column_no").agg(
        count("*").alias(f"n_{suffix}"),
        avg("value").alias(f"mean_{suffix}"),
        sample_variance(col("value")).alias(f"variance_{suffix}"),
    )


def mean_shift_test(
    train: DataFrame, new_loans: DataFrame, features: Sequence[str], alpha: float
) -> DataFrame:
    """Run Student's t-test per numeric `feature` on the finite values in `train` and `new_loans`.

    Returns `n_*` and `mean_*` for both samples, `t_statistic`, `p_value` and a `shifted` flag.
    """
    moments = _moments(train, features, "train").join(
        _moments(new_loans, features, "new"), "column_no", "full"
    )
    sample_stats = [
        SampleStats(
            col(f"n_{suffix}"), col(f"mean_{suffix}"), col(f"variance_{suffix}")
        )
        for suffix in ("train", "new")
    ]
    p_value = col("p_value")
    return (
        complete_column_profile(moments, features, "feature")
        .withColumn("t_statistic", pooled_t_statistic(*sample_stats))
        .withColumn(
            "p_value",
            two_sided_p_value(col("t_statistic"), degrees_of_freedom(*sample_stats)),
        )
        .select(
            "feature",
            "n_train",
            "n_new",
            "mean_train",
            "mean_new",
            "t_statistic",
            when(p_value < MIN_P_VALUE, MIN_P_VALUE)
            .otherwise(p_value)
            .alias("p_value"),
            coalesce(p_value < alpha, lit(False)).alias("shifted"),
        )
    )


def daily_shift(
    train: DataFrame, batches: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure drift from `train` per `batch_date` and `feature`, on zero-filled model inputs.

    Returns `missing_share`, `median_batch`, `median_train` and `shift_auc`, the fraction of (batch
    row, training row) pairs in which the batch value is greater, with ties counted as half.
    """
    # A null batch date identifies the training rows.
    undated_train = train.select(*features, lit(None).cast("date").alias("batch_date"))
    combined_df = batches.select(undated_train.columns).union(undated_train)
    value_or_null = nanvl("value", lit(None))
    value_counts = materialize(
        melt(combined_df, features, "double", keep=["batch_date"])
        .select("batch_date", "column_no", value_or_null.alias("known"))
        .groupBy("batch_date", "column_no", coalesce("known", lit(0.0)).alias("value"))
        .agg(count("*").alias("rows"), count_if(isnull("known")).alias("missing"))
    )
    bucketed_counts = with_range(value_counts, col("value"))
    group_cols = ["batch_date", "column_no"]
    train_median = when(isnull("batch_date"), col("median_batch"))
    medians = (
        running_totals(bucketed_counts, group_cols, ["value"], ["rows"])
        .groupBy(*group_cols)
        .agg(
            (F.sum("missing") / F.sum("rows")).alias("missing_share"),
            median_from_running_totals("value", "rows").alias("median_batch"),
        )
        .withColumn(
            "median_train", F.max(train_median).over(Window.partitionBy("column_no"))
        )
        .filter(col("batch_date").isNotNull())
    )
    return medians.join(_shift_auc(bucketed_counts), group_cols, "left").select(
        "batch_date",
        string_at(features).alias("feature"),
        "missing_share",
        "median_batch",
        "median_train",
        "shift_auc",
    )


def _shift_auc(bucketed_counts: DataFrame) -> DataFrame:
    """Rank every daily batch against the training values in a single sort.

    Each training value is duplicated to sort both before and after equal batch values. The running
    total at a batch value is then twice the number of smaller training rows, plus the tied rows.
    """
    is_train = isnull("batch_date")
    tie_breakers = when(is_train, lit([-1, 1])).otherwise(lit([0]))
    exploded_counts = bucketed_counts.withColumn(
        "place", explode(tie_breakers)
    ).withColumn("training", when(is_train, col("rows")).otherwise(0))
    percentile_rank = try_divide("training_so_far", "training_total")
    return (
        running_totals(exploded_counts, ["column_no"], ["value", "place"], ["training"])
        .filter(~is_train)
        .groupBy("batch_date", "column_no")
        .agg((F.sum(col("rows") * percentile_rank) / F.sum("rows")).alias("shift_auc"))
    )
