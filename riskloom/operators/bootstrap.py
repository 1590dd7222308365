"""Poisson bootstrap of the AUC, and an A/B test that uses it to compare two models.

Resampling with replacement draws each row a Poisson(1) number of times. The n rows that share a
score and a class therefore have a combined Poisson(n) weight, so all replicates can be computed
from the score counts after a single sort, without duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from riskloom.functions.draws import uniform_to_poisson, random_key, uniform
from riskloom.functions.kernels import make_bootstrap_kernel
from riskloom.functions.outcomes import promotion_decision
from riskloom.functions.student import (
    SampleStats,
    degrees_of_freedom,
    pooled_t_statistic,
    sample_variance,
    two_sided_p_value,
)
from riskloom.runtime import parallelism
from riskloom.schema import ddl

# Replicate number reserved for the original data, without resampling.
ORIGINAL_REPLICATE = 0

# Values of the `model` column that identify the two models being compared.
OLD, NEW = "old", "new"


def bootstrap_weights(loans: DataFrame, n_replicates: int, seed: int) -> DataFrame:
    """Return one row per loan and `replicate`, with its Poisson weight in `copies`."""
    repartitioned = loans.repartition(parallelism(loans.sparkSession))
    return (
        repartitioned.withColumn(
            "replicate", explode(sequence(lit(1), lit(n_replicates)))
        )
        .withColumn("draw", uniform(seed, "resample", "id", "replicate"))
        .withColumn("copies", uniform_to_poisson(col("draw")))
        .drop("draw")
    )


def bootstrap_auc(
    counts: DataFrame, group_cols: Sequence[str], n_replicates: int, seed: int
) -> DataFrame:
    """Compute `n_drawn` and the exact `auc` per group and `replicate`, including replicate 0.

    The score counts are range-partitioned by group and score, so a large group spans many tasks.
    Each task computes at most one partial aggregate per group and replicate, and these are merged
    in score order. Random draws depend only on the seed, the group and the score.
    """
    partition_cols = [*group_cols, "score"]
    summary_types = {
        **dict(counts.select(*partition_cols).dtypes),
        "replicate": "int",
        "defaults": "bigint",
        "repaid": "bigint",
        "wins": "double",
    }
    summaries = (
        counts.repartitionByRange(parallelism(counts.sparkSession), *partition_cols)
        .select(
            *partition_cols,
            "defaults",
            "repaid",
            random_key(seed, "group", *group_cols).alias("group_key"),
            random_key(seed, "bootstrap", *partition_cols).alias("cell_key"),
        )
        .sortWithinPartitions("group_key", "score")
        .mapInArrow(
            make_bootstrap_kernel(list(group_cols), n_replicates), ddl(summary_types)
        )
    )
    defaults = col("defaults").cast("double")
    repaid = col("repaid")
    score_window = Window.partitionBy(*group_cols, "replicate").orderBy("score")
    u_statistic = col("wins") + defaults * (F.sum(repaid).over(score_window) - repaid)
    return (
        summaries.withColumn("wins", u_statistic)
        .groupBy(*group_cols, "replicate")
        .agg(
            F.sum(col("defaults") + repaid).alias("n_drawn"),
            try_divide(F.sum("wins"), F.sum(defaults) * F.sum(repaid)).alias("auc"),
        )
    )


def drop_original_replicate(aucs: DataFrame) -> DataFrame:
    """Filter a `bootstrap_auc` result to the resampled replicates."""
    return aucs.filter(col("replicate") != ORIGINAL_REPLICATE)


def compare_models(
    aucs: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    """Run a t-test of the old against the new `model` in each group of a `bootstrap_auc` result.

    Returns each model's original `n_rows_*` and `auc_*`, its replicates' `n_*`, `mean_*` and
    `sd_*`, then `t_statistic`, `p_value`, `decision` and `auc_best` (the selected model's AUC).
    The test determines whether the models differ; the original AUCs determine which is better.
    """
    agg_exprs = []
    for model in (OLD, NEW):
        is_model = col("model") == model
        is_original = is_model & (col("replicate") == ORIGINAL_REPLICATE)
        resampled_auc = when(is_model & ~is_original, col("auc"))
        agg_exprs += [
            coalesce(F.max(when(is_original, col("n_drawn"))), lit(0)).alias(
                f"n_rows_{model}"
            ),
            F.max(when(is_original, col("auc"))).alias(f"auc_{model}"),
            count(resampled_auc).cast("int").alias(f"n_{model}"),
            avg(resampled_auc).alias(f"mean_{model}"),
            sqrt(sample_variance(resampled_auc)).alias(f"sd_{model}"),
        ]
    old, new = (
        SampleStats(col(f"n_{model}"), col(f"mean_{model}"), F.pow(f"sd_{model}", 2))
        for model in (OLD, NEW)
    )
    auc_old = col("auc_old")
    auc_new = col("auc_new")
    return (
        aucs.groupBy(*group_cols)
        .agg(*agg_exprs)
        .withColumn("t_statistic", pooled_t_statistic(old, new))
        .withColumn(
            "p_value",
            two_sided_p_value(col("t_statistic"), degrees_of_freedom(old, new)),
        )
        .withColumn(
            "decision", promotion_decision(auc_old, auc_new, col("p_value"), alpha)
        )
        .withColumn(
            "auc_best", when(col("decision") == "promote", auc_new).otherwise(auc_old)
        )
    )
