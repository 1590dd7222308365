"""Score loans with tree models. Scoring needs no shuffle and reads only features used in splits."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from riskloom.functions.kernels import (
    PackedModel,
    make_margin_kernel,
    make_staged_margins_kernel,
)
from riskloom.functions.outcomes import predicted_default
from riskloom.models.ensemble import TreeEnsemble
from riskloom.operators.ordering import mark_best
from riskloom.operators.preparation import labelled, model_inputs, with_label
from riskloom.operators.roc import score_and_compute_auc, exact_auc
from riskloom.operators.wide import string_array_literal
from riskloom.runtime import create_local_dataframe, materialize, parallelism
from riskloom.schema import require_columns


def _get_split_features(
    loans_df: DataFrame, models: Sequence[TreeEnsemble]
) -> list[str]:
    features = sorted(set().union(*(model.tested_features() for model in models)))
    require_columns(loans_df, features, "the table to score")
    return features


def _build_input_columns(loans_df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Build kernel inputs. A model with no splits gets a dummy column to supply the row count."""
    return model_inputs(loans_df, features) or [lit(0.0).alias("no_feature")]


def _pack_model(model: TreeEnsemble, features: list[str]) -> PackedModel:
    return [
        [
            (
                [features.index(name) for name in tree.features],
                tree.thresholds,
                np.array(tree.leaves),
            )
            for tree in trees
        ]
        for trees in model.iterations
    ]


def default_probability(loans_df: DataFrame, model: TreeEnsemble) -> Column:
    """Return a column with each loan's probability of default, treating missing values as 0."""
    features = _get_split_features(loans_df, [model])
    margin_udf = arrow_udf(make_margin_kernel(_pack_model(model, features)), "double")
    return 1 / (1 + exp(-margin_udf(*_build_input_columns(loans_df, features))))


def with_predictions(loans_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `probability` and `prediction` (1.0 for a predicted default, otherwise 0.0)."""
    scored_df = loans_df.withColumn("probability", default_probability(loans_df, model))
    return scored_df.withColumn(
        "prediction", predicted_default(col("probability")).cast("double")
    )


def scores_by_model(
    loans_df: DataFrame, models: Mapping[str, TreeEnsemble], keep_cols: Sequence[str]
) -> DataFrame:
    """Score in a single pass, returning one row per loan and `model` with `keep_cols` and `score`."""
    scores = [
        struct(lit(name), default_probability(loans_df, model))
        for name, model in models.items()
    ]
    return loans_df.select(
        *keep_cols,
        inline(array(*scores).cast("array<struct<model: string, score: double>>"))
    )


def quality_by_model(
    loans_df: DataFrame, models: Mapping[str, TreeEnsemble], group_cols: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, `mean_probability`, `n_predicted`, `n_labelled`, `auc` by group and model."""
    scored_df = materialize(
        scores_by_model(with_label(loans_df), models, [*group_cols, "label"])
    )
    keys = [*group_cols, "model"]
    totals_df = scored_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_probability"),
        count_if(predicted_default(col("score"))).alias("n_predicted"),
        count("label").alias("n_labelled"),
    )
    return totals_df.join(exact_auc(scored_df, keys).select(*keys, "auc"), keys)


def feature_ablation_importance(
    loans_df: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Compute `auc_without` and `auc_loss` per `model` and `feature` by zeroing out that feature.

    Missing values are treated as 0, so an upstream feed can stop populating a feature silently.
    Ablation measures the impact, and also ranks the features of externally trained models.
    """
    features = _get_split_features(loans_df, list(models.values()))
    feature_col = col("feature")

    def score_ablations(examples: DataFrame) -> DataFrame:
        repartitioned_df = examples.repartition(parallelism(loans_df.sparkSession))
        variants_df = repartitioned_df.withColumn(
            "feature", explode(string_array_literal([None, *features]))
        )
        ablated_cols = {
            name: when(feature_col == name, 0.0).otherwise(col(name))
            for name in features
        }
        return scores_by_model(
            variants_df.withColumns(ablated_cols), models, ["feature", "label"]
        )

    examples = labelled(loans_df).select("label", *model_inputs(loans_df, features))
    auc_df = score_and_compute_auc(examples, score_ablations, ["model", "feature"])
    baseline_auc = F.max(when(feature_col.isNull(), col("auc"))).over(
        Window.partitionBy("model")
    )
    return (
        auc_df.withColumn("auc_loss", baseline_auc - col("auc"))
        .filter(feature_col.isNotNull())
        .selectExpr("model", "feature", "auc AS auc_without", "auc_loss")
    )


def staged_scores(examples: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Return one row per example and `stage`, with its `label` and that stage's margin as `score`.

    Stages index the iterations of all models consecutively, starting at 0. Rows are repartitioned
    across all tasks before being exploded.
    """
    features = _get_split_features(examples, models)
    packed_models = [_pack_model(model, features) for model in models]
    margins_udf = arrow_udf(make_staged_margins_kernel(packed_models), "array<double>")
    inputs_df = examples.select("label", *_build_input_columns(examples, features))
    return inputs_df.repartition(parallelism(examples.sparkSession)).select(
        "label",
        posexplode_outer(margins_udf(*inputs_df.columns[1:])).alias("stage", "score"),
    )


def staged_auc(loans_df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Compute `auc`, `n_rows` and `is_best` on the labelled loans, per `model` and `iteration`."""
    model_iterations = [
        (name, index + 1)
        for name, model in models.items()
        for index in range(len(model.iterations))
    ]
    stages_df = create_local_dataframe(
        loans_df.sparkSession,
        [
            (stage, *model_iteration)
            for stage, model_iteration in enumerate(model_iterations)
        ],
        "stage int, model string, iteration int",
    )
    examples = labelled(loans_df) if model_iterations else labelled(loans_df).limit(0)
    auc_df = score_and_compute_auc(
        examples, partial(staged_scores, models=[*models.values()]), ["stage"]
    )
    curves_df = stages_df.join(auc_df, "stage", "left").select(
        "model", "iteration", "n_rows", "auc"
    )
    return mark_best(curves_df.fillna(0, ["n_rows"]), ["model"], "auc", "iteration")
