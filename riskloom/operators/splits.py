"""Rank features by their best single split, which also surfaces predictive sparse flags."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from riskloom.operators.ordering import running_totals, with_range
from riskloom.operators.preparation import model_inputs
from riskloom.operators.roc import pair_count
from riskloom.operators.wide import melt
from riskloom.runtime import jit_sized_methods, create_local_dataframe, materialize

_RANKING_SCHEMA = (
    "feature_rank int, feature string, n_nonzero bigint, threshold double, n_above bigint, "
    "rate_above double, rate_rest double, gain double"
)
# Floating-point gains within this relative tolerance are compared again as exact fractions.
_ROUNDING_TOLERANCE = 1e-12


def _candidate_splits(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each side's loan and default counts and a rounded `gain` per feature and threshold."""
    inputs = examples.select("label", *model_inputs(examples, features))
    # Codegen fuses the scan and fill of a feature batch into a method too large to JIT-compile.
    with jit_sized_methods(examples.sparkSession):
        counts = materialize(
            melt(inputs, features, "double", ["label"])
            .groupBy("column_no", "value")
            .agg(count("*").alias("loans"), F.sum("label").alias("defaults"))
        ).withColumn("nonzero", when(col("value") != 0, col("loans")).otherwise(0))
    count_cols = ["loans", "defaults", "nonzero"]
    totals = running_totals(
        with_range(counts, col("value")), ["column_no"], ["value"], count_cols
    )
    split_counts = totals.filter("loans_so_far < loans_total").selectExpr(
        "column_no",
        "nonzero_total AS n_nonzero",
        "value + 0D AS threshold",
        "loans_total - loans_so_far AS n_above",
        "defaults_total - defaults_so_far AS defaults_above",
        "loans_so_far AS n_rest",
        "defaults_so_far AS defaults_rest",
    )
    n_above = col("n_above")
    n_rest = col("n_rest")
    scaled_diff = pair_count(col("defaults_above"), n_rest) - pair_count(
        col("defaults_rest"), n_above
    )
    return split_counts.withColumn(
        "gain", scaled_diff.cast("double") ** 2 / n_above / n_rest / (n_above + n_rest)
    )


def rank_by_best_split(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features of labelled rows by the gain of their best split threshold.

    A threshold's `gain` is the reduction in squared error when the `n_above` rows strictly above
    it get their own default rate. Missing values are treated as 0. Gains are compared exactly;
    ties go to the smaller threshold and the earlier feature. Constant features are omitted, and
    the result is empty unless both classes are present.
    """

    def compute_exact_gain(split: dict) -> Fraction:
        n_above = split["n_above"]
        n_rest = split["n_rest"]
        scaled_diff = (
            split["defaults_above"] * n_rest - split["defaults_rest"] * n_above
        )
        return Fraction(scaled_diff**2, n_above * n_rest * (n_above + n_rest))

    def sort_key(split: dict) -> tuple:
        return -compute_exact_gain(split), split["column_no"], split["threshold"]

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best_by_feature = {}
        max_gains = np.zeros(len(features))
        for batch in batches:
            column_indices = batch["column_no"].to_numpy()
            gains = batch["gain"].to_numpy()
            np.maximum.at(max_gains, column_indices, gains)
            near_best = batch.filter(
                gains >= max_gains[column_indices] * (1 - _ROUNDING_TOLERANCE)
            )
            for split in near_best.to_pylist():
                candidates = split, best_by_feature.get(split["column_no"], split)
                best_by_feature[split["column_no"]] = min(candidates, key=sort_key)
        if best_by_feature:
            yield pa.RecordBatch.from_pylist(
                list(best_by_feature.values()), batch.schema
            )

    splits = _candidate_splits(examples, features).filter(
        "defaults_above + defaults_rest BETWEEN 1 AND n_above + n_rest - 1"
    )
    partition_best = splits.mapInArrow(select_best_splits, splits.schema).repartition(
        "column_no"
    )
    # Only one row per feature is collected to the driver.
    best_splits = (
        partition_best.mapInArrow(select_best_splits, splits.schema)
        .toArrow()
        .to_pylist()
    )
    ranking = [
        (
            rank,
            features[split["column_no"]],
            *(split[name] for name in ("n_nonzero", "threshold", "n_above")),
            split["defaults_above"] / split["n_above"],
            split["defaults_rest"] / split["n_rest"],
            float(compute_exact_gain(split)),
        )
        for rank, split in enumerate(sorted(best_splits, key=sort_key), start=1)
    ]
    return create_local_dataframe(examples.sparkSession, ranking, _RANKING_SCHEMA)
