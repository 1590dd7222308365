"""Build the training and validation data for a challenger model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.operators.preparation import labelled, model_inputs
from riskloom.operators.sampling import with_row_draw


def prepare_examples(
    loans: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `id`, the `keep` columns, `label` and zero-filled features from labelled rows."""
    return labelled(loans).select("id", *keep, "label", *model_inputs(loans, features))


def split_new_loans(
    examples: DataFrame, validation_fraction: float, seed: int
) -> DataFrame:
    """Add `subset`: `validation` for each row with the given probability, otherwise `train`."""
    with_draw = with_row_draw(examples, seed, "validation")
    subset = when(col("draw") < validation_fraction, "validation").otherwise("train")
    return with_draw.withColumn("subset", subset).drop("draw")


def validation_rows(split_examples: DataFrame) -> DataFrame:
    """Return the new rows held out from training for every challenger in this run."""
    return split_examples.filter(col("subset") == "validation")


def retraining_set(old_examples: DataFrame, split_examples: DataFrame) -> DataFrame:
    """Union old examples (all `train`) with the split new examples, tagging each with `origin`."""
    old = old_examples.withColumns({"subset": lit("train"), "origin": lit("old")})
    return old.unionByName(
        split_examples.withColumn("origin", lit("new")).select(old.columns)
    )
