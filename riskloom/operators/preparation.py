"""Preprocess raw loan columns into model features and labels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, when

from riskloom.errors import DataError
from riskloom.functions import numbers
from riskloom.functions.outcomes import default_label
from riskloom.operators.wide import melt, string_at
from riskloom.schema import FLOATING_TYPES, NUMERIC_TYPES, feature_columns, quoted


def with_label(loans: DataFrame) -> DataFrame:
    """Add the binary `label` derived from `loss`."""
    return loans.withColumn("label", default_label())


def labelled(loans: DataFrame) -> DataFrame:
    """Filter to loans with a known outcome and add their `label`."""
    return with_label(loans.filter(col("loss").isNotNull() & ~isnan("loss")))


def fill_missing(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace missing or non-numeric values in `features` with 0, leaving other columns unchanged.

    Numeric features keep their type. Text features are parsed as doubles.
    """
    feature_set = set(features)
    return loans.selectExpr(
        *(
            (
                f"{numbers.fill_missing_with_zero(quoted(name), data_type)} AS {quoted(name)}"
                if name in feature_set
                else quoted(name)
            )
            for name, data_type in loans.dtypes
        )
    )


def model_inputs(loans: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the features as zero-filled double columns with their original names."""
    types = dict(loans.dtypes)
    return [
        expr(f"{numbers.to_model_input(quoted(name), types[name])} AS {quoted(name)}")
        for name in features
    ]


def feature_vector(loans: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the model inputs into a single array column."""
    types = dict(loans.dtypes)
    features_sql = ", ".join(
        numbers.to_model_input(quoted(name), types[name]) for name in features
    )
    return expr(f"CAST(array({features_sql}) AS array<double>)")


def _count_true(conditions: Iterable[str]) -> Column:
    """Count the conditions that are true for each row.

    A flat array compiles to short methods, whereas a sum of hundreds of terms would nest deeply.
    """
    flags = f"CAST(array({', '.join(conditions)}) AS array<boolean>)"
    return expr(f"size(array_remove({flags}, false))")


def missing_count(loans: DataFrame) -> Column:
    """Count the null or NaN numeric features in each row."""
    null_checks = [
        f"{quoted(name)} IS NULL" for name in feature_columns(loans, NUMERIC_TYPES)
    ]
    nan_checks = [
        f"isnan({quoted(name)})" for name in feature_columns(loans, FLOATING_TYPES)
    ]
    return _count_true([*null_checks, *nan_checks])


def nonzero_count(filled_loans: DataFrame) -> Column:
    """Count the nonzero features in each row. Expects `fill_missing` to have run on all features."""
    features_sql = ", ".join(
        f"double({quoted(name)})" for name in feature_columns(filled_loans)
    )
    return expr(f"size(array_remove(CAST(array({features_sql}) AS array<double>), 0D))")


def null_count(loans: DataFrame) -> Column:
    """Count the null features of any type in each row."""
    return _count_true(f"{quoted(name)} IS NULL" for name in feature_columns(loans))


def parse_text_features(loans: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per loan and text feature: `id`, `feature`, `raw_text`, `number` and `outcome`.

    The outcome is `number`, `missing` (parsed as 0) or `bad` (non-numeric). With `strict`,
    non-numeric text raises a `DataError` that lists the affected columns.
    """
    features = feature_columns(loans, ["string"])
    is_missing = expr(numbers.is_missing_text(numbers.trim_whitespace("value")))
    number = when(is_missing, 0.0).otherwise(expr(numbers.parse_number("value")))
    outcome = (
        when(is_missing, "missing")
        .when(col("number").isNull(), "bad")
        .otherwise("number")
    )
    parsed_df = (
        melt(loans, features, "string", keep=["id"])
        .withColumn("number", number)
        .select(
            "id",
            string_at(features).alias("feature"),
            col("value").alias("raw_text"),
            "number",
            outcome.alias("outcome"),
        )
    )
    if strict:
        invalid_df = (
            parsed_df.filter("outcome = 'bad'").groupBy("feature").agg(F.min("id"))
        )
        error_locations = [
            f"{feature} (first at loan {loan_id})"
            for feature, loan_id in sorted(invalid_df.collect())
        ]
        if error_locations:
            raise DataError(f"text that is no number in {', '.join(error_locations)}")
    return parsed_df
