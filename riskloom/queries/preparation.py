"""Queries that derive labels, imputed features and feature vectors from the raw training table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.preparation import (
    feature_vector,
    parse_text_features,
    with_label,
)
from riskloom.plans.training_sets import store_filled
from riskloom.queries.tables import OUTPUT_COLUMNS, create_workspace, table
from riskloom.schema import feature_columns


def binarise_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a binary default label from each training loan's loss, preserving nulls."""
    return with_label(table(spark, data_dir, "loan_train").select("id", "loss"))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zero-imputed training table and return each loan with its imputed value count."""
    return store_filled(create_workspace(spark, data_dir)).select(
        "id", *OUTPUT_COLUMNS, "n_filled"
    )


def text_features_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each string feature value and classify it as `number`, `missing` or `bad`."""
    return parse_text_features(table(spark, data_dir, "loan_train"))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training loan's label and a numeric array of all its features."""
    loans = table(spark, data_dir, "loan_train")
    vector = feature_vector(loans, feature_columns(loans))
    return with_label(loans).select("id", "label", vector.alias("features"))
