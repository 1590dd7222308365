"""Training and validation data made from the training set, the batches and the loss reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from riskloom.operators.labels import attach_reports
from riskloom.operators.leakage import unseen_loans
from riskloom.operators.preparation import missing_count, nonzero_count
from riskloom.operators.retraining import (
    prepare_examples,
    retraining_set,
    split_new_loans,
)
from riskloom.plans.training_sets import export_holdout, merge_batches, store_enriched
from riskloom.queries.tables import OUTPUT_COLUMNS, create_workspace, table
from riskloom.schema import DELIVERY_TYPES, PRODUCTION_FEATURES
from riskloom.settings import DEFAULTS


def export_stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned train and test sets and return each loan's split assignment."""
    exported_df = export_holdout(create_workspace(spark, data_dir))
    label = col("loss").alias("label")
    return exported_df.select(
        "id", "subset", label, nonzero_count(exported_df).alias("n_nonzero")
    )


def enrich_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all new rows to the training set without imputation, then store and return it."""
    enriched_df = store_enriched(create_workspace(spark, data_dir))
    return enriched_df.select(
        "id", *OUTPUT_COLUMNS, missing_count(enriched_df).alias("n_missing")
    )


def upsert_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches into a stored training table by id and return each loan's current row."""
    merged_df = merge_batches(create_workspace(spark, data_dir)).read()
    return merged_df.select("id", *DELIVERY_TYPES, *OUTPUT_COLUMNS)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each batch row with its loan's reported loss, falling back to the row's own loss."""
    loans_df = table(spark, data_dir, "loan_batches").select(
        "id", *DELIVERY_TYPES, "loss"
    )
    labelled_df = attach_reports(loans_df, table(spark, data_dir, "loan_labels"))
    return labelled_df.select(*loans_df.columns, "label", "label_source")


def build_retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the old and new labelled rows, holding out 30% of the new ones for validation."""
    old_df = prepare_examples(table(spark, data_dir, "loan_train"), PRODUCTION_FEATURES)
    new_df = prepare_examples(
        table(spark, data_dir, "loan_batches"), PRODUCTION_FEATURES, ["batch_date"]
    )
    examples_df = retraining_set(
        old_df, split_new_loans(new_df, DEFAULTS.test_share, DEFAULTS.seed)
    )
    feature_vector = array(*PRODUCTION_FEATURES).alias("features")
    return examples_df.select("id", "origin", "subset", "label", feature_vector)


def unseen_batch_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch loans absent from the training set, each from its earliest batch."""
    batches_df = table(spark, data_dir, "loan_batches").select(
        "id", *DELIVERY_TYPES, *OUTPUT_COLUMNS
    )
    return unseen_loans(batches_df, table(spark, data_dir, "loan_train"))
