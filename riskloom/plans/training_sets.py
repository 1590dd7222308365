"""Jobs that write training data: imputed, split, enriched, or upserted by loan id."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.errors import DataError
from riskloom.operators.joins import union_all
from riskloom.operators.preparation import (
    fill_missing,
    labelled,
    missing_count,
    parse_text_features,
)
from riskloom.operators.profiling import default_rates
from riskloom.operators.sampling import stratified_split
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import NUMERIC_TYPES, conform_to_schema, feature_columns, quoted
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files
from riskloom.sources.csv_files import read_written_csv, write_csv
from riskloom.sources.training_table import TrainingTable
from riskloom.sources.workspace import ENRICHED_CSV, HOLDOUT, TRAIN, Workspace

SUBSET_RATES = "subset_default_rates"

_SUBSET_FOLDERS = {"train": TRAIN, "test": HOLDOUT}


def store_filled(workspace: Workspace) -> DataFrame:
    """Store the training set with numeric features zero-filled and an `n_filled` count per loan."""
    train = workspace.read_train()
    train_with_counts = train.withColumn("n_filled", missing_count(train))
    filled_table = workspace.table("train_filled")
    filled_table.replace(
        fill_missing(train_with_counts, feature_columns(train, NUMERIC_TYPES))
    )
    return filled_table.read()


def export_subset(workspace: Workspace, split: DataFrame, subset: str) -> DataFrame:
    """Overwrite a subset's folder with its loans: `id`, the cleaned features and a binary `loss`."""
    output_path = workspace.path(_SUBSET_FOLDERS[subset])
    files.validate_output_path(workspace.spark, workspace.train_source, output_path)
    features = feature_columns(split)
    subset_rows = split.filter(col("subset") == subset)
    cleaned = fill_missing(
        subset_rows.selectExpr("id", *map(quoted, features), "label AS loss"), features
    )
    write_csv(cleaned, output_path, mode="overwrite")
    return read_written_csv(workspace.spark, output_path).withColumn(
        "subset", lit(subset)
    )


def export_holdout(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Write a stratified split of the labelled loans to the train and test folders.

    The outputs are checked for overlapping loan ids, and their default rates are stored as a
    report. Returns both as read back from storage, with a `subset` column.
    """
    spark = workspace.spark
    for folder in _SUBSET_FOLDERS.values():
        files.validate_output_path(
            spark, workspace.train_source, workspace.path(folder)
        )
    loans = labelled(workspace.read_train(many_passes=True))
    if settings.strict_text:
        parse_text_features(loans, strict=True)
    split = stratified_split(loans, settings.test_share, settings.seed)
    export_tasks = [
        partial(export_subset, workspace, split, subset) for subset in _SUBSET_FOLDERS
    ]
    exported = union_all(run_concurrently(spark, *export_tasks))
    outcomes = materialize(exported.select("id", "subset", "loss"))
    overlap_flags = outcomes.groupBy("id").agg(
        (F.min("subset") != F.max("subset")).alias("in_both")
    )
    n_overlapping, _ = run_concurrently(
        spark,
        overlap_flags.filter("in_both").count,
        lambda: workspace.store_report(
            SUBSET_RATES, default_rates(outcomes, ["subset"])
        ),
    )
    if n_overlapping:
        raise DataError(
            f"{n_overlapping} loans are in both the train and the test folder"
        )
    return exported


def store_enriched(workspace: Workspace) -> DataFrame:
    """Overwrite the enriched set with all original and new rows, as CSV and without imputation."""
    train = workspace.read_train()
    new_rows = conform_to_schema(workspace.read_batches(), train, "the batch")
    workspace.enriched.replace(train.union(new_rows), as_csv=True)
    return workspace.enriched.read()


def export_training_set(workspace: Workspace) -> str:
    """Export the current training set to a plain CSV folder for other tools, and return its path."""
    output_path = workspace.path(ENRICHED_CSV)
    files.validate_output_path(workspace.spark, workspace.train_source, output_path)
    write_csv(workspace.training_set(), output_path, mode="overwrite")
    return output_path


def merge_batches(workspace: Workspace) -> TrainingTable:
    """Upsert the labelled new loans into the training table by id, creating the table if needed."""
    table = workspace.training_table
    table.start_from(workspace.read_train())
    table.merge_deliveries(workspace.read_batches())
    return table
