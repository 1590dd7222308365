"""Queries for delivered CSV files: ingestion, validation and schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.deliveries import infer_schema, validate_lines, rejected_lines
from riskloom.operators.preparation import null_count
from riskloom.plans.file_scoring import score_files
from riskloom.plans.ingest import load_files
from riskloom.queries.tables import OUTPUT_COLUMNS, create_workspace, table, table_path


def load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into a typed table and a quarantine table, and return the accepted lines."""
    workspace = create_workspace(spark, data_dir)
    loans = load_files(workspace, table_path(data_dir, "batch_lines")).loans()
    return loans.select(
        "file_name", "line_no", "id", *OUTPUT_COLUMNS, null_count(loans).alias("n_null")
    )


def validate_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that fails validation, with the reason and the offending column."""
    return rejected_lines(validate_lines(table(spark, data_dir, "batch_lines"))).drop(
        "line_text"
    )


def infer_batch_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column across all files, as the basis for a fixed schema."""
    return infer_schema(table(spark, data_dir, "batch_lines"))


def score_unknown_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw lines of unknown schema with the base model, and return the predictions and AUC."""
    workspace = create_workspace(spark, data_dir)
    source = table_path(data_dir, "batch_lines")
    auc, scored = score_files(workspace, workspace.calendar().latest(), source, "base")
    predictions = scored.select(
        "file_name", "line_no", "id", "label", "probability", "prediction"
    )
    return predictions.withColumn("auc", lit(auc).cast("double"))
