"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.preparation import missing_count
from riskloom.plans.daily import run_history
from riskloom.queries.tables import create_workspace, read_table_stream
from riskloom.schema import DELIVERY_TYPES
from riskloom.streaming import arrivals, labels, quality, scoring, training
from riskloom.streaming.ingest import DeliveryIngestor


def stream_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loan stream with the base model and return the inference table."""
    workspace = create_workspace(spark, data_dir)
    loans = read_table_stream(spark, data_dir, "loan_batches")
    scoring.start_scoring_stream(
        workspace, loans, workspace.saved_model("base")
    ).awaitTermination()
    return scoring.inference_table(workspace)


def stream_load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of batch file lines and return row counts per file."""
    ingestor = DeliveryIngestor(create_workspace(spark, data_dir))
    ingestor.load(read_table_stream(spark, data_dir, "batch_lines")).awaitTermination()
    return ingestor.tally()


def stream_upsert_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming labelled loans into the training table and return the merged table."""
    workspace = create_workspace(spark, data_dir)
    training.start_loan_upsert_stream(
        workspace, read_table_stream(spark, data_dir, "loan_batches")
    ).awaitTermination()
    merged = workspace.training_table.read(lambda df: {"n_missing": missing_count(df)})
    return merged.select("id", *DELIVERY_TYPES, "loss", "n_missing")


def stream_batch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the loan stream and return arrival statistics per daily batch."""
    workspace = create_workspace(spark, data_dir)
    arrivals.start_arrival_report_stream(
        workspace, read_table_stream(spark, data_dir, "loan_batches")
    ).awaitTermination()
    return arrivals.arrival_report(workspace)


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loan and label streams and return each loan with its latest loss report."""
    workspace = create_workspace(spark, data_dir)
    loans = read_table_stream(spark, data_dir, "loan_batches")
    loss_reports = read_table_stream(spark, data_dir, "loan_labels")
    labels.start_label_stream(workspace, loans, loss_reports).awaitTermination()
    return labels.labelled_loans(workspace)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the score stream and return the AUC and alert status per run and model."""
    workspace = create_workspace(spark, data_dir, scheduled=True)
    quality.start_quality_monitor(
        workspace, read_table_stream(spark, data_dir, "score_log")
    ).awaitTermination()
    return quality.quality_report(workspace)


def stream_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as loans arrive and return one row per triggered run with its promotion result."""
    workspace = create_workspace(spark, data_dir, scheduled=True)
    loans = read_table_stream(spark, data_dir, "loan_batches")
    training.retrain_on_arrival(workspace, loans).awaitTermination()
    return run_history(workspace).withColumnRenamed("n_rows", "n_validation")
