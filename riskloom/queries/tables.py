"""Access to the lender's input tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import scratch_folder
from riskloom.schema import PRODUCTION_FEATURES
from riskloom.sources.inputs import read_input, read_stream
from riskloom.sources.workspace import Workspace

LOAN_TABLES = ("loan_train", "loan_holdout", "loan_batches")

# The subset of the 802 loan columns that reports include after the id.
OUTPUT_COLUMNS = (*PRODUCTION_FEATURES, "loss")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a batch DataFrame."""
    return read_input(spark, table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a streaming DataFrame."""
    return read_stream(spark, table_path(data_dir, name))


def create_workspace(
    spark: SparkSession, data_dir: str, scheduled: bool = False
) -> Workspace:
    """Create an empty workspace over the input tables, including `scoring_runs` if `scheduled`."""
    return Workspace(
        spark,
        scratch_folder(spark, "workspace"),
        train=table_path(data_dir, "loan_train"),
        holdout=table_path(data_dir, "loan_holdout"),
        batches=table_path(data_dir, "loan_batches"),
        models=table_path(data_dir, "model_trees"),
        schedule=table_path(data_dir, "scoring_runs") if scheduled else None,
    )
