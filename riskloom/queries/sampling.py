"""Reproducible samples, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sampling
from riskloom.operators.bootstrap import bootstrap_weights
from riskloom.operators.joins import union_named
from riskloom.operators.preparation import labelled
from riskloom.plans.study import THINNING_STEP
from riskloom.queries.tables import OUTPUT_COLUMNS, table
from riskloom.settings import DEFAULTS

# Sample sizes for the baseline study and for quick exploration, respectively.
SAMPLE_SIZES = (100_000, 1_000)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each training loan to the train or test split."""
    loans = table(spark, data_dir, "loan_train").select("id", "loss")
    return sampling.random_split(loans, DEFAULTS.test_share, DEFAULTS.seed)


def systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every tenth training loan in id order."""
    loans = table(spark, data_dir, "loan_train").select("id", *OUTPUT_COLUMNS)
    return sampling.systematic_sample(loans, THINNING_STEP).select(
        "id", "row_index", *OUTPUT_COLUMNS
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an exact-size random sample of the training loans for each size in `SAMPLE_SIZES`."""
    loans = table(spark, data_dir, "loan_train").select("id", "loss")
    samples = {
        n: sampling.fixed_size_sample(loans, n, DEFAULTS.seed) for n in SAMPLE_SIZES
    }
    return union_named(samples, "sample_size")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training loan to a stratified cross-validation fold."""
    examples = labelled(table(spark, data_dir, "loan_train").select("id", "loss")).drop(
        "loss"
    )
    return sampling.stratified_folds(examples, DEFAULTS.folds, DEFAULTS.seed)


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count draws of each holdout loan per bootstrap replicate, for use as weights in any metric."""
    loans = table(spark, data_dir, "loan_holdout").select("id")
    weights = bootstrap_weights(loans, DEFAULTS.replicates, DEFAULTS.seed)
    return weights.select("replicate", "id", "copies")
