"""Data profiling queries for the loan tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators import profiling
from riskloom.operators.joins import union_named
from riskloom.operators.preparation import labelled
from riskloom.operators.splits import rank_by_best_split
from riskloom.plans.study import SHORTLIST
from riskloom.queries.tables import LOAN_TABLES, OUTPUT_COLUMNS, table
from riskloom.schema import NUMERIC_TYPES, PRODUCTION_FEATURES, feature_columns

PREVIEW_ROWS = 5


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct loans and columns by type for each of the three loan tables."""
    shapes = {
        name: profiling.table_shape(table(spark, data_dir, name))
        for name in LOAN_TABLES
    }
    return union_named(shapes, "table_name")


def first_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the training loans with the smallest ids."""
    loans = table(spark, data_dir, "loan_train").select("id", *OUTPUT_COLUMNS)
    return loans.orderBy("id").limit(PREVIEW_ROWS)


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each training column as discrete, categorical, continuous or other."""
    return profiling.column_kinds(table(spark, data_dir, "loan_train"))


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of missing and distinct values in each training column."""
    loans = table(spark, data_dir, "loan_train")
    return profiling.column_counts(loans, loans.columns)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training column's cardinality, for when exact counts are too expensive."""
    loans = table(spark, data_dir, "loan_train")
    return profiling.approximate_distinct_counts(loans, loans.columns)


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training loans per loss value and per label to show the class imbalance."""
    return profiling.loss_counts(table(spark, data_dir, "loan_train").select("loss"))


def default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of the training set, the holdout set and each daily batch."""
    null_date = lit(None).cast("date").alias("batch_date")
    train, holdout, batches = (table(spark, data_dir, name) for name in LOAN_TABLES)
    rates = {
        "train": profiling.default_rates(train).select(null_date, "*"),
        "holdout": profiling.default_rates(holdout).select(null_date, "*"),
        "batch": profiling.default_rates(batches, ["batch_date"]),
    }
    return union_named(rates, "data_set")


def discrete_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan count and default rate per value of each discrete or categorical feature."""
    return profiling.discrete_value_counts(table(spark, data_dir, "loan_train"))


def production_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, maximum and median of each production feature."""
    return profiling.feature_summary(
        table(spark, data_dir, "loan_train"), PRODUCTION_FEATURES
    )


def feature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate median of each numeric feature."""
    loans = table(spark, data_dir, "loan_train")
    return profiling.approximate_feature_summary(
        loans, feature_columns(loans, NUMERIC_TYPES)
    )


def single_feature_auc_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most predictive numeric features by univariate AUC, without fitting a model."""
    return profiling.top_features_by_auc(
        table(spark, data_dir, "loan_train"), SHORTLIST
    )


def rank_features_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by the gain of their best single split, with no minimum leaf size."""
    loans = table(spark, data_dir, "loan_train")
    return rank_by_best_split(labelled(loans), feature_columns(loans))
