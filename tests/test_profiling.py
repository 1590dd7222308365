"""Tests for profiling and data preparation behaviour not covered by the reference SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.errors import DataError
from riskloom.operators import profiling
from riskloom.operators.preparation import (
    fill_missing,
    missing_count,
    parse_text_features,
)
from riskloom.plans.training_sets import store_filled
from riskloom.queries import profiling as queries
from riskloom.queries import profiling_sql
from riskloom.queries.common_sql import NUMERIC_FEATURES
from riskloom.runtime import create_local_dataframe
from tests.support import NAN, as_pandas, assert_same_rows


def test_approximate_distinct_counts(spark, tables):
    exact = tables.sql(profiling_sql.COLUMN_COUNTS).to_pandas()
    merged = as_pandas(queries.distinct_counts_approx(spark, tables.folder)).merge(
        exact
    )
    tolerance = np.where(
        merged.n_distinct <= 1, 0, np.maximum(2, 0.05 * merged.n_distinct)
    )
    assert len(merged) == len(exact)
    assert (
        merged.n_values + merged.n_null == tables.arrow("loan_train").num_rows
    ).all()
    assert ((merged.n_distinct_approx - merged.n_distinct).abs() <= tolerance).all()


def test_sketches_are_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).select(F.pow("id", 2).alias("f1"))
    n_distinct = (
        profiling.approximate_distinct_counts(df, ["f1"]).first().n_distinct_approx
    )
    median = profiling.approximate_feature_summary(df, ["f1"]).first().median_approx
    assert n_distinct == pytest.approx(300_000, rel=0.05)
    assert median**0.5 == pytest.approx(150_000, rel=0.01)


def test_approximate_feature_summary(spark, tables):
    loans = tables.frame("loan_train")
    summary = queries.feature_summary_approx(spark, tables.folder).collect()
    assert sorted(row.feature for row in summary) == sorted(NUMERIC_FEATURES)
    for feature, n_values, min_value, max_value, median in summary:
        values = loans[feature].dropna()
        assert n_values == len(values)
        if values.empty:
            assert (min_value, max_value, median) == (None, None, None)
        else:
            assert (min_value, max_value) == (values.min(), values.max())
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.505 * n_values + 1
            )


def test_large_integers_stay_distinct(spark):
    df = create_local_dataframe(
        spark, [(2**62, 0), (2**62 + 1, 7)], "f25 bigint, loss int"
    )
    assert profiling.column_counts(df, ["f25"]).first().n_distinct == 2
    assert (
        profiling.approximate_distinct_counts(df, ["f25"]).first().n_distinct_approx
        == 2
    )
    assert_same_rows(profiling.top_features_by_auc(df, 5), [(1, "f25", 1.0, 0.5)])


def test_empty_table_profile_includes_all_columns(spark):
    empty_df = create_local_dataframe(spark, [], "f1 double, f50 string")
    counts = profiling.column_counts(empty_df, empty_df.columns)
    assert_same_rows(counts, [("f1", 0, 0, 0, 0), ("f50", 0, 0, 0, 0)])
    assert_same_rows(
        profiling.feature_summary(empty_df, ["f1"]), [("f1", 0, None, None, None)]
    )


def test_column_kinds_follow_custom_rules(spark):
    df = spark.range(12).selectExpr(
        "id % 2 AS key",
        "id % 3 AS few",
        "id % 4 AS more",
        "CAST(id % 3 AS string) AS `odd name.`",
        "CAST(0 AS decimal(24, 0)) AS amount",
    )
    kinds = profiling.column_kinds(df, ["key"], few_values=3, discrete_types=["bigint"])
    expected = ["other", "discrete", "continuous", "categorical", "continuous"]
    assert_same_rows(kinds.select("column_name", "kind"), zip(df.columns, expected))


def test_fill_missing_fills_only_listed_features(spark):
    df = create_local_dataframe(
        spark, [(NAN, None, None, "NA")], "f1 double, f2 int, f3 double, f50 string"
    )
    assert_same_rows(fill_missing(df, ["f1", "f2", "f50"]), [(0.0, 0, None, 0.0)])


def test_filled_table_preserves_schema_and_has_no_missing_values(workspace):
    train_df = workspace.read_train()
    filled_df = store_filled(workspace)
    assert filled_df.drop("n_filled").dtypes == train_df.dtypes
    assert filled_df.where(missing_count(filled_df) > 0).isEmpty()
    assert_same_rows(
        filled_df.select("id", "f50", "loss"), train_df.select("id", "f50", "loss")
    )


def test_strict_parsing_error_names_invalid_column(spark):
    rows = [(1, "NA", "2"), (2, " 5", "five")]
    df = create_local_dataframe(spark, rows, "id bigint, f50 string, f100 string")
    assert parse_text_features(df.drop("f100"), strict=True).count() == 2
    with pytest.raises(DataError, match=r"in f100 \(first at loan 2\)"):
        parse_text_features(df, strict=True)
