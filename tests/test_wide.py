"""Tests for unpivoting columns into (column, value) rows."""

from riskloom.operators.preparation import model_inputs
from riskloom.operators.wide import melt
from riskloom.runtime import create_local_dataframe
from tests.support import assert_same_rows, physical_plan


def test_melt_parses_string_column_once(spark, capsys):
    loans_df = spark.range(3).selectExpr("string(id) AS f50")
    melted_df = melt(
        loans_df.select(*model_inputs(loans_df, ["f50"])), ["f50"], "double"
    )
    assert physical_plan(melted_df, capsys).count("RLIKE") == 1
    assert_same_rows(melted_df, [(0, 0.0), (0, 1.0), (0, 2.0)])


def test_melt_preserves_nulls_and_duplicate_rows(spark):
    loans_df = create_local_dataframe(
        spark, [(None, None, None), (1, 7, "")] * 2, "id int, f2 int, f50 string"
    )
    expected = [(None, 0, None), (None, 1, None), (1, 0, "7"), (1, 1, "")] * 2
    assert_same_rows(melt(loans_df, ["f2", "f50"], "string", ["id"]), expected)


def test_melt_returns_empty_result_without_rows_or_columns(spark):
    assert_same_rows(melt(spark.range(0), ["id"], "double"), [])
    assert_same_rows(melt(spark.range(3), [], "double", ["id"]), [])
