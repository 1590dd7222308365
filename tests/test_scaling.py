"""Tests for skew handling, broadcast limits and column pruning, checking physical plans and results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from riskloom.operators.joins import (
    first_per_key,
    find_hot_keys,
    lookup_join,
    salted_join,
    semi_join,
)
from riskloom.operators.ordering import RANGE_COLUMN, running_totals, with_range
from riskloom.queries import comparison, evaluation, monitoring, sampling, training_sets
from riskloom.runtime import create_local_dataframe
from tests.support import assert_same_rows, physical_plan

N_ROWS = 90_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast and adaptive query execution disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def skewed(unaided):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return unaided.range(0, N_ROWS, 1, 16).selectExpr(
        "id AS row", "if(id % 3 = 0, 0, id) AS id"
    )


def largest_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / N_ROWS


def test_salted_join_spreads_hot_key_across_partitions(unaided, skewed):
    lookup_df = unaided.range(0, N_ROWS, 2).withColumn("found", -col("id"))
    joined_df = salted_join(skewed, lookup_df, "id")
    assert len(find_hot_keys(skewed, "id")) == 1
    assert (
        largest_partition_fraction(
            joined_df.withColumn("task", spark_partition_id()), "task"
        )
        < 0.15
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "id", "left"))


@pytest.mark.parametrize("limit, broadcast", [(1_000, True), (100, False)])
def test_lookup_join_broadcasts_only_within_limit(unaided, capsys, limit, broadcast):
    df = create_local_dataframe(
        unaided, [("a", 1), (None, 2), ("c", 3)], "name string, row int"
    )
    lookup_df = create_local_dataframe(
        unaided, [("a", "x" * 200), (None, "y")], "name string, found string"
    )
    joined_df = lookup_join(df, lookup_df, ["name"], broadcast_limit=limit)
    assert ("BroadcastHashJoin" in physical_plan(joined_df, capsys)) == broadcast
    assert_same_rows(joined_df, [("a", 1, "x" * 200), (None, 2, "y"), ("c", 3, None)])


@pytest.mark.parametrize("limit, broadcast", [(1_000, True), (10, False)])
def test_semi_join_broadcasts_only_within_limit(spark, capsys, limit, broadcast):
    matched_df = semi_join(spark.range(9), spark.range(0, 20, 4), broadcast_limit=limit)
    assert ("BroadcastHashJoin" in physical_plan(matched_df, capsys)) == broadcast
    assert_same_rows(matched_df, [(0,), (4,), (8,)])


def test_running_totals_match_window_with_balanced_partitions(skewed):
    df = skewed.selectExpr(
        "id = 0 AS hot", "exp(row / 300) AS key", "row % 7 AS amount"
    )
    bucketed_df = with_range(df, col("key"))
    assert largest_partition_fraction(bucketed_df, RANGE_COLUMN) < 0.03
    window = Window.partitionBy("hot")
    expected = df.withColumns(
        {
            "amount_total": F.sum("amount").over(window),
            "amount_so_far": F.sum("amount").over(window.orderBy("key")),
        }
    )
    assert_same_rows(
        running_totals(bucketed_df, ["hot"], ["key"], ["amount"]), expected
    )


def test_first_per_key_deduplicates_before_shuffle(skewed, capsys):
    plan = physical_plan(first_per_key(skewed, ["id"], [desc("row")]), capsys)
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    "query, most_columns",
    [
        (evaluation.roc_auc, 3),
        (evaluation.roc_curve, 4),
        (evaluation.auc_with_late_labels, 5),
        (evaluation.staged_auc_best_iteration, 10),
        (comparison.promotion_decisions, 4),
        (monitoring.leak_report, 2),
        (sampling.stratified_folds, 2),
        (training_sets.build_retraining_set, 12),
        (training_sets.unseen_batch_loans, 13),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_queries_prune_columns_and_avoid_cross_joins_and_python_udfs(
    spark, awkward, capsys, query, most_columns
):
    plan = physical_plan(query(spark, awkward.folder), capsys)
    assert (
        max(
            read_schema.count(":")
            for read_schema in re.findall(r"ReadSchema: (.*)", plan)
        )
        <= most_columns
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
