"""Distributed running totals that avoid processing a whole group in one task.

A window partitioned by group sorts each group in a single task. Here the sort key is first bucketed
into ranges of similar size. Rows are sorted within their range, and only one summary row per range
is combined at group level. The range edges affect load balancing, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, row_number, when

from riskloom.runtime import parallelism

RANGE_COLUMN = "range_no"

_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 16
_EDGE_SAMPLE_FRACTION = 0.02


def range_count(spark: SparkSession) -> int:
    """Return the target number of ranges, which also bounds the summary rows per group."""
    return min(_RANGES_PER_TASK * parallelism(spark), _MAX_RANGES)


def sample_for_edges(df: DataFrame) -> DataFrame:
    """Sample rows for estimating range edges."""
    return df.sample(_EDGE_SAMPLE_FRACTION, seed=0)


def edges_from_sample(sample_df: DataFrame, key: Column) -> list[float]:
    """Return the quantiles of a numeric `key` that split a sample into ranges of similar size.

    `approxQuantile` merges the tasks' sketches in a tree; an aggregate would send them all to one task.
    """
    n_ranges = range_count(sample_df.sparkSession)
    keys_df = sample_df.select(key.cast("double").alias("key"))
    quantiles = keys_df.approxQuantile(
        "key", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    return sorted({edge + 0.0 for edge in quantiles if math.isfinite(edge)})


def range_edges(df: DataFrame, key: Column) -> list[float]:
    """Estimate the values of a numeric `key` that split `df` into ranges of equal size."""
    return edges_from_sample(sample_for_edges(df), key)


def with_range(
    df: DataFrame, key: Column, edges: Sequence[float] | None = None
) -> DataFrame:
    """Add the index of the range that contains `key`.

    Rows with equal keys share a range, so ties should be aggregated first. Omitting `edges` costs
    an extra scan of `df` to estimate them; pass edges from a cheaper source if that is expensive.
    """
    if edges is None:
        edges = range_edges(df, key)
    splits = [-math.inf, *(edges or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits,
        inputCol="range_key",
        outputCol=RANGE_COLUMN,
        handleInvalid="keep",
    )
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    keyed_df = df.withColumn("range_key", key.cast("double") + 0.0)
    return (
        bucketizer.transform(keyed_df)
        .withColumn(RANGE_COLUMN, col(RANGE_COLUMN).cast("int"))
        .drop("range_key")
    )


def running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum `<col>_so_far` and `<col>_total` per group for `sum_cols`.

    The range column of `bucketed_df` must be non-decreasing along `order_by`. Each range starts
    with an offset row holding the sum of the preceding ranges, so the totals propagate through
    the sort without a join.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = (
        bucketed_df.groupBy(*group_cols, RANGE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            RANGE_COLUMN,
            lit(True).alias("leads_range"),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        )
    )
    range_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(desc("leads_range"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for name in sum_cols:
        totals[f"{name}_so_far"] = F.sum(name).over(range_window)
        totals[f"{name}_total"] = first(f"{name}_total").over(range_window)
    return (
        bucketed_df.unionByName(range_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter(col("leads_range").isNull())
        .drop("leads_range", RANGE_COLUMN)
    )


def with_row_index(
    bucketed_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `row_index`, the row's 0-based position within its group when sorted by `order_by`."""
    running_counts = running_totals(
        bucketed_df.withColumn("rows", lit(1)), group_cols, order_by, ["rows"]
    )
    indexed_df = running_counts.withColumn("row_index", col("rows_so_far") - 1)
    return indexed_df.drop("rows", "rows_so_far", "rows_total")


def median_from_running_totals(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the exact median of `value_col`, given running totals of `count_col`."""
    running_count = col(f"{count_col}_so_far")
    total_count = col(f"{count_col}_total")
    has_rows = col(count_col) > 0
    lower = F.min(when(has_rows & (2 * running_count >= total_count), col(value_col)))
    upper = F.min(when(has_rows & (2 * running_count > total_count), col(value_col)))
    return lower / 2 + upper / 2


def mark_best(
    curve: DataFrame, group_cols: Sequence[str], value_col: str, step_col: str
) -> DataFrame:
    """Flag each group's highest non-null `value_col` as `is_best`; ties go to the lowest `step_col`.

    Intended for curves whose length is set by configuration, such as one point per boosting iteration.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(value_col), step_col)
    )
    return curve.withColumn("is_best", (rank == 1) & col(value_col).isNotNull())
