"""Equal-width histograms per group, including empty bins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from riskloom.operators.bootstrap import drop_original_replicate
from riskloom.operators.joins import lookup_join

BINS = 10


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bins: int = BINS
) -> DataFrame:
    """Bin each group's finite values between their minimum and maximum.

    Returns the 1-based `bin_no`, the overall range `range_low` to `range_high`, the bin edges
    `bin_low` and `bin_high`, and `n_rows`. Only the last bin includes its upper edge. If all values
    are equal, the range is padded by 0.5 on each side.
    """
    finite_values = df.select(*group_cols, value_col).filter(
        F.abs(value_col) < math.inf
    )
    bounds = finite_values.groupBy(*group_cols).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    return _count_by_bin(
        lookup_join(finite_values, bounds, group_cols), group_cols, value_col, bins
    )


def replicate_histogram(
    aucs: DataFrame, group_cols: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram of each group's bootstrapped AUCs, with `n_replicates` per bin.

    Each group has only one row per replicate, so a window can compute its minimum and maximum.
    """
    group_window = Window.partitionBy(*group_cols)
    aucs_with_bounds = (
        drop_original_replicate(aucs)
        .filter(col("auc").isNotNull())
        .withColumns(
            {
                "least": F.min("auc").over(group_window),
                "greatest": F.max("auc").over(group_window),
            }
        )
    )
    return _count_by_bin(aucs_with_bounds, group_cols, "auc", bins).select(
        *group_cols,
        "bin_no",
        "bin_low",
        "bin_high",
        col("n_rows").cast("int").alias("n_replicates"),
    )


def _count_by_bin(
    values_with_bounds: DataFrame, group_cols: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    min_value = col("least")
    max_value = col("greatest")
    is_constant = min_value == max_value
    scaled_value = when(is_constant, 0.5).otherwise(
        (col(value_col) - min_value) / (max_value - min_value)
    )
    padding = when(is_constant, 0.5).otherwise(0.0)
    low = min_value - padding
    high = max_value + padding

    def get_bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + (high - low) * index / bins)

    bin_index = col("slot")
    return (
        values_with_bounds.withColumn(
            "slot", least(floor(bins * scaled_value), lit(bins - 1))
        )
        .groupBy(*group_cols, min_value, max_value)
        .agg(array(*(count_if(bin_index == i) for i in range(bins))).alias("sizes"))
        .select(
            *group_cols,
            min_value,
            max_value,
            posexplode("sizes").alias("slot", "n_rows"),
        )
        .select(
            *group_cols,
            (bin_index + 1).alias("bin_no"),
            low.alias("range_low"),
            high.alias("range_high"),
            get_bin_edge(bin_index).alias("bin_low"),
            get_bin_edge(bin_index + 1).alias("bin_high"),
            "n_rows",
        )
    )
