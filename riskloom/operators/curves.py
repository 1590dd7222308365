"""Per-group ROC curves, full or downsampled for plotting, built from the score counts of `roc`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.operators.ordering import RANGE_COLUMN, running_totals, with_range

CURVE_POINTS = 1000


def _cumulative_rates(
    counts: DataFrame, group_cols: Sequence[str], edges: Sequence[float] | None
) -> DataFrame:
    """Compute running totals in descending score order, with the `fpr` and `tpr` at each score."""
    bucketed = with_range(counts, col("score"), edges).withColumns(
        {RANGE_COLUMN: -col(RANGE_COLUMN), "points": expr("int(defaults + repaid > 0)")}
    )
    totals = running_totals(
        bucketed, group_cols, [desc("score")], ["defaults", "repaid", "points"]
    )
    return totals.withColumns(
        {
            "fpr": try_divide("repaid_so_far", "repaid_total"),
            "tpr": try_divide("defaults_so_far", "defaults_total"),
            "on_curve": expr("points > 0 AND defaults_total > 0 AND repaid_total > 0"),
        }
    )


def roc_curve(
    counts: DataFrame, group_cols: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Return every point of each group's ROC curve: `point_no`, `threshold`, `fpr` and `tpr`.

    The endpoints (0, 0) and (1, 1) are added with a null threshold. Groups missing either class
    are omitted.
    """

    def make_endpoint(point_no: Column, rate: float) -> Column:
        return struct(
            point_no.alias("point_no"),
            lit(None).cast("double").alias("threshold"),
            lit(rate).alias("fpr"),
            lit(rate).alias("tpr"),
        )

    point_no = col("points_so_far")
    with_endpoints = array(
        when(point_no == 1, make_endpoint(point_no - 1, 0.0)),
        struct(
            point_no.alias("point_no"), col("score").alias("threshold"), "fpr", "tpr"
        ),
        when(point_no == col("points_total"), make_endpoint(point_no + 1, 1.0)),
    )
    points = (
        _cumulative_rates(counts, group_cols, edges)
        .filter("on_curve")
        .select(*group_cols, inline(with_endpoints))
    )
    return points.filter(col("point_no").isNotNull())


def curve_segments(
    counts: DataFrame,
    group_cols: Sequence[str],
    edges: Sequence[float] | None = None,
    max_points: int = CURVE_POINTS,
) -> DataFrame:
    """Reduce each curve to a bounded number of segments for `downsample_curve` and `curve_area`.

    A curve with more than `max_points` points is split into `max_points / 2` equal-width segments
    of fpr + tpr; otherwise each point is its own segment. A segment stores its endpoints (`ends`)
    and its contribution to the Mann-Whitney U statistic (`wins`).
    """

    def make_point(fpr: Column, tpr: Column) -> Column:
        return struct(fpr.alias("fpr"), tpr.alias("tpr"))

    bucket = floor((col("fpr") + col("tpr")) / 2 * (max_points // 2))
    segment_id = when(
        col("points_total") <= max_points, col("points_so_far")
    ).otherwise(bucket)
    endpoints = array(
        when(F.min("points_so_far") == 1, make_point(lit(0.0), lit(0.0))),
        when(col("stretch") > 0, make_point(F.min("fpr"), F.min("tpr"))),
        make_point(F.max("fpr"), F.max("tpr")),
    )
    return (
        _cumulative_rates(counts, group_cols, edges)
        .withColumn("stretch", when(col("on_curve"), segment_id))
        .groupBy(*group_cols, "stretch")
        .agg(
            array_distinct(array_compact(endpoints)).alias("ends"),
            F.sum(expr("repaid * (defaults_so_far - defaults / 2)")).alias("wins"),
            F.max(expr("double(defaults_total) * repaid_total")).alias("pairs"),
        )
    )


def downsample_curve(segments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `point_no`, `fpr` and `tpr` for a subset of each exact curve, including its endpoints.

    Keeps at most `max_points + 1` points per curve (see `curve_segments`). Long steps retain both
    endpoints, so the area changes by less than `1 / max_points`.
    """
    points = segments.filter(col("stretch").isNotNull()).select(
        *group_cols, inline("ends")
    )
    point_no = (
        row_number().over(Window.partitionBy(*group_cols).orderBy("fpr", "tpr")) - 1
    )
    return points.select(*group_cols, point_no.alias("point_no"), "fpr", "tpr")


def curve_area(segments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's exact `auc` without another data pass, or null if a class is missing."""
    return segments.groupBy(*group_cols).agg(
        try_divide(F.sum("wins"), F.max("pairs")).alias("auc")
    )
