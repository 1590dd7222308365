"""Compute the area under the ROC curve (AUC) per group.

Scored rows have a `score` and a 0/1 `label`. All computations use score counts: one row per group
and distinct score with its number of `defaults` and of `repaid` loans. Tied scores are aggregated
before the first shuffle, so repeated scores cannot cause data skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    shiftright,
    try_divide,
    when,
)

from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import (
    RANGE_COLUMN,
    sample_for_edges,
    edges_from_sample,
    range_edges,
    with_range,
)
from riskloom.runtime import materialize

AUC_TOLERANCE = 0.001
SCORE_BINS = 8192

# Count pairs as decimals because the count overflows 64 bits at a few billion loans.
_LOAN_COUNT_TYPE = "decimal(18,0)"
_LOW_BITS = 20


def score_edges(scored: DataFrame) -> list[float]:
    """Return score range boundaries for these rows or any rows derived from them."""
    return range_edges(scored, col("score"))


def row_counts(
    scored: DataFrame, groups: Sequence[str], suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Convert each scored row to unaggregated score counts; see `score_counts`."""
    score = nanvl("score", lit(None))
    indicators = [
        (score.isNotNull() & col(f"label{suffix}").eqNullSafe(label))
        .cast("bigint")
        .alias(f"{name}{suffix}")
        for suffix in suffixes
        for name, label in (("defaults", 1), ("repaid", 0))
    ]
    return scored.select(*groups, score.alias("score"), *indicators)


def merge_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sum partial score counts into one row per group and score."""
    count_cols = [name for name in counts.columns if name not in (*groups, "score")]
    return counts.groupBy(*groups, "score").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def score_counts(
    scored: DataFrame, groups: Sequence[str], suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Count defaults and repaid loans per group and score.

    Rows without a label, or with a null or NaN score, count as neither, but their group still
    appears in the result. `suffixes` identifies the label columns to count in the same pass; the
    count columns get the same suffixes.
    """
    return merge_counts(row_counts(scored, groups, suffixes), groups)


def pair_count(left: Column, right: Column) -> Column:
    """Return the exact product of two row counts."""
    return left.cast(_LOAN_COUNT_TYPE) * right.cast(_LOAN_COUNT_TYPE)


def _sum_of_pair_counts(left: Column, right: Column) -> Column:
    """Sum products exactly, splitting high and low bits to avoid slow per-row decimals."""
    high = F.sum(left * shiftright(right, _LOW_BITS))
    low = F.sum(left * right.bitwiseAND(2**_LOW_BITS - 1))
    return high.cast("decimal(20,0)") * 2**_LOW_BITS + low


def _running_window(partition_cols: Sequence[str], *order_cols: str) -> Window:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def auc_from_counts(
    counts: DataFrame,
    groups: Sequence[str],
    edges: Sequence[float] | None = None,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Compute `n_rows`, `n_defaults`, `half_wins` and the exact `auc` per group from score counts.

    `half_wins` is twice the Mann-Whitney U: 2 for each pair in which the default scores higher and
    1 for each tie. Pairs within a score range are counted by sorting that range; pairs across
    ranges are derived from range totals. `auc` is null unless both classes are present.
    """
    range_keys = [*groups, RANGE_COLUMN]
    within_range_cols = {}
    range_aggs = []
    cross_range_cols = {}
    group_aggs = []
    for suffix in suffixes:
        names = [f"{name}{suffix}" for name in ("defaults", "repaid", "half_wins")]
        defaults, repaid, twice_u = map(col, names)
        within_range_cols[f"beaten{suffix}"] = (
            2 * F.sum(repaid).over(_running_window(range_keys, "score")) - repaid
        )
        range_twice_u = _sum_of_pair_counts(defaults, col(f"beaten{suffix}"))
        totals = [F.sum(defaults), F.sum(repaid), range_twice_u]
        range_aggs += [total.alias(name) for total, name in zip(totals, names)]
        twice_repaid_below = 2 * (
            F.sum(repaid).over(_running_window(groups, RANGE_COLUMN)) - repaid
        )
        cross_range_cols[f"half_wins{suffix}"] = twice_u + pair_count(
            defaults, twice_repaid_below
        )
        twice_n_pairs = pair_count(F.sum(defaults), 2 * F.sum(repaid)).cast("double")
        group_aggs += [
            coalesce(F.sum(defaults + repaid), lit(0)).alias(f"n_rows{suffix}"),
            coalesce(F.sum(defaults), lit(0)).alias(f"n_defaults{suffix}"),
            F.sum(twice_u).alias(f"half_wins{suffix}"),
            try_divide(F.sum(twice_u).cast("double"), twice_n_pairs).alias(
                f"auc{suffix}"
            ),
        ]
    ranges = with_range(counts, col("score"), edges).withColumns(within_range_cols)
    ranges = ranges.groupBy(*range_keys).agg(*range_aggs)
    return ranges.withColumns(cross_range_cols).groupBy(*groups).agg(*group_aggs)


def exact_auc(
    scored: DataFrame,
    groups: Sequence[str] = (),
    edges: Sequence[float] | None = None,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Compute exact AUC of scored rows per group, counting ties as half; see `auc_from_counts`."""
    edges = score_edges(scored) if edges is None else edges
    return auc_from_counts(
        score_counts(scored, groups, suffixes), groups, edges, suffixes
    )


def score_and_compute_auc(
    examples: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    groups: Sequence[str],
) -> DataFrame:
    """Score rows and compute `exact_auc`. Scoring is costly, so range edges come from a sample."""
    edges = edges_from_sample(score_fn(sample_for_edges(examples)), col("score"))
    return exact_auc(score_fn(examples), groups, edges)


def bin_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Assign score counts to fixed-width bins over [0, 1], as input for `merge_bins`."""
    clamped = least(greatest("score", lit(0.0)), lit(1.0))
    labelled_score = when(col("defaults") + col("repaid") > 0, col("score"))
    return counts.select(
        *groups,
        floor(clamped * SCORE_BINS).alias("bin"),
        "defaults",
        "repaid",
        labelled_score.alias("lowest"),
        labelled_score.alias("highest"),
    )


def merge_bins(bins: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and bin. The bin count is bounded regardless of group size."""
    return bins.groupBy(*groups, "bin").agg(
        F.sum("defaults").alias("defaults"),
        F.sum("repaid").alias("repaid"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def auc_from_bins(
    bins: DataFrame,
    groups: Sequence[str],
    get_exact_counts: Callable[[], DataFrame],
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Compute `n_rows`, `n_defaults` and `auc_approx` per group from merged bins.

    Pairs in the same bin count as ties, an error of at most half a pair each, or none if the bin
    holds a single score. To stay within `tolerance`, groups whose error bound is too large fall
    back to the exact AUC from `get_exact_counts()`, which is only called in that case.
    """
    defaults = col("defaults").cast("double")
    repaid = col("repaid")
    n_pairs = F.sum(defaults) * F.sum(repaid)
    ambiguous_pairs = when(col("lowest") < col("highest"), defaults * repaid).otherwise(
        0.0
    )
    estimates = materialize(
        bins.withColumn(
            "beaten", F.sum(repaid).over(_running_window(groups, "bin")) - repaid / 2
        )
        .groupBy(*groups)
        .agg(
            F.sum(col("defaults") + repaid).alias("n_rows"),
            F.sum("defaults").alias("n_defaults"),
            try_divide(F.sum(defaults * col("beaten")), n_pairs).alias("auc_approx"),
            (F.sum(ambiguous_pairs) / 2 > 0.99 * tolerance * n_pairs).alias(
                "too_coarse"
            ),
        )
    )
    accepted = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse").select(*groups, "too_coarse")
    if fallback_groups.isEmpty():
        return accepted
    counts = (
        lookup_join(get_exact_counts(), fallback_groups, groups)
        .filter("too_coarse")
        .drop("too_coarse")
    )
    exact = auc_from_counts(materialize(merge_counts(counts, groups)), groups)
    return accepted.unionByName(
        exact.withColumnRenamed("auc", "auc_approx").select(accepted.columns)
    )


def approximate_auc(
    scored: DataFrame, groups: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate AUC of probabilities within `tolerance`, usually in one pass with no row sort."""
    counts = row_counts(scored, groups)
    bins = merge_bins(bin_counts(counts, groups), groups)
    return auc_from_bins(bins, groups, lambda: counts, tolerance)
