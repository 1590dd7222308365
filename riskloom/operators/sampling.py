"""Seeded samples, splits and folds, reproducible regardless of row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from riskloom.functions.draws import random_key, uniform, to_unit_interval
from riskloom.operators.ordering import (
    RANGE_COLUMN,
    range_count,
    running_totals,
    with_range,
    with_row_index,
)
from riskloom.runtime import parallelism

_COPIES_PER_BLOCK = 50_000


def _loan_id() -> Column:
    return col("id").cast("bigint")


def _with_random_key_range(df: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Assign equal-width ranges, as keys are uniform over the lowest `fraction` of the key space."""
    position = to_unit_interval(col("random_key")) / fraction
    return df.withColumn(RANGE_COLUMN, floor(position * range_count(df.sparkSession)))


def bernoulli_sample(
    loans: DataFrame, fraction: float, seed: int, salt: str = ""
) -> DataFrame:
    """Sample each loan with probability `fraction`. Change `salt` (e.g. a date) to resample."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return loans.filter(uniform(seed, f"sample {salt}", _loan_id()) < fraction)


def random_split(loans: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add `subset`: `test` for each loan with probability `test_fraction`, otherwise `train`."""
    is_test = uniform(seed, "split", _loan_id()) < test_fraction
    return loans.withColumn("subset", when(is_test, "test").otherwise("train"))


def with_row_draw(df: DataFrame, seed: int, salt: str) -> DataFrame:
    """Add a uniform random `draw` that is independent for each row, including exact duplicates.

    Duplicates are counted, then exploded into indexed copies in blocks distributed across tasks.
    Every column is shuffled, so select the needed ones first.
    """
    columns = df.columns
    last_copy = col("count") - 1
    block_starts = sequence(lit(0).cast("bigint"), last_copy, lit(_COPIES_PER_BLOCK))
    block_end = least(col("block") + _COPIES_PER_BLOCK - 1, last_copy)
    return (
        df.groupBy(*columns)
        .count()
        .withColumn("block", explode(block_starts))
        .repartition(parallelism(df.sparkSession), *columns, "block")
        .withColumn("copy", explode(sequence("block", block_end)))
        .select(*columns, uniform(seed, salt, *columns, "copy").alias("draw"))
    )


def systematic_sample(loans: DataFrame, step: int) -> DataFrame:
    """Return every `step`-th loan in id order, starting with the first, with its `row_index`."""
    indexed = with_row_index(with_range(loans, col("id")), [], ["id"])
    return indexed.filter(col("row_index") % step == 0)


def fixed_size_sample(loans: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the `size` loans with the smallest random keys, or all loans if there are fewer.

    Only keys below a conservative threshold are ranked, so the shuffle scales with the sample, not
    the table. Falls back to ranking all loans if too few keys are below the threshold.
    """
    total = loans.count()
    if total <= size:
        return loans
    keyed = loans.withColumn("random_key", random_key(seed, "fixed size", _loan_id()))
    fraction = min((size + 8 * math.sqrt(size) + 40) / total, 1.0)
    candidates = keyed.filter(to_unit_interval(col("random_key")) < fraction)
    if candidates.count() < size:
        candidates, fraction = keyed, 1.0
    ranked = with_row_index(
        _with_random_key_range(candidates, fraction), [], ["random_key"]
    )
    return ranked.filter(col("row_index") < size).drop("random_key", "row_index")


def _stratified_bucket(
    loans: DataFrame, key: Column, fractions: Sequence[float]
) -> Column:
    """Return each loan's zero-based bucket, splitting each label at the cumulative `fractions`.

    Only labels and keys are ranked, to find the boundary keys. Buckets are then assigned by
    comparing against those few keys, so the wide loan rows are never shuffled.
    """
    key_counts = loans.groupBy("label", key.alias("random_key")).agg(
        count("*").alias("loans")
    )
    ranked = running_totals(
        _with_random_key_range(key_counts), ["label"], ["random_key"], ["loans"]
    )
    offsets = array(
        *(floor(col("loans_total") * fraction + 0.5) for fraction in fractions)
    )
    running_count = col("loans_so_far")
    offset = col("size")
    bounds = ranked.withColumn("size", explode(offsets))
    bounds = bounds.filter(
        (running_count - col("loans") <= offset) & (offset < running_count)
    )
    bucket = lit(0)
    for label, boundary_key in bounds.select("label", "random_key").collect():
        bucket += ((col("label") == label) & (key >= boundary_key)).cast("int")
    return bucket


def stratified_split(loans: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add `subset` to labelled loans: `test` for `test_fraction` per label, to the nearest row."""
    bucket = _stratified_bucket(
        loans, random_key(seed, "stratified split", _loan_id()), [test_fraction]
    )
    return loans.withColumn("subset", when(bucket == 0, "test").otherwise("train"))


def stratified_folds(loans: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a zero-based `fold` to labelled loans. Per label, fold sizes differ by at most one."""
    fractions = [fold / n_folds for fold in range(1, n_folds)]
    bucket = _stratified_bucket(loans, random_key(seed, "folds", _loan_id()), fractions)
    return loans.withColumn("fold", bucket)
