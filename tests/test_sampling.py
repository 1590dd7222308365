"""Tests that samples, splits and folds are correctly sized, unbiased and reproducible from a seed."""

import math

import pytest
from pyspark.sql.functions import col, desc, lit

from riskloom.operators import sampling
from riskloom.operators.bootstrap import bootstrap_weights
from riskloom.operators.retraining import split_new_loans
from riskloom.queries import operations, preparation_sql, training_sets
from riskloom.queries import sampling as queries
from riskloom.queries.common_sql import LABEL, PRODUCTION_COLUMNS, filled
from riskloom.schema import PRODUCTION_FEATURES
from tests.support import as_pandas, assert_binomial, assert_same_rows

SAMPLERS = {
    "bernoulli": lambda loans, seed: sampling.bernoulli_sample(loans, 0.1, seed),
    "split": lambda loans, seed: sampling.random_split(loans, 0.3, seed),
    "fixed size": lambda loans, seed: sampling.fixed_size_sample(loans, 50, seed),
    "stratified": lambda loans, seed: sampling.stratified_split(loans, 0.3, seed),
    "folds": lambda loans, seed: sampling.stratified_folds(loans, 3, seed),
    "validation": lambda loans, seed: split_new_loans(loans, 0.3, seed),
    "resample": lambda loans, seed: bootstrap_weights(loans, 3, seed),
}


def numbered_loans(spark, count):
    return spark.range(count).withColumn("label", (col("id") % 7 == 0).cast("int"))


def assert_unbiased_sample(loans, sampled_ids, fraction):
    """Assert that the sampling rate is close to `fraction` overall, among defaults and in each half by id."""
    is_lower_half = loans.id <= loans.id.median()
    for subset in (
        loans,
        loans[loans.loss > 0],
        loans[is_lower_half],
        loans[~is_lower_half],
    ):
        assert_binomial(subset.id.isin(sampled_ids).sum(), len(subset), fraction)


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, name):
    loans = numbered_loans(spark, 400)
    shuffled_df = loans.repartition(5).sortWithinPartitions(desc("id"))
    baseline_rows, same_seed_rows, other_seed_rows = (
        sorted(SAMPLERS[name](df, seed).collect())
        for df, seed in ((loans, 42), (shuffled_df, 42), (loans, 43))
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (5, 5), (6, 5), (9, 0), (20_000, 100)]
)
def test_fixed_size_sample_has_exact_size(spark, count, size):
    sampled_rows = sampling.fixed_size_sample(
        numbered_loans(spark, count), size, 42
    ).collect()
    assert len(sampled_rows) == len(set(sampled_rows)) == min(count, size)


@pytest.mark.parametrize("count", [0, 2, 9])
def test_small_classes_are_balanced_across_folds(spark, count):
    folds = as_pandas(sampling.stratified_folds(numbered_loans(spark, count), 3, 42))
    assert len(folds) == count
    for _, rows in folds.groupby("label"):
        sizes = [(rows.fold == fold).sum() for fold in range(3)]
        assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_duplicate_rows_are_split_independently(spark):
    duplicates_df = spark.range(120_001).select(
        lit(1).alias("id"), lit(0).alias("label")
    )
    sizes = dict(
        split_new_loans(duplicates_df, 0.3, 42).groupBy("subset").count().collect()
    )
    assert sum(sizes.values()) == 120_001
    assert_binomial(sizes["validation"], 120_001, 0.3)


def test_random_split(spark, tables):
    split_df = queries.random_split(spark, tables.folder)
    assert_same_rows(
        split_df.drop("subset"), tables.sql("SELECT id, loss FROM loan_train")
    )
    rows = as_pandas(split_df)
    assert set(rows.subset) == {"train", "test"}
    assert_unbiased_sample(rows, rows.id[rows.subset == "test"], 0.3)


def test_fixed_size_samples(spark, tables):
    loans = tables.frame("loan_train")
    samples = as_pandas(queries.fixed_size_sample(spark, tables.folder))
    for size in queries.SAMPLE_SIZES:
        sampled_ids = samples.id[samples.sample_size == size]
        assert (
            len(sampled_ids)
            == loans.id.isin(sampled_ids).sum()
            == min(size, len(loans))
        )
        assert_unbiased_sample(loans, sampled_ids, len(sampled_ids) / len(loans))


def test_stratified_folds(spark, tables):
    loans = tables.labelled("loan_train")[["id", "loss", "label"]]
    folds = as_pandas(queries.stratified_folds(spark, tables.folder))
    assert len(folds) == len(folds.merge(loans)) == len(loans)
    for _, rows in folds.sort_values("id").groupby("label"):
        sizes = rows.fold.value_counts()
        assert set(sizes.index) == {0, 1, 2} and sizes.max() - sizes.min() <= 1
        assert_binomial((rows.fold.diff() == 0).sum(), len(rows) - 1, 1 / 3)
    assert_unbiased_sample(loans, folds.id[folds.fold == 0], 1 / 3)


def test_bootstrap_resample(spark, sample):
    rows = as_pandas(queries.bootstrap_resample(spark, sample.folder))
    weights = rows.pivot(index="replicate", columns="id", values="copies")
    n = len(weights.columns)
    assert list(weights.index) == list(range(1, 101))
    assert (
        set(weights.columns) == set(sample.frame("loan_holdout").id)
        and len(rows) == 100 * n
    )
    assert (weights.sum(axis=1) - n).abs().max() <= 5 * math.sqrt(n)
    assert not weights.duplicated().any()
    frequencies = [(rows.copies == count).mean() for count in range(3)]
    assert frequencies == pytest.approx(
        [0.368, 0.368, 0.184], abs=0.002 + 0.4 / math.sqrt(n)
    )


def test_sampled_batch_round_trips_unchanged(spark, tables):
    batch = operations.draw_daily_batch(spark, tables.folder)
    sampled_ids = as_pandas(batch.select("id")).id.tolist()
    expected_sql = f"SELECT id, {PRODUCTION_COLUMNS}, loss FROM loan_holdout WHERE id IN {sampled_ids}"
    assert_same_rows(batch, tables.sql(expected_sql))
    assert_unbiased_sample(tables.frame("loan_holdout"), sampled_ids, 0.1)


def test_exported_split(spark, tables):
    exported = as_pandas(training_sets.export_stratified_holdout(spark, tables.folder))
    expected = tables.sql(
        "SELECT id, label, len([x FOR x IN features IF x != 0]) AS n_nonzero "
        f"FROM ({preparation_sql.FEATURE_VECTORS}) WHERE label IS NOT NULL"
    ).to_pandas()
    assert len(exported) == len(exported.merge(expected)) == len(expected)
    for _, rows in exported.groupby("label"):
        assert abs((rows.subset == "test").sum() - 0.3 * len(rows)) < 1
    assert_unbiased_sample(
        tables.labelled("loan_train"), exported.id[exported.subset == "test"], 0.3
    )


def test_retraining_set(spark, tables):
    retraining_df = training_sets.build_retraining_set(spark, tables.folder)
    features_sql = ", ".join(map(filled, PRODUCTION_FEATURES))
    expected_sql = " UNION ALL ".join(
        f"SELECT id, '{origin}' AS origin, {LABEL} AS label, [{features_sql}] AS features "
        f"FROM {table_name} WHERE loss IS NOT NULL"
        for origin, table_name in (("old", "loan_train"), ("new", "loan_batches"))
    )
    assert_same_rows(retraining_df.drop("subset"), tables.sql(expected_sql))
    rows = as_pandas(retraining_df)
    assert set(rows.subset[rows.origin == "old"]) == {"train"}
    for _, new_rows in rows[rows.origin == "new"].groupby("label"):
        assert_binomial((new_rows.subset == "validation").sum(), len(new_rows), 0.3)
