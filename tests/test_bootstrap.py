"""Test the bootstrap and A/B test against DeLong standard errors and a row-level reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from riskloom.functions.draws import random_key
from riskloom.functions.kernels import build_poisson_table, resample_counts
from riskloom.operators.bootstrap import bootstrap_auc, compare_models
from riskloom.operators.joins import union_all
from riskloom.operators.roc import score_counts
from riskloom.queries import comparison
from tests.support import (
    as_pandas,
    assert_same_rows,
    delong_error,
    pairwise_auc,
    student_t_p_value,
)


def noisy_scores(spark, signal: float):
    label = (col("id") % 5 == 0).cast("int")
    noise = when(col("id") % 3 == 0, 0.5).otherwise(pmod(F.hash("id"), lit(500)) / 500)
    return spark.range(1500).select(
        (noise + signal * label).alias("score"), label.alias("label")
    )


def has_enough_per_class(rows) -> bool:
    return min(rows.label.sum(), (1 - rows.label).sum()) >= 20


@pytest.fixture(scope="module")
def replicates(spark, tables):
    aucs = as_pandas(comparison.bootstrap_auc(spark, tables.folder))
    return dict(iter(aucs.groupby(["run_id", "model"])))


def test_each_replicate_is_the_exact_auc_of_its_resample(spark):
    counts = score_counts(noisy_scores(spark, 0.25), [])
    counts_pdf = as_pandas(
        counts.withColumn("key", random_key(7, "bootstrap", "score"))
    )
    keys = counts_pdf.key.to_numpy().view(np.uint64)
    defaults = resample_counts(
        counts_pdf.defaults.to_numpy(), keys, 5, build_poisson_table()
    )
    repaid = resample_counts(
        counts_pdf.repaid.to_numpy(), ~keys, 5, build_poisson_table()
    )
    scores = np.tile(counts_pdf.score, 2)
    labels = np.repeat([1, 0], len(counts_pdf))
    expected = [
        (
            replicate,
            int(weights.sum()),
            pairwise_auc(scores.repeat(weights), labels.repeat(weights)),
        )
        for replicate, weights in enumerate(np.vstack([defaults, repaid]).T)
    ]
    assert_same_rows(bootstrap_auc(counts, [], 5, seed=7), expected)


def test_resampling_depends_on_seed_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    baseline, repartitioned, reseeded = (
        bootstrap_auc(score_counts(noisy_scores(session, 0.25), []), [], 4, seed)
        for session, seed in ((spark, 1), (other_session, 1), (spark, 2))
    )
    assert_same_rows(baseline, repartitioned)
    assert [
        row.replicate for row in set(baseline.collect()) & set(reseeded.collect())
    ] == [0]


def test_compare_models_returns_each_promotion_decision(spark):
    cases = {"promote": (0.1, 0.5), "worse": (0.5, 0.1), "not_significant": (2.0, 2.0)}
    scored = [
        noisy_scores(spark, signal).withColumns(
            {"expected": lit(name), "model": lit(model)}
        )
        for name, signals in cases.items()
        for model, signal in zip(("old", "new"), signals)
    ]
    group_cols = ["expected", "model"]
    aucs = bootstrap_auc(
        score_counts(union_all(scored), group_cols), group_cols, 100, 42
    )
    decisions = compare_models(aucs, ["expected"], 0.05).select("expected", "decision")
    assert_same_rows(decisions, zip(cases, cases))


def test_zero_variance_replicates_give_null_p_value_across_partitions(spark):
    aucs = spark.range(0, 196, 1, 4).selectExpr(
        "if(id < 98, 'old', 'new') AS model",
        "id + 1 AS replicate",
        "9 AS n_drawn",
        "1D AS auc",
    )
    result = compare_models(aucs, [], alpha=0.05)
    assert_same_rows(result.select("sd_old", "sd_new", "p_value"), [(0.0, 0.0, None)])


def test_replicate_stddev_approximates_delong_standard_error(tables, replicates):
    groups = tables.usable_scores()
    assert replicates.keys() == groups.keys()
    for group, rows in groups.items():
        resamples = replicates[group]
        assert sorted(resamples.replicate) == list(range(1, 101))
        assert (resamples.n_drawn - len(rows)).abs().max() <= 6 * math.sqrt(
            len(rows)
        ) + 6
        if has_enough_per_class(rows):
            std_err = delong_error(rows.score, rows.label)
            assert (
                abs(resamples.auc.mean() - pairwise_auc(rows.score, rows.label))
                <= 0.6 * std_err
            )
            assert 0.6 * std_err <= resamples.auc.std() <= 1.5 * std_err


def test_histograms_match_numpy(spark, tables, replicates):
    actual = as_pandas(comparison.bootstrap_auc_histogram(spark, tables.folder))
    actual = dict(iter(actual.sort_values("bin_no").groupby(["run_id", "model"])))
    assert actual.keys() == {
        group for group, rows in replicates.items() if rows.auc.notna().any()
    }
    for group, bins in actual.items():
        aucs = replicates[group].auc.dropna().to_numpy()
        edges = np.histogram_bin_edges(aucs)
        assert [*bins.bin_low, bins.bin_high.iloc[-1]] == pytest.approx(edges)
        assert bins.n_replicates.sum() == len(aucs)
        for cumulative_count, edge in zip(bins.n_replicates.cumsum(), edges[1:-1]):
            assert (
                (aucs < edge - 1e-12).sum()
                <= cumulative_count
                <= (aucs < edge + 1e-12).sum()
            )


def test_t_test_matches_reference_computed_from_replicates(spark, tables, replicates):
    results = comparison.bootstrap_t_test(spark, tables.folder).collect()
    assert sorted(row.run_id for row in results) == sorted(
        set(tables.frame("score_log").run_id)
    )
    for row in results:
        old, new = (
            replicates[group].auc.dropna() if group in replicates else []
            for group in ((row.run_id, "old"), (row.run_id, "new"))
        )
        assert (row.n_old, row.n_new) == (len(old), len(new))
        if min(len(old), len(new)) < 2 or old.nunique() == new.nunique() == 1:
            assert (row.t_statistic, row.p_value) == (None, None)
            continue
        dof = len(old) + len(new) - 2
        pooled_variance = (
            (len(old) - 1) * old.var() + (len(new) - 1) * new.var()
        ) / dof
        t = (old.mean() - new.mean()) / math.sqrt(
            pooled_variance * (1 / len(old) + 1 / len(new))
        )
        stats = (row.mean_old, row.sd_old, row.mean_new, row.sd_new, row.t_statistic)
        assert stats == pytest.approx((old.mean(), old.std(), new.mean(), new.std(), t))
        assert row.p_value == pytest.approx(student_t_p_value(t, dof), abs=1e-9)


def test_promotion_decisions_and_p_values_reflect_auc_difference(spark, tables):
    groups = tables.usable_scores()
    for row in comparison.promotion_decisions(spark, tables.folder).collect():
        samples = [groups.get((row.run_id, model)) for model in ("old", "new")]
        old, new = (
            None if pdf is None else pairwise_auc(pdf.score, pdf.label)
            for pdf in samples
        )
        promoted = row.p_value is not None and row.p_value < 0.05 and new >= old
        assert (row.auc_old, row.auc_new) == pytest.approx((old, new))
        assert (row.decision == "promote") == bool(row.model_changed) == promoted
        assert row.auc_best == (row.auc_new if promoted else row.auc_old)
        if all(rows is not None and has_enough_per_class(rows) for rows in samples):
            std_err = math.hypot(
                *(delong_error(rows.score, rows.label) for rows in samples)
            )
            assert row.p_value < 0.05 or abs(old - new) <= std_err
            assert row.p_value > 1e-10 or abs(old - new) >= std_err / 10
