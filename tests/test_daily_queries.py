"""Test the daily jobs with default settings on tables large enough for statistical checks."""

import math

import pandas as pd
import pytest

from riskloom.models.ensemble import models_from_table
from riskloom.queries import operations, streams
from riskloom.queries.common_sql import parse_decimal, trim_whitespace
from riskloom.queries.tables import table
from tests.support import (
    as_pandas,
    best_single_feature_auc,
    delong_error,
    pairwise_auc,
    reference_margins,
)


@pytest.fixture(scope="module")
def holdout(spark, sample):
    """Return the labelled holdout loans with a margin column for each saved model."""
    rows = sample.labelled("loan_holdout")
    models = models_from_table(table(spark, sample.folder, "model_trees"))
    return rows.assign(
        **{name: reference_margins(model, rows) for name, model in models.items()}
    )


def latest_auc_threshold(tables):
    threshold = parse_decimal(trim_whitespace("border_text"))
    return tables.sql(f"SELECT {threshold} FROM scoring_runs ORDER BY run_date DESC")[
        0
    ][0].as_py()


def assert_promotions_carry_over(runs: pd.DataFrame, date_column: str) -> None:
    assert runs.promoted.equals((runs.p_value < 0.05) & (runs.auc_new >= runs.auc_old))
    last_promotion = None
    for run in runs.sort_values(date_column).to_dict("records"):
        assert run["old_from"] == last_promotion
        last_promotion = run[date_column] if run["promoted"] else last_promotion


def test_daily_run(spark, sample, holdout):
    log = dict(operations.daily_run(spark, sample.folder).collect())
    old_auc = log["val_old_model ROC_AUC"]
    new_auc = log["val_new_model ROC_AUC"]
    promoted = log["pvalue"] is not None and log["pvalue"] < 0.05 and new_auc >= old_auc
    best_auc = new_auc if promoted else old_auc
    threshold = latest_auc_threshold(sample)
    assert len(log) == 8 and log["alpha"] == 0.05
    assert (log["best_model_changed flag"], log["ROC_AUC_best"]) == (promoted, best_auc)
    assert log["alert"] == (
        None if None in (best_auc, threshold) else best_auc < threshold
    )
    holdout_auc, std_err = (
        fn(holdout.base, holdout.label) for fn in (pairwise_auc, delong_error)
    )
    assert abs(log["test_sample ROC_AUC"] - holdout_auc) <= 5 * std_err / math.sqrt(0.1)
    assert old_auc is None or abs(old_auc - holdout_auc) <= 5 * std_err / math.sqrt(
        0.03
    )


def test_catch_up_daily_runs(spark, sample):
    runs = as_pandas(operations.catch_up_daily_runs(spark, sample.folder)).sort_values(
        "batch_date"
    )
    sizes = sample.frame("loan_batches").groupby("batch_date").size()
    assert dict(zip(runs.batch_date, runs.n_batch)) == dict(sizes)
    assert list(runs.n_train_after) == list(
        len(sample.arrow("loan_train")) + sizes.cumsum()
    )
    assert_promotions_carry_over(runs, "batch_date")
    # Each day's validation set has few defaults, so check the mean AUC across runs.
    assert (
        runs.auc_new.mean()
        >= best_single_feature_auc(sample.labelled("loan_batches")) - 0.1
    )


def test_compare_saved_models(spark, sample, holdout):
    (result,) = operations.compare_saved_models(spark, sample.folder).collect()
    old_auc, new_auc = (
        pairwise_auc(holdout[name], holdout.label) for name in ("base", "candidate")
    )
    std_errs = [
        delong_error(holdout[name], holdout.label) for name in ("base", "candidate")
    ]
    assert result[:3] == pytest.approx((len(holdout), old_auc, new_auc))
    assert result.p_value < 0.05 or abs(new_auc - old_auc) <= math.hypot(*std_errs)
    assert result.promoted == (result.p_value < 0.05 and new_auc >= old_auc)
    assert result.auc_best == pytest.approx(new_auc if result.promoted else old_auc)
    assert result.border == latest_auc_threshold(sample)


def test_unparseable_threshold_gives_unknown_status(spark, sample, tmp_path):
    for name in ("loan_holdout", "model_trees"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample.folder}/{name}.parquet")
    schedule = sample.frame("scoring_runs").assign(border_text="0,7")
    schedule.to_parquet(tmp_path / "scoring_runs.parquet")
    (result,) = operations.compare_saved_models(spark, str(tmp_path)).collect()
    assert (result.border, result.status) == (None, "unknown")


def test_stream_retrain_and_promote(spark, sample):
    runs = as_pandas(streams.stream_retrain_and_promote(spark, sample.folder))
    runs = runs.sort_values("run_date")
    arrival_counts = sample.frame("loan_batches").arrived_at.dt.date.value_counts()
    assert dict(zip(runs.run_date, runs.n_batch)) == dict(arrival_counts)
    assert_promotions_carry_over(runs, "run_date")
    assert runs.n_validation.is_monotonic_increasing
    assert runs.n_validation.iloc[-1] > 0.15 * arrival_counts.sum()
