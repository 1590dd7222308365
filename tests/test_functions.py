"""Test column expressions and kernels against their reference definitions."""

import math
from datetime import date
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, to_timestamp

from riskloom.errors import JobError
from riskloom.functions import numbers
from riskloom.functions.dates import utc_date
from riskloom.functions.draws import uniform
from riskloom.functions.kernels import build_poisson_table, resample_counts
from riskloom.functions.outcomes import (
    default_label,
    promotion_decision,
    quality_status,
)
from riskloom.functions.student import (
    SampleStats,
    pooled_t_statistic,
    two_sided_p_value,
)
from riskloom.runtime import create_local_dataframe
from riskloom.settings import Settings
from tests.support import INF, NAN, as_pandas, student_t_p_value


def evaluate_expression(spark, rows, schema, expression):
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_p_value_matches_series_expansion(spark):
    cases = [
        (t, dof)
        for t in (0.0, -0.3, 1.972017478, 5.0, 40.0)
        for dof in (1, 2, 3, 198, 24_001)
    ]
    actual = evaluate_expression(
        spark, cases, "t double, df bigint", two_sided_p_value(col("t"), col("df"))
    )
    assert actual == pytest.approx(
        [student_t_p_value(*case) for case in cases], abs=1e-11
    )


def test_p_value_converges_to_normal_for_large_samples(spark):
    t_values = [(0.5,), (2.0,), (9.0,)]
    actual = evaluate_expression(
        spark, t_values, "t double", two_sided_p_value(col("t"), lit(10**12))
    )
    assert actual == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for (t,) in t_values], rel=1e-7
    )


def test_p_value_of_an_undefined_statistic_is_null(spark):
    p_value = two_sided_p_value(col("t"), lit(9))
    assert evaluate_expression(spark, [(None,), (NAN,)], "t double", p_value) == [
        None,
        None,
    ]


def test_pooled_t_statistic(spark):
    first = [1.0, 2.0, 4.0]
    second = [2.0, 5.0, 6.0, 9.0]
    pooled_variance = (2 * variance(first) + 3 * variance(second)) / 5
    expected = (mean(first) - mean(second)) / math.sqrt(
        pooled_variance * (1 / 3 + 1 / 4)
    )
    rows = [
        (3, mean(first), variance(first), 4, mean(second), variance(second)),
        (1, 1.0, None, 1, 2.0, None),
        (0, None, None, 5, 2.0, 1.0),
        (5, 1.0, 0.0, 5, 2.0, 0.0),
    ]
    samples = [
        SampleStats(*(col(f"{stat}{suffix}") for stat in "nmv")) for suffix in "12"
    ]
    schema = "n1 int, m1 double, v1 double, n2 int, m2 double, v2 double"
    actual = evaluate_expression(spark, rows, schema, pooled_t_statistic(*samples))
    assert actual == [pytest.approx(expected), None, None, None]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "7": 7,
        "007": 7,
        ".69": 0.69,
        "3.": 3,
        "-3.5e4": -35e3,
        " 1E-2\r\n": 0.01,
        "+1": 1,
    }
    invalid = [
        "",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "0,65",
        "1 204",
        "1e999",
        "٣",
        "1\n2",
        None,
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    actual = evaluate_expression(
        spark, rows, "text string", expr(numbers.parse_number("text"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_missing_loss_gives_null_label(spark):
    losses = [(loss,) for loss in (None, NAN, -1.0, 0.0, 0.01, INF)]
    assert evaluate_expression(spark, losses, "loss double", default_label()) == [
        None,
        None,
        0,
        0,
        1,
        1,
    ]


def test_promotion_requires_significance_and_no_auc_regression(spark):
    cases = {
        (0.7, 0.8, 0.049): "promote",
        (0.7, 0.7, 0.0): "promote",
        (0.8, 0.7, 0.001): "worse",
        (0.7, 0.8, 0.05): "not_significant",
        (0.7, 0.8, NAN): "not_significant",
        (0.7, None, None): "not_significant",
    }
    decision = promotion_decision(col("old"), col("new"), col("p"), 0.05)
    actual = evaluate_expression(
        spark, cases, "old double, new double, p double", decision
    )
    assert actual == [*cases.values()]


def test_alerts_only_when_auc_is_strictly_below_threshold(spark):
    cases = {
        (0.64, 0.65): "alert",
        (0.65, 0.65): "good",
        (0.66, 0.65): "good",
        (None, 0.65): "no_auc",
        (None, None): "no_border",
    }
    status = quality_status(col("auc"), col("border"))
    assert evaluate_expression(spark, cases, "auc double, border double", status) == [
        *cases.values()
    ]


def test_utc_date_ignores_the_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [("2030-01-01T23:59:59.999999Z",), ("2030-01-02T00:00:00Z",)]
    actual = evaluate_expression(
        tokyo_session, timestamps, "text string", utc_date(to_timestamp("text"))
    )
    assert actual == [date(2030, 1, 1), date(2030, 1, 2)]


def test_uniform_draws_are_uncorrelated_across_seeds_and_salts(spark):
    cases = {"first": (42, "split"), "purpose": (42, "sample"), "seed": (43, "split")}
    columns = [uniform(*args, "id").alias(name) for name, args in cases.items()]
    draws = as_pandas(spark.range(40_000).select(columns))
    assert ((draws >= 0) & (draws < 1)).all(axis=None)
    assert draws.mean().to_numpy() == pytest.approx(0.5, abs=0.01)
    assert draws.corr().to_numpy() == pytest.approx(np.eye(3), abs=0.025)


@pytest.mark.parametrize("count", [1, 2, 32, 33, 5000])
def test_resampled_counts_are_poisson(count):
    keys = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    resampled = resample_counts(np.full(2000, count), keys, 50, build_poisson_table())
    assert (resampled[:, 0] == count).all()
    assert resampled[:, 1:].mean() == pytest.approx(count, rel=0.02)
    assert resampled[:, 1:].var() == pytest.approx(count, rel=0.03)
    assert (
        abs(np.corrcoef(resampled[:, 1:-1].ravel(), resampled[:, 2:].ravel())[0, 1])
        < 0.02
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"batch_fraction": 1.5},
        {"folds": 1},
        {"features": ()},
        {"features": ("f1", "f1")},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(JobError):
        Settings(**wrong)
