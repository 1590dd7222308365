"""Tests for ranking features by best split, against a brute-force threshold search using exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators.splits import rank_by_best_split
from riskloom.queries import profiling
from riskloom.queries.common_sql import (
    FEATURE_TYPES,
    LABEL,
    parse_decimal,
    filled,
    trim_whitespace,
)
from riskloom.runtime import jit_sized_methods, create_local_dataframe, materialize
from tests.support import NAN, Stop, assert_same_rows

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def reference_ranking(tables):
    feature_exprs = [
        (
            f"coalesce({parse_decimal(trim_whitespace(name))}, 0)"
            if dtype == "string"
            else filled(name)
        )
        for name, dtype in FEATURE_TYPES.items()
    ]
    rows = tables.sql(
        f"SELECT {LABEL}, {', '.join(feature_exprs)} FROM loan_train WHERE loss IS NOT NULL"
    )
    labels, *columns = (column.to_numpy() for column in rows.columns)
    n = len(labels)
    n_defaults = int(labels.sum())
    best_splits = []
    for feature_index, (name, values) in enumerate(zip(FEATURE_TYPES, columns)):
        splits = []
        for threshold in np.unique(values)[:-1].tolist():
            labels_above = labels[values > threshold]
            n_above = len(labels_above)
            n_defaults_above = int(labels_above.sum())
            rates = Fraction(n_defaults_above, n_above), Fraction(
                n_defaults - n_defaults_above, n - n_above
            )
            gain = Fraction(n_above * (n - n_above), n) * (rates[0] - rates[1]) ** 2
            splits.append(
                (
                    -gain,
                    feature_index,
                    name,
                    threshold,
                    n_above,
                    *map(float, (*rates, gain)),
                )
            )
        if splits:
            best_split = min(splits)
            best_splits.append(
                (*best_split[:3], int(np.count_nonzero(values)), *best_split[3:])
            )
    return [
        (rank, *best_split[2:])
        for rank, best_split in enumerate(sorted(best_splits), start=1)
    ]


def test_query_matches_brute_force(spark, tables):
    assert_same_rows(
        profiling.rank_features_by_split(spark, tables.folder),
        reference_ranking(tables),
    )


def test_ties_break_by_smaller_threshold_and_earlier_feature(spark):
    rows = [(1, -1.0, -1.0, 7), (0, -0.0, None, 7), (0, 0.0, 0.0, 7), (1, 5.0, 5.0, 7)]
    df = create_local_dataframe(
        spark, rows, "label int, f9 double, f10 double, f11 int"
    )
    ranking = rank_by_best_split(df, ["f9", "f10", "f11"])
    expected_split = (2, -1.0, 3, 1 / 3, 1.0, 1 / 3)
    assert_same_rows(ranking, [(1, "f9", *expected_split), (2, "f10", *expected_split)])
    assert_same_rows(rank_by_best_split(df.filter("label = 1"), ["f9"]), [])


def test_missing_values_are_zero_and_duplicate_rows_are_counted(spark):
    # The non-numeric string is a synthetic value for this test.
    rows = [(0, None, None), (0, NAN, "1x"), (0, -0.0, ""), (1, 2.0, " 3 ")] * 2
    df = create_local_dataframe(spark, rows, "label int, f1 double, f50 string")
    expected_split = (2, 0.0, 2, 1.0, 0.0, 1.5)
    ranking = rank_by_best_split(df, ["f1", "f50"])
    assert_same_rows(ranking, [(1, "f1", *expected_split), (2, "f50", *expected_split)])
    assert_same_rows(rank_by_best_split(df.limit(0), ["f1", "f50"]), [])


@pytest.mark.parametrize("own_limit, expected", [(None, "8000"), ("20000", "20000")])
def test_value_counts_use_jit_method_limit_unless_overridden(
    spark, monkeypatch, own_limit, expected
):
    session, observed_limits = spark.newSession(), []
    if own_limit:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own_limit)

    def materialize_spy(counts):
        observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
        return materialize(counts)

    monkeypatch.setattr("riskloom.operators.splits.materialize", materialize_spy)
    rank_by_best_split(
        create_local_dataframe(session, [(0, 1), (1, 2)], "label int, f2 int"), ["f2"]
    )
    assert observed_limits == [expected]
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own_limit


def test_method_limit_is_unset_after_exception(spark):
    with pytest.raises(Stop), jit_sized_methods(spark):
        raise Stop
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
