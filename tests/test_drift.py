"""Test feature drift detection between the training set and new loans."""

from riskloom.operators.drift import mean_shift_test
from tests.support import assert_same_rows


def test_constant_feature_gives_null_p_value_across_partitions(spark):
    constants = {"f1": 0.1, "f2": 1.0, "f3": 7.0, "f4": 1e9 / 3}
    columns = [f"{value}D AS {name}" for name, value in constants.items()]
    train, new = (
        spark.range(0, 3 * size, 1, 3).selectExpr(*columns) for size in (49, 11)
    )
    assert_same_rows(
        mean_shift_test(train, new, list(constants), alpha=0.05),
        [
            (name, 147, 33, value, value, None, None, False)
            for name, value in constants.items()
        ],
    )
