"""Data classes for boosted tree ensembles, and conversion to and from tree tables.

The table has one row per tree: `tree_id` (boosting order), `model`, `features`, `thresholds` and
`leaves`. Models saved by this package also include `iteration`, since one boosting iteration may
span several rows, and `inputs`, the list of features that the model was trained on.
"""

import hashlib
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import DataError
from riskloom.runtime import create_local_dataframe
from riskloom.schema import require_columns

MAX_TREES = 100_000
MAX_TREE_DEPTH = 10

TREE_COLUMNS = ("tree_id", "model", "features", "thresholds", "leaves")
_SAVED_SCHEMA = (
    "tree_id bigint, model string, features array<string>, thresholds array<double>, "
    "leaves array<double>, iteration int, inputs array<string>"
)


@dataclass(frozen=True)
class Tree:
    """An oblivious decision tree, which applies the same splits to every loan.

    Split i adds 2^i to the leaf index if its feature is strictly greater than its threshold.
    """

    features: tuple[str, ...]
    thresholds: tuple[float, ...]
    leaves: tuple[float, ...]

    def __post_init__(self) -> None:
        depth = len(self.features)
        if (
            depth > MAX_TREE_DEPTH
            or len(self.thresholds) != depth
            or len(self.leaves) != 2**depth
        ):
            raise DataError(
                f"a tree needs at most {MAX_TREE_DEPTH} tests, a threshold for each and 2^tests leaves;"
                f" found {depth}, {len(self.thresholds)} and {len(self.leaves)}"
            )


@dataclass(frozen=True)
class TreeEnsemble:
    """A model whose margin (the log-odds of default) is the sum of its trees' leaf values."""

    features: tuple[str, ...]
    iterations: tuple[tuple[Tree, ...], ...]

    def tested_features(self) -> set[str]:
        """Return the features used in at least one split."""
        return {
            name
            for trees in self.iterations
            for tree in trees
            for name in tree.features
        }

    def digest(self) -> str:
        """Return a short content hash that identifies the model."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def cut(self, n_iterations: int) -> "TreeEnsemble":
        """Return the model truncated to its first `n_iterations` boosting iterations."""
        return TreeEnsemble(self.features, self.iterations[:n_iterations])


def models_from_table(trees_df: DataFrame) -> dict[str, TreeEnsemble]:
    """Load all models from a tree table, by name. Rejects tables too large to send to executors."""
    require_columns(trees_df, TREE_COLUMNS, "the tree table")
    rows = trees_df.limit(MAX_TREES + 1).toArrow().to_pylist()
    if len(rows) > MAX_TREES:
        raise DataError(f"the tree table has more than {MAX_TREES} trees")
    rows.sort(key=lambda row: (row["model"], row["tree_id"]))
    return {
        name: _ensemble_from_rows(list(model_rows))
        for name, model_rows in groupby(rows, lambda row: row["model"])
    }


def _ensemble_from_rows(rows: list[dict]) -> TreeEnsemble:
    iterations = tuple(
        tuple(
            Tree(tuple(row["features"]), tuple(row["thresholds"]), tuple(row["leaves"]))
            for row in iteration_rows
        )
        for _, iteration_rows in groupby(
            rows, lambda row: row.get("iteration", row["tree_id"])
        )
    )
    split_features = dict.fromkeys(name for row in rows for name in row["features"])
    return TreeEnsemble(tuple(rows[0].get("inputs") or split_features), iterations)


def model_to_table(spark: SparkSession, model: TreeEnsemble, name: str) -> DataFrame:
    """Convert the model to a tree table."""
    trees = [
        (iteration, tree)
        for iteration, group in enumerate(model.iterations, start=1)
        for tree in group
    ]
    rows = [
        (
            tree_id,
            name,
            tree.features,
            tree.thresholds,
            tree.leaves,
            iteration,
            model.features,
        )
        for tree_id, (iteration, tree) in enumerate(trees, start=1)
    ]
    return create_local_dataframe(spark, rows, _SAVED_SCHEMA)
