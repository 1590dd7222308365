"""Train multiple gradient-boosted tree models at once on a shared sparse copy of the data.

Rows are divided into numbered parts, such as folds or days. A trial trains a model on some parts
and optionally tracks validation AUC on another. All trials share each pass over the data, and one
pass covers dozens of iterations (see `growth`). A model depends only on its training rows, not on
their order or partitioning, so a restarted job reproduces the same model.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from riskloom.errors import DataError
from riskloom.models import blocks, statistics
from riskloom.models.growth import FitResult, BoostingState
from riskloom.models.watching import EvalSpec, compute_staged_aucs
from riskloom.operators.preparation import feature_vector
from riskloom.runtime import parallelism, scratch_table
from riskloom.settings import BoostingSettings, Settings


class ClassCounts(NamedTuple):
    """The number of examples in each class."""

    repaid: int
    defaults: int


class Trial(NamedTuple):
    """A training run on the `fitted` parts, using the first `n_features` features (default all)."""

    fitted: frozenset[int]
    watched: int | None = None
    n_features: int | None = None


class TrialGroupResult(NamedTuple):
    """A trial group's fitted models and, if validated, their per-iteration AUCs.

    Validated models are truncated at the `best` iteration: the earliest with the highest mean AUC.
    """

    fits: list[FitResult]
    aucs: list[list[float]]
    best: int | None


def find_best_and_stop_iterations(
    curve: Sequence[float], boosting: BoostingSettings
) -> tuple[int, int]:
    """Return the best iteration and the iteration at which to stop unless AUC improves."""
    best_iteration = 1
    for iteration, auc in enumerate(curve[: boosting.most_iterations], start=1):
        if (
            iteration <= best_iteration + boosting.patience
            and auc > curve[best_iteration - 1]
        ):
            best_iteration = iteration
    return best_iteration, min(
        best_iteration + boosting.patience, boosting.most_iterations
    )


class _TrialGroup:
    """Trials that stop at the same iteration, such as the folds of one cross-validation."""

    def __init__(
        self,
        members: list[tuple[Trial, BoostingState]],
        watched: bool,
        boosting: BoostingSettings,
    ):
        self.members = members
        self.watched = watched
        self._boosting = boosting
        self.aucs: list[list[float]] = [[] for _ in members]

    def ends(self) -> tuple[int | None, int]:
        if not self.watched:
            return None, self._boosting.iterations
        return find_best_and_stop_iterations(mean_auc_curve(self.aucs), self._boosting)

    def is_grown(self) -> bool:
        return len(self.members[0][1]) >= self.ends()[1]

    def is_judged(self) -> bool:
        return not self.watched or len(self.aucs[0]) >= self.ends()[1]

    def outcome(self, features: Sequence[str]) -> TrialGroupResult:
        best_iteration, stop_iteration = self.ends()
        fits = [
            state.result(features, best_iteration or stop_iteration)
            for _, state in self.members
        ]
        return TrialGroupResult(
            fits, [curve[:stop_iteration] for curve in self.aucs], best_iteration
        )


def mean_auc_curve(aucs: Sequence[Sequence[float]]) -> list[float]:
    """Return the mean AUC across trials at each iteration."""
    return [math.fsum(iteration_aucs) / len(aucs) for iteration_aucs in zip(*aucs)]


class TrainingData:
    """Packed training rows that can be reused across models; see `training_data`."""

    def __init__(self, blocks_df: DataFrame, features: Sequence[str]) -> None:
        self._blocks, self._features = blocks_df, features
        self._tasks = blocks_df.rdd.getNumPartitions()
        self._profiles = blocks.fold(
            blocks_df, self._tasks, statistics.profile, statistics.merge_profiles
        )

    @property
    def parts(self) -> Collection[int]:
        """The ids of the non-empty parts."""
        return self._profiles.keys()

    def sizes(self, parts: Collection[int | None]) -> ClassCounts:
        """Return the total class counts for the given parts."""
        part_counts = (
            counts for part, (counts, _) in self._profiles.items() if part in parts
        )
        return ClassCounts(*sum(part_counts, np.zeros(2, np.int64)).tolist())

    def boost(
        self, trial_groups: Sequence[Sequence[Trial]], settings: Settings
    ) -> list[TrialGroupResult]:
        """Train each group's models with early stopping on their mean validation AUC.

        A group runs for the fixed number of iterations if a validation part is unset or lacks a
        class. Raises `DataError` if the training rows lack a class.
        """
        train_sets = {trial.fitted for group in trial_groups for trial in group}
        init_params = {
            parts: self._start(parts, settings.boosting) for parts in train_sets
        }

        def init_trial(trial: Trial) -> tuple[Trial, BoostingState]:
            prior, edges = init_params[trial.fitted]
            return trial, BoostingState(prior, edges[: trial.n_features], settings)

        def can_validate(group: Sequence[Trial]) -> bool:
            return all(min(self.sizes([trial.watched])) for trial in group)

        groups = [
            _TrialGroup([*map(init_trial, g)], can_validate(g), settings.boosting)
            for g in trial_groups
        ]
        edges_by_train_set = {parts: edges for parts, (_, edges) in init_params.items()}
        while True:
            if to_train := [group for group in groups if not group.is_grown()]:
                self._spurt(
                    [member for group in to_train for member in group.members],
                    edges_by_train_set,
                )
            elif to_evaluate := [group for group in groups if not group.is_judged()]:
                self._judge(to_evaluate)
            else:
                return [group.outcome(self._features) for group in groups]

    def _start(
        self, train_parts: frozenset[int], boosting: BoostingSettings
    ) -> tuple[float, np.ndarray]:
        """Compute the prior log-odds of default and the feature bin edges for `train_parts`."""
        class_counts = self.sizes(train_parts)
        if min(class_counts) == 0:
            raise DataError(
                "a model needs both classes to learn from, but the training rows hold "
                f"{class_counts.defaults} defaults and {class_counts.repaid} repaid loans"
            )
        _, entries = statistics.merge_profiles(
            *map(self._profiles.get, train_parts & set(self.parts))
        )
        edges = statistics.bin_edges(entries, len(self._features), boosting.bins)
        return math.log(class_counts.defaults / class_counts.repaid), edges

    def _spurt(self, members: list[tuple[Trial, BoostingState]], edges: dict) -> None:
        def build_requests(trees: list[np.ndarray]) -> list[statistics.StatsRequest]:
            return [
                statistics.StatsRequest(
                    trial.fitted, len(state.edges), state.forest, trial_trees
                )
                for (trial, state), trial_trees in zip(members, trees)
            ]

        states = [state for _, state in members]
        base_trees = [state.stems() for state in states]
        histograms = self._measure(
            statistics.split_histograms(build_requests(base_trees), edges)
        )
        candidates = list(map(BoostingState.candidates, states, base_trees, histograms))
        moments = self._measure(statistics.leaf_moments(build_requests(candidates)))
        for state, trees, trial_moments in zip(states, candidates, moments):
            state.add_spurt(trees, trial_moments)

    def _measure(self, aggregator: statistics.BlockAggregator) -> list[np.ndarray]:
        sums = blocks.fold(self._blocks, self._tasks, aggregator)
        return [sums[index] for index in range(len(sums))]

    def _judge(self, groups: list[_TrialGroup]) -> None:
        curves = [curve for group in groups for curve in group.aucs]
        members = [member for group in groups for member in group.members]
        eval_specs = [
            EvalSpec(
                state.forest,
                len(curve),
                trial.watched,
                sum(self.sizes([trial.watched])),
            )
            for (trial, state), curve in zip(members, curves)
        ]
        for curve, new_aucs in zip(
            curves, compute_staged_aucs(self._blocks, self._tasks, eval_specs)
        ):
            curve += new_aucs.tolist()


@contextmanager
def training_data(
    examples: DataFrame, features: Sequence[str]
) -> Iterator[TrainingData]:
    """Pack labelled rows with a `part` column into a shared scratch table for the `with` block.

    Missing feature values are treated as 0. Rows are converted to sparse blocks before the shuffle.
    """
    features_col = feature_vector(examples, features).alias("features")
    keyed_df = examples.select("part", "label", features_col).withColumn(
        "key", xxhash64("features")
    )
    blocks_df = blocks.pack_blocks(keyed_df, len(features)).repartition(
        parallelism(examples.sparkSession)
    )
    with scratch_table(blocks_df) as stored_df:
        yield TrainingData(stored_df, features)


def fit(examples: DataFrame, features: Sequence[str], settings: Settings) -> FitResult:
    """Fit one model on all labelled rows. Raises `DataError` if a class is missing."""
    with training_data(examples.withColumn("part", lit(0)), features) as data:
        return data.boost([[Trial(frozenset({0}))]], settings)[0].fits[0]
