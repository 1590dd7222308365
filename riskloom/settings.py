"""Job configuration and model hyperparameters."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from riskloom.errors import JobError
from riskloom.schema import PRODUCTION_FEATURES

# The statistics computed per training pass grow quadratically with a tree's leaf count.
_MAX_TREE_DEPTH = 6


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    With a validation set, early stopping ends training `patience` iterations after the best
    validation AUC, capped at `most_iterations`. Without one, training runs for `iterations`.
    There is no minimum leaf size; `l2` regularization shrinks the values of small leaves.
    """

    iterations: int = 200
    patience: int = 200
    most_iterations: int = 1000
    depth: int = 2
    step_size: float = 0.2
    l2: float = 10.0
    bins: int = 32

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0 or self.depth > _MAX_TREE_DEPTH:
            raise JobError(
                f"boosting needs positive settings and at most {_MAX_TREE_DEPTH} levels"
            )


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs. All randomness derives from `seed`.

    `publish_ids` adds each loan's id and probability to the published predictions.
    With `strict_text`, non-numeric strings fail the export and the study; otherwise they become 0.
    """

    seed: int = 42
    features: tuple[str, ...] = PRODUCTION_FEATURES
    batch_fraction: float = 0.1
    test_share: float = 0.3
    folds: int = 3
    replicates: int = 100
    alpha: float = 0.05
    publish_ids: bool = False
    strict_text: bool = False
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        for name in ("batch_fraction", "test_share", "alpha"):
            if not 0 <= getattr(self, name) <= 1:
                raise JobError(
                    f"{name} must lie between 0 and 1, not {getattr(self, name)}"
                )
        if min(self.folds, self.replicates) < 2:
            raise JobError("there must be at least two folds and two replicates")
        if not self.features or len(set(self.features)) < len(self.features):
            raise JobError("the feature list must not be empty or name a feature twice")

    def features_with(self, extra_features: Iterable[str]) -> list[str]:
        """Return the training features, then any extras (e.g. an older model's), deduplicated."""
        return list(dict.fromkeys([*self.features, *extra_features]))


DEFAULTS = Settings()
