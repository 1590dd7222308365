"""Model registry. Versions are immutable, so an interrupted save leaves a usable model."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError
from riskloom.models.ensemble import TreeEnsemble, models_from_table, model_to_table
from riskloom.sources.schedule import Run, parse_tag_date
from riskloom.sources.tables import Commit, VersionedTable


class ModelVersion(NamedTuple):
    """A model, the date of the run that saved it (if any), and its version number."""

    model: TreeEnsemble
    since: date | None = None
    number: int | None = None


class ModelStore:
    """Versioned storage for one named model. The latest version is the active one."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.versions = VersionedTable(spark, folder)
        self.name = name

    def save(self, model: TreeEnsemble, run: Run | None = None) -> None:
        """Save `model` and its feature list as the active version, at most once per run."""
        trees_df = model_to_table(self.versions.spark, model, self.name).coalesce(1)
        self.versions.replace(trees_df, run.tag if run else None)

    def load(self) -> TreeEnsemble:
        """Load the active model."""
        latest_version = self.latest()
        if latest_version is None:
            raise MissingInputError(
                f"no model '{self.name}' is saved at {self.versions.folder}"
            )
        return latest_version.model

    def latest(self, before_run: Run | None = None) -> ModelVersion | None:
        """Return the active version, optionally as of the start of `before_run`."""
        commit = self.versions.latest(before_run.tag if before_run else None)
        return self._version(commit) if commit else None

    def numbered(self, version_number: int) -> ModelVersion:
        """Return the version with the given 1-based number."""
        return self._version(self.versions.numbered(version_number))

    def saved_by(self, run: Run) -> TreeEnsemble | None:
        """Return the model already saved by `run`, if any."""
        commit = self.versions.tagged(run.tag)
        return self._version(commit).model if commit else None

    def _version(self, commit: Commit) -> ModelVersion:
        trees_df = self.versions.rows_of(commit.content)
        run_date = parse_tag_date(commit.tag) if commit.tag else None
        return ModelVersion(
            models_from_table(trees_df)[self.name], run_date, commit.number
        )
