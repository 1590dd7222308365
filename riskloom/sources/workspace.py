"""The base folder for all job outputs and, by default, their inputs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.ensemble import TreeEnsemble, models_from_table
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import DELIVERY_TYPES, LOAN_TYPES, require_columns
from riskloom.sources import files
from riskloom.sources.inputs import read_input
from riskloom.sources.registry import ModelStore, ModelVersion
from riskloom.sources.run_log import RunLog
from riskloom.sources.schedule import (
    SCHEDULE_TYPES,
    RunCalendar,
    Run,
    read_threshold_file,
)
from riskloom.sources.tables import Content, VersionedTable
from riskloom.sources.training_table import TrainingTable

# Subfolders of the base folder. Upstream and downstream systems depend on these names.
TRAIN = "train"
HOLDOUT = "test"
BATCH = "test_sample"
ENRICHED = "train_sup"
ENRICHED_CSV = "train_sup_csv"
INFERENCE = "test_sample_inference"
ARTIFACTS = "artifacts"


@dataclass(frozen=True)
class Workspace:
    """A Spark session, a base folder, and optional overrides for the default input locations.

    `train`, `holdout` and `batches` hold loans, `models` is a tree table, and `schedule` has each
    day's run id and AUC threshold. `base_model` names the model used until one is promoted.
    `loan_types` gives the column types for reading CSV files.
    """

    spark: SparkSession
    base: str
    train: str | None = None
    holdout: str | None = None
    batches: str | None = None
    models: str | None = None
    schedule: str | None = None
    base_model: str = "base"
    loan_types: Mapping[str, str] = field(default_factory=LOAN_TYPES.copy, repr=False)

    def path(self, *parts: str) -> str:
        """Build a path under the base folder."""
        return "/".join([self.base.rstrip("/"), *parts])

    def table(self, *parts: str) -> VersionedTable:
        """Return a versioned table under the base folder."""
        return VersionedTable(self.spark, self.path(*parts))

    @property
    def train_source(self) -> str:
        """The location of the original training set."""
        return self.train or self.path(TRAIN)

    @property
    def holdout_source(self) -> str:
        """The location of the holdout set."""
        return self.holdout or self.path(HOLDOUT)

    def read_train(
        self, features: Iterable[str] = (), many_passes: bool = False
    ) -> DataFrame:
        """Read the original training set."""
        loans = self._read_loans(self.train_source, [*features, "loss"], many_passes)
        return loans.drop(*DELIVERY_TYPES)

    def read_holdout(self, features: Iterable[str] = ()) -> DataFrame:
        """Read the holdout set."""
        return self._read_loans(self.holdout_source, [*features, "loss"])

    def read_batches(self, required_cols: Iterable[str] = ()) -> DataFrame:
        """Read the new loans, defaulting to the most recently sampled batch."""
        return self._read_loans(self.batches or self.path(BATCH), required_cols)

    def _read_loans(
        self, source: str, required_cols: Iterable[str], many_passes: bool = False
    ) -> DataFrame:
        return read_input(
            self.spark, source, ["id", *required_cols], many_passes, self.loan_types
        )

    def read_schedule(self) -> DataFrame:
        """Read the daily run schedule."""
        source = self.schedule or self.path("schedule")
        return read_input(self.spark, source, SCHEDULE_TYPES, csv_types=SCHEDULE_TYPES)

    def calendar(self) -> RunCalendar:
        """Build the run calendar from the schedule, falling back to the threshold file."""
        has_schedule = self.schedule or files.exists(self.spark, self.path("schedule"))
        threshold = read_threshold_file(self.spark, self.path(ARTIFACTS, "border.txt"))
        return RunCalendar(self.read_schedule() if has_schedule else None, threshold)

    def model_store(self, name: str) -> ModelStore:
        """Return the store for the named model."""
        return ModelStore(self.spark, self.path(ARTIFACTS, f"classifier_{name}"), name)

    @property
    def promoted(self) -> ModelStore:
        """The store of models promoted to champion."""
        return self.model_store("best")

    def saved_model(self, name: str) -> TreeEnsemble:
        """Load the named model from the configured tree table, falling back to its store."""
        models = (
            models_from_table(read_input(self.spark, self.models))
            if self.models
            else {}
        )
        return models.get(name) or self.model_store(name).load()

    def champion(self, before: Run | None = None) -> ModelVersion:
        """Return the production model: the latest promoted one, or else the base model.

        If `before` is given, return the model as of the start of that run.
        """
        return self.promoted.latest(before) or self.past_champion(None)

    def past_champion(self, version_number: int | None) -> ModelVersion:
        """Load a promoted model by version number, or the base model if none is given."""
        if version_number:
            return self.promoted.numbered(version_number)
        return ModelVersion(self.saved_model(self.base_model))

    def contested_features(self, run: Run) -> list[str]:
        """Return the features of every model in production on or after the run date.

        A restarted run is compared against its original champion, which is one of these models.
        """
        versions = [self.champion()]
        while (versions[-1].since or date.min) >= run.run_date:
            versions.append(self.past_champion(versions[-1].number - 1))
        return sorted({name for version in versions for name in version.model.features})

    @property
    def enriched(self) -> VersionedTable:
        """The original training set plus all appended batches."""
        return self.table(ENRICHED)

    def training_set(
        self, features: Iterable[str] = (), before: Run | None = None
    ) -> DataFrame:
        """Read the enriched training set, falling back to the original.

        If `before` is given, read the data as of the start of that run.
        """
        tag = before.tag if before else None
        loans = (
            self.enriched.read(tag) if self.enriched.latest(tag) else self.read_train()
        )
        require_columns(loans, features, "the training set")
        return loans

    def prepare_enrichment(
        self, new_loans: DataFrame, partition_by: Sequence[str] = ()
    ) -> Content:
        """Stage loans that match the training schema for a later commit to the enriched set.

        The first call also initializes the enriched set with the original training set.
        """
        steps = [lambda: self.enriched.write(new_loans, partition_by=partition_by)]
        if not self.enriched.exists():
            steps.append(lambda: self.enriched.replace(self.read_train()))
        return run_concurrently(self.spark, *steps)[0]

    @property
    def training_table(self) -> TrainingTable:
        """The training table with one row per loan."""
        return TrainingTable(self.spark, self.path("training_table"))

    @property
    def run_log(self) -> RunLog:
        """The log of all runs."""
        return RunLog(self.spark, self.path(ARTIFACTS, "run_log"))

    def store_by_run(
        self, name: str, df: DataFrame, get_run_ids: Callable[[], Iterable[int]]
    ) -> None:
        """Write an artifact partitioned by `run_id`, overwriting the runs in `get_run_ids()`.

        If one of those runs has no rows in `df`, its existing partition is emptied. `get_run_ids`
        is called only if the artifact already exists.
        """
        folder = self.path(ARTIFACTS, name)
        existing = set(files.list_folder(self.spark, folder))
        if existing and (
            stale_ids := {n for n in get_run_ids() if f"run_id={n}" in existing}
        ):
            df = materialize(df)
            for run_id in stale_ids - {
                n for (n,) in df.select("run_id").distinct().collect()
            }:
                df.drop("run_id").limit(0).write.parquet(
                    f"{folder}/run_id={run_id}", "overwrite"
                )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run_id").parquet(folder)

    def stored_by_run(self, name: str, like: DataFrame) -> DataFrame:
        """Read an artifact across all runs, using the schema and column order of `like`."""
        df = self.spark.read.schema(like.schema).parquet(self.path(ARTIFACTS, name))
        return df.select(like.columns)

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report in the artifacts folder and return the stored result."""
        self.table(ARTIFACTS, name).replace(df)
        return self.report(name)

    def report(self, name: str) -> DataFrame:
        """Read a stored report."""
        return self.table(ARTIFACTS, name).read()
