"""Shared CLI options and the configuration objects built from them."""

import argparse
import json
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError
from riskloom.settings import DEFAULTS, BoostingSettings, Settings
from riskloom.sources import files
from riskloom.sources.schedule import Run
from riskloom.sources.workspace import Workspace


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_shared_parser() -> argparse.ArgumentParser:
    """Build the parent parser. Option names match the dataclass fields they populate."""
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group(
        "inputs, by default below the base folder"
    ).add_argument
    add("--base", help="the folder that the job writes to")
    add("--train", help="training loans: a table, Parquet, ORC, or CSV with header")
    add("--holdout", help="held-out loans")
    add("--batches", help="new loans")
    add("--models", help="a tree table of saved models")
    add("--schedule", help="each day's run id and quality border")
    add("--base-model", help="the model in force until one is promoted")
    add(
        "--schema",
        help="a JSON file of the CSV columns' types, as infer-schema prints it",
    )

    add = parser.add_argument_group("the run").add_argument
    add(
        "--run-date",
        type=date.fromisoformat,
        help="default: the last scheduled day, or today",
    )
    add(
        "--run-id",
        type=int,
        help="default: the id in the schedule, or the date as YYYYMMDD",
    )
    add(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )

    add = parser.add_argument_group("settings").add_argument
    add("--seed", type=int, help="decides every random choice")
    add(
        "--features",
        type=_parse_names,
        help="the features to fit on, separated by commas",
    )
    add(
        "--batch-fraction",
        type=float,
        help="the share of the held-out loans drawn each day",
    )
    add("--test-share", type=float, help="the share of a split that is not fitted on")
    add("--folds", type=int, help="cross-validation folds")
    add("--replicates", type=int, help="bootstrap resamples per model")
    add("--alpha", type=float, help="the significance level of a promotion")
    add(
        "--publish-ids",
        action="store_true",
        help="publish ids and probabilities as well",
    )
    add(
        "--strict-text",
        action="store_true",
        help="stop at a text feature that is no number",
    )
    add(
        "--iterations",
        type=int,
        help="the length of a fit that watches no held-out loans",
    )
    add(
        "--patience",
        type=int,
        help="a watched fit ends so many iterations after its best",
    )
    add("--most-iterations", type=int, help="a watched fit ends here at the latest")
    add("--depth", type=int, help="levels of each tree")
    add("--step-size", type=float, help="the learning rate")
    add("--l2", type=float, help="how much the values of small leaves are shrunk")
    add("--bins", type=int, help="thresholds to try per feature")
    return parser


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for one command."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace built from the base folder and input options."""
        if not self.options.base:
            raise MissingInputError("this command needs --base, the folder to write to")
        workspace = Workspace(self.spark, **self._given_fields(Workspace))
        if not self.options.schema:
            return workspace
        column_types = json.loads(files.read_text(self.spark, self.options.schema))
        return replace(workspace, loan_types=column_types)

    @property
    def settings(self) -> Settings:
        """The default settings with command-line overrides applied."""
        boosting = replace(DEFAULTS.boosting, **self._given_fields(BoostingSettings))
        return replace(DEFAULTS, boosting=boosting, **self._given_fields(Settings))

    @property
    def run(self) -> Run:
        """The run that the command logs under."""
        calendar = self.workspace.calendar()
        run_date = self.options.run_date
        scheduled_run = calendar.run_on(run_date) if run_date else calendar.latest()
        return replace(scheduled_run, **self._given_fields(Run))

    def _given_fields(self, dataclass_type: type) -> dict:
        values = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(dataclass_type)
        }
        return {name: value for name, value in values.items() if value is not None}
