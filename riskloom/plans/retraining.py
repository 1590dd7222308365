"""The retraining job: fit a challenger on old and new loans and compare it with the champion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from riskloom.models.boosting import Trial, fit, training_data
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import default_probability
from riskloom.operators.retraining import (
    prepare_examples,
    retraining_set,
    split_new_loans,
    validation_rows,
)
from riskloom.plans.contest import (
    ComparisonResult,
    get_challenger_run,
    compare_and_promote,
)
from riskloom.runtime import background, materialize
from riskloom.schema import conform_to_schema, require_columns
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.schedule import Run
from riskloom.sources.workspace import Workspace


def split_batch(
    batch: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Return the batch's labelled rows, zero-filled, with `subset` set to `train` or `validation`."""
    require_columns(batch, ["id", *features, "loss"], "the batch")
    date_columns = [
        name for name in ("batch_date", "run_date") if name in batch.columns
    ]
    examples = prepare_examples(batch, features, date_columns)
    return materialize(split_new_loans(examples, settings.test_share, settings.seed))


def fit_challengers(
    training: DataFrame, split: DataFrame, days: Sequence[date], settings: Settings
) -> dict[date, TreeEnsemble]:
    """Fit one model per day on `training`, all earlier days and that day's training subset.

    `days` must be ascending, and `split` holds their rows by `run_date`. All models are trained in
    the same passes over one copy of the data, with `part` numbering the rows in the order they
    become available for training.
    """
    day_number = array_position(lit(list(days)), col("run_date"))
    part_index = 2 * day_number - (col("subset") == "train").cast("int")
    base_examples = prepare_examples(training, settings.features).withColumn(
        "part", lit(0)
    )
    examples = base_examples.unionByName(
        split.withColumn("part", part_index).select(base_examples.columns)
    )
    trial_groups = [
        [Trial(frozenset(range(2 * number)))] for number in range(1, len(days) + 1)
    ]
    with training_data(examples, settings.features) as data:
        return {
            day: result.fits[0].model
            for day, result in zip(days, data.boost(trial_groups, settings))
        }


def retrain(
    workspace: Workspace, run: Run, settings: Settings = DEFAULTS
) -> tuple[ComparisonResult, DataFrame]:
    """Retrain with all new loans, promote the model if better, overwrite the enriched set, and log.

    The job always starts from the original training set. The enriched set already contains the new
    loans, so using it would leak the challenger's validation rows into training.

    Returns the comparison result, and the new labelled rows with `old_probability` and
    `new_probability`.
    """
    training = workspace.read_train(settings.features)
    batch = workspace.read_batches([*settings.features, "loss"])
    enriched = training.union(conform_to_schema(batch, training, "the batch"))
    with background(workspace.spark) as submit:
        write_future = submit(lambda: workspace.enriched.write(enriched, as_csv=True))
        features = settings.features_with(workspace.contested_features(run))
        split = split_batch(batch, features, settings)
        examples = retraining_set(prepare_examples(training, settings.features), split)
        challenger = fit(
            examples.filter("subset = 'train'"), settings.features, settings
        ).model
        run = get_challenger_run(run, "retrain", challenger)
        champion = workspace.champion(before=run).model
        validation = validation_rows(split)
        comparison = compare_and_promote(
            workspace, run, validation, champion, challenger, settings
        )
        workspace.enriched.commit(write_future.result(), full=True)
    workspace.run_log.record({run: comparison.log_values(settings.alpha)}, revise=True)
    return comparison, split.withColumns(
        {
            "old_probability": default_probability(split, champion),
            "new_probability": default_probability(split, challenger),
        }
    )
