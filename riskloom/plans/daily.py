"""The daily pipeline: score, retrain, compare, promote, enrich, log and alert.

A run is complete once it is recorded in the history table, which is its last write. Until then it
can be retried safely: it reads the model and the training set as they were before its own changes,
and each write either overwrites the previous attempt or is skipped.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from riskloom.models.ensemble import TreeEnsemble
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.retraining import prepare_examples, validation_rows
from riskloom.plans.contest import (
    COMPARISON_RESULT_SCHEMA,
    ComparisonResult,
    compare_and_promote,
)
from riskloom.plans.new_data import draw_batch
from riskloom.plans.retraining import fit_challengers, split_batch
from riskloom.plans.scoring import assess_predictions, predict, publish_predictions
from riskloom.runtime import (
    background,
    run_concurrently,
    create_local_dataframe,
    materialize,
    scratch_table,
)
from riskloom.schema import conform_to_schema, require_columns
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import run_log
from riskloom.sources.schedule import Run
from riskloom.sources.tables import VersionedTable
from riskloom.sources.validation_pool import ValidationPool
from riskloom.sources.workspace import ARTIFACTS, Workspace

Publisher = Callable[[Run, DataFrame], None]

_HISTORY_SCHEMA = (
    "run_id bigint, run_date date, n_batch bigint, n_train_after bigint, old_from date, "
    f"old_number int, auc_batch double, {COMPARISON_RESULT_SCHEMA}"
)
_SIZES_SCHEMA = "run_date date, n_batch bigint"


def _history_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(ARTIFACTS, "run_history")


def run_history(workspace: Workspace) -> DataFrame:
    """Return one row per completed run, with its model comparison result.

    `n_batch` is the batch size and `n_train_after` the training set size after the run. `auc_batch`
    is the AUC of the model that scored the batch: version `old_number`, promoted on `old_from`
    (null for the base model).
    """
    return _history_table(workspace).read(
        default=create_local_dataframe(workspace.spark, [], _HISTORY_SCHEMA)
    )


def get_latest_result(
    workspace: Workspace, as_of: date = date.max
) -> ComparisonResult | None:
    """Return the comparison result of the latest completed run on or before `as_of`, if any."""
    runs = run_history(workspace).filter(col("run_date") <= str(as_of))
    latest = (
        runs.orderBy(desc("run_date"), desc("run_id"))
        .select(*ComparisonResult._fields)
        .first()
    )
    return ComparisonResult(*latest) if latest else None


def run_day(
    workspace: Workspace, run: Run, settings: Settings = DEFAULTS
) -> ComparisonResult:
    """Sample the day's batch and run the pipeline. A completed day returns its stored result."""
    if run_history(workspace).filter(col("run_date") == run.run_date).isEmpty():
        date_columns = dict.fromkeys(["batch_date", "run_date"], lit(run.run_date))
        batch = draw_batch(workspace, settings, run.run_date)
        run_cycles(workspace, [run], batch.withColumns(date_columns), settings)
    return get_latest_result(workspace, run.run_date)


def catch_up(
    workspace: Workspace,
    first_day: date = date.min,
    last_day: date = date.max,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process every pending batch date in the range, oldest first, and return the run history.

    The model comparison is never repeated for a completed day. Its late-arriving rows are scored
    with that day's original model and appended to the training set before the next day is fitted.
    """
    batches = workspace.read_batches(["batch_date", *settings.features, "loss"])
    batches_in_range = batches.filter(
        col("batch_date").between(str(first_day), str(last_day))
    )
    row_counts = dict(batches_in_range.groupBy("batch_date").count().collect())
    processed_counts = _processed_row_counts(workspace)
    runs = list(
        map(
            workspace.calendar().run_on,
            sorted(row_counts.keys() - processed_counts.keys()),
        )
    )
    updated_counts = {
        day: n for day, n in row_counts.items() if n > processed_counts.get(day, n)
    }
    # A run interrupted after enrichment skips that step on retry, even if more rows have arrived.
    interrupted_runs = {
        run.run_date: run for run in runs if workspace.enriched.tagged(run.tag)
    }
    if updated_counts or interrupted_runs:
        _add_late_rows(
            workspace,
            batches,
            [*processed_counts, *interrupted_runs],
            [*updated_counts, *interrupted_runs],
        )
    if updated_counts:
        _rescore_batches(workspace, batches, updated_counts, settings)
    loans = batches_in_range.withColumn("run_date", col("batch_date"))
    # Interrupted runs resume from their original training snapshot; the rest use the current one.
    for run_group in (list(interrupted_runs.values()), runs):
        run_cycles(workspace, run_group, loans, settings)
    return run_history(workspace)


def _late_sizes_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(ARTIFACTS, "late_rows")


def _processed_row_counts(workspace: Workspace) -> dict[date, int]:
    """Return the number of rows already scored and ingested for each completed day."""
    on_time_counts = (
        run_history(workspace)
        .groupBy("run_date")
        .agg(F.sum("n_batch").alias("n_batch"))
    )
    row_counts = on_time_counts.union(
        _late_sizes_table(workspace).read(default=on_time_counts.limit(0))
    )
    return dict(row_counts.groupBy("run_date").max("n_batch").collect())


def _add_late_rows(
    workspace: Workspace,
    batches: DataFrame,
    ingested_days: Sequence[date],
    days_to_check: Sequence[date],
) -> None:
    """Append missing training rows from `ingested_days` for the loan ids seen on `days_to_check`.

    Rows are compared with the stored training set, so this is idempotent and safe to retry.
    """
    existing, batch_date_in = workspace.training_set(), col("batch_date").isin
    expected = workspace.read_train().union(
        conform_to_schema(
            batches.filter(batch_date_in(*ingested_days)), existing, "a batch"
        )
    )
    ids = broadcast_if_small(
        batches.filter(batch_date_in(*days_to_check))
        .selectExpr("id AS loan")
        .distinct()
    )
    expected, existing = (
        df.join(ids, expr("id <=> loan"), "left_semi") for df in (expected, existing)
    )
    workspace.enriched.append(expected.exceptAll(existing))


def _rescore_batches(
    workspace: Workspace,
    batches: DataFrame,
    updated_counts: dict[date, int],
    settings: Settings,
) -> None:
    """Rescore each day in `updated_counts` with its original model, then record the new counts."""
    history = run_history(workspace).orderBy("run_id").collect()
    history_by_day = {row.run_date: row for row in history}
    for day in sorted(updated_counts):
        run = Run(history_by_day[day].run_id, day)
        model = workspace.past_champion(history_by_day[day].old_number).model
        auc = _score_and_publish(
            workspace, run, batches.filter(col("batch_date") == day), model, settings
        )
        workspace.run_log.record({run: {run_log.BATCH_AUC: auc}}, revise=True)
    _late_sizes_table(workspace).append(
        create_local_dataframe(workspace.spark, updated_counts.items(), _SIZES_SCHEMA)
    )


def run_cycles(
    workspace: Workspace,
    runs: Sequence[Run],
    loans: DataFrame,
    settings: Settings = DEFAULTS,
    publish: Publisher | None = None,
    pool: ValidationPool | None = None,
) -> None:
    """Execute the pipeline for each pending run, in order, on the `loans` with its `run_date`.

    Models are compared on a validation split of the run's own loans, which is then also appended
    to the training set. With a `pool`, the loans assigned to it are held out of the training set,
    and models are compared on the whole pool.

    The loans are scanned twice regardless of the number of runs: in full for the training set, and
    pruned to the columns the models need. A challenger depends on the data of earlier runs but not
    on their promotion decisions, so all are fitted together while comparisons run sequentially.
    """
    spark = workspace.spark
    history = _history_table(workspace)
    runs = [run for run in runs if not history.tagged(run.tag)]
    if not runs:
        return
    days = [run.run_date for run in runs]
    champion = workspace.champion(before=runs[0])
    training = workspace.training_set(settings.features, before=runs[0])
    features = settings.features_with(champion.model.features)
    columns = ["id", "batch_date", "run_date", *features, "loss"]
    require_columns(loans, columns, "the batch")
    loans = loans.filter(col("run_date").isin(days))
    is_training_row = ~pool.holds() if pool else lit(True)
    new_training_rows = conform_to_schema(
        loans.filter(is_training_row), training, "the batch", keep=["run_date"]
    )

    with scratch_table(loans.select(columns), ["run_date"]) as batches, background(
        spark
    ) as submit:
        enrichment = submit(
            workspace.prepare_enrichment, new_training_rows, ["run_date"]
        )
        challenges = submit(
            _prepare_challengers, training, batches, days, features, settings, pool
        )
        counts = (
            batches.groupBy("run_date")
            .agg(count("*"), count_if(is_training_row))
            .collect()
        )
        counts_by_day, n_train = {
            day: day_counts for day, *day_counts in counts
        }, training.count()
        for run in runs:
            batch = batches.filter(col("run_date") == run.run_date)
            auc_batch, comparison = run_concurrently(
                spark,
                partial(
                    _score_and_publish,
                    workspace,
                    run,
                    batch,
                    champion.model,
                    settings,
                    publish,
                ),
                partial(
                    _evaluate_challenger,
                    workspace,
                    run,
                    champion.model,
                    challenges,
                    settings,
                ),
            )
            staged_partition = enrichment.result().partition("run_date", run.run_date)
            workspace.enriched.commit(staged_partition, run.tag)
            metrics = {
                run_log.BATCH_AUC: auc_batch,
                **comparison.log_values(settings.alpha),
            }
            workspace.run_log.record({run: metrics}, revise=True)
            n_batch, n_appended = counts_by_day.get(run.run_date, (0, 0))
            n_train += n_appended
            summary = (
                run.run_id,
                run.run_date,
                n_batch,
                n_train,
                champion.since,
                champion.number,
            )
            entry = create_local_dataframe(
                spark, [(*summary, auc_batch, *comparison)], _HISTORY_SCHEMA
            )
            history.append(entry, run.tag)
            history.compact()
            if comparison.promoted:
                champion = workspace.champion()


def _score_and_publish(
    workspace: Workspace,
    run: Run,
    batch: DataFrame,
    model: TreeEnsemble,
    settings: Settings,
    publish: Publisher | None = None,
) -> float | None:
    """Publish the batch's predictions without waiting for retraining, and return their AUC."""
    predictions = predict(batch, model, settings).withColumn("run_id", run.id_column)
    publish = publish or (lambda _, df: publish_predictions(workspace, df, settings))
    _, aucs = run_concurrently(
        workspace.spark,
        partial(publish, run, predictions),
        partial(assess_predictions, workspace, predictions, [run]),
    )
    return aucs.get(run.run_id)


def _prepare_challengers(
    training: DataFrame,
    batches: DataFrame,
    days: Sequence[date],
    features: Sequence[str],
    settings: Settings,
    pool: ValidationPool | None,
) -> dict[date, tuple[DataFrame, TreeEnsemble]]:
    """Return the validation set and the fitted challenger for each day."""
    run_date = col("run_date")
    if pool:
        examples = prepare_examples(
            batches.filter(~pool.holds()), features, ["run_date"]
        )
        split = examples.withColumn("subset", lit("train"))
        holdout = materialize(
            prepare_examples(pool.apart_from(training), features, ["run_date"])
        )
        validation = {day: holdout.filter(run_date <= day) for day in days}
    else:
        split = split_batch(batches, features, settings)
        validation = {
            day: validation_rows(split.filter(run_date == day)) for day in days
        }
    challengers = fit_challengers(training, split, days, settings)
    return {day: (validation[day], challengers[day]) for day in days}


def _evaluate_challenger(
    workspace: Workspace,
    run: Run,
    champion: TreeEnsemble,
    challenges: Future,
    settings: Settings,
) -> ComparisonResult:
    """Wait for the challenger, compare it with the champion, and promote it if it is better.

    A run that was interrupted after promotion reuses the model it already promoted.
    """
    validation, fitted_model = challenges.result()[run.run_date]
    challenger = workspace.promoted.saved_by(run) or fitted_model
    return compare_and_promote(
        workspace, run, validation, champion, challenger, settings
    )
