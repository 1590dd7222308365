"""CLI command handlers, one per job. Each returns a summary of its result."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.cli.options import Invocation
from riskloom.errors import DataError
from riskloom.plans import (
    contest,
    daily,
    file_scoring,
    ingest,
    modelling,
    study,
    training_sets,
)
from riskloom.plans.backfill import backfill
from riskloom.plans.backtest import walk_forward
from riskloom.plans.new_data import draw_batch
from riskloom.plans.retraining import retrain
from riskloom.plans.scoring import score_batches
from riskloom.queries.catalog import QUERIES
from riskloom.sources.inputs import read_delivery_stream, read_input, read_stream
from riskloom.sources.tables import VersionedTable
from riskloom.streaming import arrivals, labels, quality, scoring, training
from riskloom.streaming.ingest import DeliveryIngestor


class Command(NamedTuple):
    """A command handler and the `add_argument` kwargs for each command-specific option."""

    run: Callable[[Invocation], dict]
    options: dict[str, dict]


COMMANDS: dict[str, Command] = {}

_INPUT_FILES_OPTION = {
    "required": True,
    "help": "a folder of CSV files, or a table of their lines",
}
_MODEL_NAME_OPTION = {"default": "base", "help": "the name to save the model under"}
_SAVED_MODEL_OPTION = {"help": "a saved model; default: the one in production"}
_STREAM_OPTIONS = {
    "source": {
        "required": True,
        "help": "a folder in which Parquet, ORC or CSV files land",
    },
    "every": {
        "help": 'how often to look, such as "5 minutes"; default: drain the folder and end'
    },
    "files_per_trigger": {"type": int, "help": "the most files in one micro-batch"},
}


def _register_command(name: str, /, **options: dict) -> Callable:
    def register(handler: Callable[[Invocation], dict]) -> Callable[[Invocation], dict]:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command("daily-run")
def _daily_run(call: Invocation) -> dict:
    """Sample, score, retrain, compare, promote, enrich and alert. Safe to rerun."""
    return daily.run_day(call.workspace, call.run, call.settings)._asdict()


@_register_command(
    "catch-up",
    first_day={"type": date.fromisoformat, "default": date.min},
    last_day={"type": date.fromisoformat, "default": date.max},
)
def _catch_up(call: Invocation) -> dict:
    """Run the daily pipeline for each unfinished batch date, oldest first."""
    first_day = call.options.first_day
    last_day = call.options.last_day
    history_df = daily.catch_up(call.workspace, first_day, last_day, call.settings)
    return {"n_finished_runs": history_df.count()} | _get_latest_quality_result(
        call, last_day
    )


def _get_latest_quality_result(call: Invocation, as_of_date: date = date.max) -> dict:
    result = daily.get_latest_result(call.workspace, as_of_date)
    return result._asdict() if result else {}


@_register_command("draw-batch")
def _sample_batch(call: Invocation) -> dict:
    """Overwrite the batch folder with a sample of the holdout set."""
    return {
        "n_rows": draw_batch(
            call.workspace, call.settings, call.options.run_date
        ).count()
    }


@_register_command("score", model=_SAVED_MODEL_OPTION)
def _score(call: Invocation) -> dict:
    """Score the new loans, publish the predictions and log quality metrics."""
    model = call.options.model
    run_date = call.options.run_date
    return {
        "n_rows": score_batches(call.workspace, call.settings, model, run_date).count()
    }


@_register_command("score-files", source=_INPUT_FILES_OPTION, model=_SAVED_MODEL_OPTION)
def _score_files(call: Invocation) -> dict:
    """Score raw CSV files without a schema and report the inferred column types."""
    workspace = call.workspace
    source = call.options.source
    model = call.options.model
    auc, scored_df = file_scoring.score_files(
        workspace, call.run, source, model, call.settings
    )
    schema_df = workspace.report(file_scoring.INFERRED_SCHEMA).select(
        "column_name", "inferred_type"
    )
    return {
        "n_scored": scored_df.count(),
        "n_unscored": workspace.report(file_scoring.UNSCORED_LINES).count(),
        "auc": auc,
        "schema": dict(sorted(schema_df.collect())),
    }


@_register_command("retrain")
def _retrain(call: Invocation) -> dict:
    """Fit a challenger with the new loans and promote it if it beats the champion."""
    result, _ = retrain(call.workspace, call.run, call.settings)
    return result._asdict()


@_register_command("compare", challenger={"required": True, "help": "a saved model"})
def _compare(call: Invocation) -> dict:
    """Compare a saved challenger model with the champion on the holdout set."""
    name = call.options.challenger
    return contest.compare_saved_models(
        call.workspace, call.run, name, call.settings
    )._asdict()


@_register_command(
    "backfill", scores={"required": True, "help": "the kept validation scores"}
)
def _backfill(call: Invocation) -> dict:
    """Backfill the log entries and curves for past runs."""
    scores_df = read_input(
        call.spark, call.options.scores, ["run_id", "model", "score", "loss"]
    )
    return {"n_log_entries": backfill(call.workspace, scores_df, call.settings).count()}


@_register_command("baseline")
def _evaluate_baseline(call: Invocation) -> dict:
    """Classify the columns by type and evaluate a model on a random split of the training set."""
    auc, _ = modelling.fit_baseline(call.workspace, call.settings)
    kind_counts_df = (
        call.workspace.report(modelling.COLUMN_KINDS).groupBy("kind").count()
    )
    return {"auc": auc, "n_columns": dict(kind_counts_df.collect())}


@_register_command(
    "fit",
    name=_MODEL_NAME_OPTION,
    watch_holdout={
        "action": "store_true",
        "help": "keep the iteration of best held-out AUC",
    },
)
def _fit(call: Invocation) -> dict:
    """Fit a model on the training set and save it."""
    fit_fn = (
        modelling.fit_with_eval_set
        if call.options.watch_holdout
        else modelling.fit_and_save
    )
    fit_fn(call.workspace, call.options.name, call.settings)
    model = call.workspace.model_store(call.options.name).load()
    return {"features": model.features, "iterations": len(model.iterations)}


@_register_command("release", name=_MODEL_NAME_OPTION)
def _release(call: Invocation) -> dict:
    """Fit with early stopping on validation AUC, save the best iteration, and test it once."""
    curve_df = modelling.release_model(call.workspace, call.options.name, call.settings)
    if best_row := curve_df.filter("is_best").drop("is_best").first():
        return best_row.asDict()
    raise DataError(
        f"a release needs {modelling.MIN_ROWS_PER_CLASS} training loans of each class"
    )


@_register_command(
    "backtest",
    reports={"required": True, "help": "the losses that were reported later"},
)
def _backtest(call: Invocation) -> dict:
    """Backtest the base model against daily refits on the data available at the start of day."""
    loss_reports_df = read_input(call.spark, call.options.reports)
    daily_metrics_df = walk_forward(call.workspace, loss_reports_df, call.settings)
    backtest_df = call.workspace.store_report("backtest", daily_metrics_df)
    summary_df = backtest_df.selectExpr(
        "count(*) AS n_days", "avg(auc_refit - auc_base) AS mean_auc_gain"
    )
    return summary_df.first().asDict()


@_register_command(
    "select-features",
    name=_MODEL_NAME_OPTION,
    shortlist={
        "type": int,
        "default": study.SHORTLIST,
        "help": "features to cross-validate",
    },
    keep={
        "type": int,
        "default": study.KEPT_FEATURES,
        "help": "features to keep; 0 for the best",
    },
)
def _select_features(call: Invocation) -> dict:
    """Select the production features, then fit and save a model that uses them."""
    name = call.options.name
    shortlist_size = call.options.shortlist
    n_features = call.options.keep or None
    report_df = study.select_features(
        call.workspace, name, call.settings, shortlist_size, n_features
    )
    selected_rows = report_df.filter("selected").orderBy("feature_rank").collect()
    return {
        "features": [row.feature for row in selected_rows],
        "auc": selected_rows[0].holdout_auc,
    }


@_register_command("export-holdout")
def _export_holdout(call: Invocation) -> dict:
    """Clean the training loans and split them into the train and test folders."""
    training_sets.export_holdout(call.workspace, call.settings)
    rates_df = call.workspace.report(training_sets.SUBSET_RATES).select(
        "subset", "default_rate"
    )
    return {"default_rate": dict(rates_df.collect())}


@_register_command("fill")
def _fill_missing(call: Invocation) -> dict:
    """Write the training set with missing numeric features filled with 0."""
    filled_df = training_sets.store_filled(call.workspace)
    return (
        filled_df.selectExpr("count(*) AS n_rows", "sum(n_filled) AS n_filled")
        .first()
        .asDict()
    )


@_register_command("enrich")
def _enrich(call: Invocation) -> dict:
    """Write the union of the training set and all new rows as CSV."""
    training_sets.store_enriched(call.workspace)
    return {"folder": call.workspace.enriched.folder}


@_register_command("export-training-set")
def _export_training_set(call: Invocation) -> dict:
    """Export the current training set to a plain CSV folder for external tools."""
    return {"folder": training_sets.export_training_set(call.workspace)}


@_register_command("merge")
def _merge(call: Invocation) -> dict:
    """Upsert new labelled loans into the training table by id."""
    return {"folder": training_sets.merge_batches(call.workspace).stored.folder}


@_register_command("load-files", source=_INPUT_FILES_OPTION)
def _load_files(call: Invocation) -> dict:
    """Load CSV files into a typed table and quarantine rejected rows."""
    result = ingest.load_files(call.workspace, call.options.source)
    reason_counts_df = result.quarantine().groupBy("reason").count()
    return {
        "n_accepted": result.loans().count(),
        "n_rejected": dict(reason_counts_df.collect()),
    }


@_register_command("infer-schema", source=_INPUT_FILES_OPTION)
def _infer_schema(call: Invocation) -> dict:
    """Infer the CSV schema once so later jobs can reuse it with --schema."""
    return ingest.infer_types(call.spark, call.options.source)


@_register_command(
    "superseded", table={"required": True, "help": "the folder of a stored table"}
)
def _list_superseded(call: Invocation) -> dict:
    """List the superseded subfolders of a versioned table. Nothing is deleted."""
    return {"folders": VersionedTable(call.spark, call.options.table).superseded()}


@_register_command(
    "query",
    name={
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    data_dir={"required": True, "help": "the folder that holds the tables"},
    output={
        "help": "a new folder for the result, as Parquet; default: show its first rows"
    },
)
def _query(call: Invocation) -> dict:
    """Run a predefined query."""
    result_df = QUERIES[call.options.name](call.spark, call.options.data_dir)
    if call.options.output:
        result_df.write.parquet(call.options.output)
    else:
        result_df.show()
    return {"columns": dict(result_df.dtypes)}


def _read_source_stream(call: Invocation, source: str | None = None) -> DataFrame:
    source = source or call.options.source
    files_per_trigger = call.options.files_per_trigger
    return read_stream(call.spark, source, files_per_trigger, call.workspace.loan_types)


def _await_termination(query: StreamingQuery) -> dict:
    query.awaitTermination()
    return {"last_micro_batch": query.lastProgress and query.lastProgress.batchId}


@_register_command("stream-score", **_STREAM_OPTIONS)
def _stream_score(call: Invocation) -> dict:
    """Score incoming loans with the champion model loaded at stream startup."""
    model = call.workspace.champion().model
    trigger_interval = call.options.every
    return _await_termination(
        scoring.start_scoring_stream(
            call.workspace, _read_source_stream(call), model, trigger_interval
        )
    )


@_register_command("stream-retrain", **_STREAM_OPTIONS)
def _stream_retrain(call: Invocation) -> dict:
    """Run the daily pipeline on incoming loans."""
    loans_df = _read_source_stream(call)
    trigger_interval = call.options.every
    progress = _await_termination(
        training.retrain_on_arrival(
            call.workspace, loans_df, call.settings, trigger_interval
        )
    )
    return progress | _get_latest_quality_result(call)


@_register_command("stream-merge", **_STREAM_OPTIONS)
def _stream_merge(call: Invocation) -> dict:
    """Upsert incoming labelled loans into the training table by id."""
    return _await_termination(
        training.start_loan_upsert_stream(
            call.workspace, _read_source_stream(call), call.options.every
        )
    )


@_register_command("stream-load", **_STREAM_OPTIONS)
def _stream_load(call: Invocation) -> dict:
    """Stream CSV files, or tables of raw lines, into a typed table and quarantine rejected rows."""
    lines_df = read_delivery_stream(
        call.spark, call.options.source, call.options.files_per_trigger
    )
    return _await_termination(
        DeliveryIngestor(call.workspace).load(lines_df, call.options.every)
    )


@_register_command("stream-arrivals", **_STREAM_OPTIONS)
def _stream_arrivals(call: Invocation) -> dict:
    """Maintain a report of daily batch arrivals."""
    return _await_termination(
        arrivals.start_arrival_report_stream(
            call.workspace, _read_source_stream(call), call.options.every
        )
    )


@_register_command(
    "stream-labels",
    **_STREAM_OPTIONS,
    reports={"required": True, "help": "where loss reports land"},
)
def _stream_labels(call: Invocation) -> dict:
    """Join the loan stream with the loss report stream."""
    loans_df = _read_source_stream(call)
    loss_reports_df = _read_source_stream(call, call.options.reports)
    return _await_termination(
        labels.start_label_stream(
            call.workspace, loans_df, loss_reports_df, call.options.every
        )
    )


@_register_command("stream-quality", **_STREAM_OPTIONS)
def _stream_quality(call: Invocation) -> dict:
    """Monitor each run's AUC against its quality threshold as scores arrive."""
    return _await_termination(
        quality.start_quality_monitor(
            call.workspace, _read_source_stream(call), call.options.every
        )
    )
