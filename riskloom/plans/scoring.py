"""The scoring job: publish predictions and record their evaluation metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from riskloom.functions.outcomes import default_label
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import with_predictions
from riskloom.operators.curves import curve_area, curve_segments, downsample_curve
from riskloom.operators.preparation import model_inputs
from riskloom.operators.roc import score_counts, score_edges
from riskloom.runtime import run_concurrently, create_local_dataframe, materialize
from riskloom.schema import require_columns
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import run_log
from riskloom.sources.csv_files import replace_csv_partitions
from riskloom.sources.schedule import Run
from riskloom.sources.workspace import INFERENCE, Workspace

BATCH_ROC = "batch_roc"


def predict(batch: DataFrame, model: TreeEnsemble, settings: Settings) -> DataFrame:
    """Score a batch and materialize `id`, `batch_date`, `label`, filled features and predictions."""
    features = settings.features_with(model.features)
    require_columns(batch, ["id", "batch_date", *features], "the batch")
    label = default_label() if "loss" in batch.columns else lit(None).cast("int")
    inputs = batch.select(
        "id", "batch_date", label.alias("label"), *model_inputs(batch, features)
    )
    return materialize(with_predictions(inputs, model))


def published_columns(settings: Settings) -> list[str]:
    """Return the output columns in order: features, `prediction`, then any configured extras."""
    extra_columns = ["id", "probability"] if settings.publish_ids else []
    return [*settings.features, "prediction", *extra_columns]


def publish_predictions(
    workspace: Workspace, predictions: DataFrame, settings: Settings
) -> None:
    """Overwrite the inference partition for each batch date in `predictions`."""
    output = predictions.select(*published_columns(settings), "batch_date")
    replace_csv_partitions(output, workspace.path(INFERENCE), ["batch_date"])


def assess_predictions(
    workspace: Workspace, predictions: DataFrame, runs: Sequence[Run]
) -> dict[int, float | None]:
    """Compute each run's ROC curve, overwrite the stored one, and return the AUCs by run id."""
    scored = predictions.select("run_id", "label", col("probability").alias("score"))
    counts = score_counts(scored, ["run_id"])
    segments = materialize(curve_segments(counts, ["run_id"], score_edges(scored)))
    curves = downsample_curve(segments, ["run_id"])
    aucs, _ = run_concurrently(
        workspace.spark,
        curve_area(segments, ["run_id"]).collect,
        lambda: workspace.store_by_run(
            BATCH_ROC, curves, lambda: [run.run_id for run in runs]
        ),
    )
    return dict(aucs)


def score_batches(
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    model_name: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score the new loans, publish the predictions, and log each date's AUC and ROC curve.

    Uses the named model, or the production model by default. If there is no `batch_date` column,
    loans are assigned `run_date`, which defaults to the latest run's date. Rescoring a date, for
    example after late-arriving rows, overwrites its predictions and curve and updates its AUC.
    Returns the predictions.
    """
    spark = workspace.spark
    model = (
        workspace.saved_model(model_name) if model_name else workspace.champion().model
    )
    batches = workspace.read_batches()
    calendar = workspace.calendar()
    if "batch_date" not in batches.columns:
        batches = batches.withColumn(
            "batch_date", lit(run_date or calendar.latest().run_date)
        )
    predictions = predict(batches, model, settings)

    def log_metrics() -> None:
        days = predictions.select("batch_date").distinct().collect()
        runs = [calendar.run_on(day) for (day,) in days]
        run_ids = create_local_dataframe(
            spark,
            [(run.run_date, run.run_id) for run in runs],
            "batch_date date, run_id bigint",
        )
        run_predictions = predictions.join(broadcast(run_ids), "batch_date")
        aucs = assess_predictions(workspace, run_predictions, runs)
        metrics_by_run = {run: {run_log.BATCH_AUC: aucs[run.run_id]} for run in runs}
        workspace.run_log.record(metrics_by_run, revise=True)

    run_concurrently(
        spark,
        lambda: publish_predictions(workspace, predictions, settings),
        log_metrics,
    )
    return predictions
