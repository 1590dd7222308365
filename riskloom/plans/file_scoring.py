"""Score raw CSV files with an unknown schema and publish the predictions in one step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.models.scoring import with_predictions
from riskloom.operators.deliveries import LINE_COLUMNS, infer_schema, read_model_inputs
from riskloom.plans.scoring import assess_predictions, published_columns
from riskloom.runtime import run_concurrently, materialize
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import run_log
from riskloom.sources.csv_files import write_csv
from riskloom.sources.inputs import read_deliveries
from riskloom.sources.schedule import Run
from riskloom.sources.workspace import INFERENCE, Workspace

INFERRED_SCHEMA = "inferred_schema"
UNSCORED_LINES = "unscored_lines"


def score_files(
    workspace: Workspace,
    run: Run,
    source: str,
    model_name: str | None = None,
    settings: Settings = DEFAULTS,
) -> tuple[float | None, DataFrame]:
    """Score every line of a CSV file or folder that has the model's features, ignoring extra columns.

    Uses the named model, or the production model by default. Overwrites the inference partition for
    the run date, logs the AUC and stores the ROC curve. The inferred schema and the lines that
    could not be scored are stored as reports. Returns the AUC and the scored lines.
    """
    spark = workspace.spark
    model = (
        workspace.saved_model(model_name) if model_name else workspace.champion().model
    )
    lines = read_deliveries(spark, source)
    inputs = read_model_inputs(lines, settings.features_with(model.features))
    valid_inputs = inputs.filter("usable").drop("usable", "line_text")
    predictions = materialize(with_predictions(valid_inputs, model))
    unscored_lines = inputs.filter(~col("usable")).select(*LINE_COLUMNS)
    output_path = workspace.path(INFERENCE, f"batch_date={run.run_date}")
    aucs, *_ = run_concurrently(
        spark,
        lambda: assess_predictions(
            workspace, predictions.select("*", run.id_column), [run]
        ),
        lambda: write_csv(
            predictions.select(published_columns(settings)), output_path, "overwrite"
        ),
        lambda: workspace.store_report(INFERRED_SCHEMA, infer_schema(lines)),
        lambda: workspace.store_report(UNSCORED_LINES, unscored_lines),
    )
    auc = aucs.get(run.run_id)
    workspace.run_log.record({run: {run_log.BATCH_AUC: auc}}, revise=True)
    return auc, predictions
