"""Update the training table and retrain the model as loans arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_date
from riskloom.plans.daily import run_cycles
from riskloom.schema import DELIVERY_TYPES, require_columns
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.schedule import Run
from riskloom.sources.validation_pool import ValidationPool
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import batch_tag, foreach_batch_writer, start

_PREDICTIONS = "live_predictions"

# A day can have several cycles, so a cycle id is the daily run id followed by the micro-batch id.
_CYCLES_PER_RUN_ID = 10**8


def start_loan_upsert_stream(
    workspace: Workspace, loans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts labelled loans into `workspace.training_table`.

    The result does not depend on merge order, so a late-arriving row cannot overwrite a newer
    delivery.
    """
    table = workspace.training_table
    table.start_from(workspace.read_train())

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge_deliveries(batch_df, batch_tag(batch_id))

    return start(
        foreach_batch_writer(loans, upsert), workspace, "live_training_table", interval
    )


def validation_pool(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> ValidationPool:
    """Return the pool that `retrain_on_arrival` uses for champion/challenger evaluation."""
    return ValidationPool(
        workspace.table("live_validation"), settings.test_share, settings.seed
    )


def retrain_on_arrival(
    workspace: Workspace,
    loans: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the daily cycle on each micro-batch: score, retrain, compare, promote and alert.

    A micro-batch that spans several arrival dates, such as after an outage, is replayed day by day.
    Each loan is therefore scored by the model in production when it arrived, never by one trained
    on its delivery. Results are available from `plans.daily.run_history`.

    A micro-batch may have only a few dozen loans, too few to compare models reliably. A fraction of
    all loans is therefore held out from training, and each comparison uses all held-out loans
    received so far.
    """
    require_columns(
        loans, ["id", *DELIVERY_TYPES, *settings.features, "loss"], "the loan stream"
    )
    pool = validation_pool(workspace, settings)
    predictions_table = workspace.table(_PREDICTIONS)

    def publish(run: Run, predictions: DataFrame) -> None:
        output_df = predictions.select(
            "run_id", "id", "batch_date", "probability", "prediction"
        )
        predictions_table.append(output_df, run.tag)
        predictions_table.compact()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_dates = sorted(
            day for (day,) in batch_df.select("run_date").distinct().collect()
        )
        runs = [
            replace(run, run_id=run.run_id * _CYCLES_PER_RUN_ID + batch_id)
            for run in map(workspace.calendar().run_on, run_dates)
        ]
        pool.add(batch_df, batch_tag(batch_id))
        run_cycles(workspace, runs, batch_df, settings, publish, pool)

    dated_df = loans.withColumn("run_date", utc_date("arrived_at"))
    return start(
        foreach_batch_writer(dated_df, process_batch),
        workspace,
        "live_retraining",
        interval,
    )


def live_predictions(workspace: Workspace) -> DataFrame:
    """Read the predictions from `retrain_on_arrival`, each with the `run_id` of its cycle."""
    return workspace.table(_PREDICTIONS).read()
