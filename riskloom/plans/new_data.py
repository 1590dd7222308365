"""The new-data job: simulate a daily batch of new loans by sampling the holdout set."""

from datetime import date

from pyspark.sql import DataFrame

from riskloom.operators.sampling import bernoulli_sample
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files
from riskloom.sources.csv_files import read_written_csv, write_csv
from riskloom.sources.workspace import BATCH, Workspace


def draw_batch(
    workspace: Workspace, settings: Settings = DEFAULTS, run_date: date | None = None
) -> DataFrame:
    """Overwrite the batch folder with a sample of the holdout set, and read it back.

    The same seed and `run_date` select the same loans, so reruns are idempotent.
    """
    output_path = workspace.path(BATCH)
    holdout = workspace.read_holdout(settings.features)
    files.validate_output_path(workspace.spark, workspace.holdout_source, output_path)
    batch = bernoulli_sample(
        holdout, settings.batch_fraction, settings.seed, str(run_date or "")
    )
    write_csv(batch, output_path, mode="overwrite")
    return read_written_csv(workspace.spark, output_path)
