"""Champion/challenger comparison: bootstrap A/B test, artifact storage and model promotion."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.outcomes import quality_status
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import scores_by_model
from riskloom.operators.bootstrap import NEW, OLD, bootstrap_auc, compare_models
from riskloom.operators.curves import curve_segments, downsample_curve
from riskloom.operators.histograms import replicate_histogram
from riskloom.operators.preparation import labelled
from riskloom.operators.roc import score_counts
from riskloom.runtime import background, materialize
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import run_log
from riskloom.sources.schedule import Run
from riskloom.sources.workspace import Workspace

VALIDATION_ROC = "validation_roc"
BOOTSTRAP_HISTOGRAMS = "bootstrap_histograms"

logger = logging.getLogger(__name__)


class ComparisonResult(NamedTuple):
    """Result of a model comparison. `status` is `good`, `alert`, `no_border` or `no_auc`."""

    n_rows: int
    auc_old: float | None
    auc_new: float | None
    p_value: float | None
    promoted: bool
    auc_best: float | None
    border: float | None
    status: str

    def log_values(self, alpha: float) -> dict[str, float | None]:
        """Return the result as run log entries."""
        return {
            run_log.OLD_AUC: self.auc_old,
            run_log.NEW_AUC: self.auc_new,
            run_log.ALPHA: alpha,
            run_log.P_VALUE: self.p_value,
            run_log.MODEL_CHANGED: float(self.promoted),
            run_log.BEST_AUC: self.auc_best,
            run_log.ALERT: {"alert": 1.0, "good": 0.0}.get(self.status),
        }


COMPARISON_RESULT_SCHEMA = (
    "n_rows bigint, auc_old double, auc_new double, p_value double, promoted boolean, "
    "auc_best double, border double, status string"
)


def get_challenger_run(run: Run, job: str, challenger: TreeEnsemble) -> Run:
    """Return the run keyed by job and challenger; only the same pair counts as a restart."""
    return replace(run, job=f"{job}-{challenger.digest()}")


def compare_and_promote(
    workspace: Workspace,
    run: Run,
    validation: DataFrame,
    champion: TreeEnsemble,
    challenger: TreeEnsemble,
    settings: Settings,
) -> ComparisonResult:
    """Compare two models on labelled rows and promote the challenger to production if it wins.

    Stores each model's ROC curve and bootstrap histogram. The rows are scored once.
    """
    models = {OLD: champion, NEW: challenger}
    counts = materialize(
        score_counts(scores_by_model(validation, models, ["label"]), ["model"])
    )

    def store_artifact(name: str, artifact: DataFrame) -> None:
        workspace.store_by_run(
            name, artifact.select(run.id_column, "*"), lambda: [run.run_id]
        )

    def store_curves() -> None:
        store_artifact(
            VALIDATION_ROC,
            downsample_curve(curve_segments(counts, ["model"]), ["model"]),
        )

    with background(workspace.spark) as submit:
        curves_future = submit(store_curves)
        aucs = materialize(
            bootstrap_auc(counts, ["model"], settings.replicates, settings.seed)
        )
        histograms_future = submit(
            store_artifact, BOOTSTRAP_HISTOGRAMS, replicate_histogram(aucs, ["model"])
        )
        result = _build_comparison_result(aucs, run, settings)
        curves_future.result()
        histograms_future.result()
    if result.promoted:
        workspace.promoted.save(challenger, run)
    level = logging.INFO if result.status == "good" else logging.WARNING
    logger.log(level, "run %s of %s: %s", run.run_id, run.run_date, result)
    return result


def _build_comparison_result(
    aucs: DataFrame, run: Run, settings: Settings
) -> ComparisonResult:
    alert_threshold = lit(run.border).cast("double")
    comparison = compare_models(aucs, [], settings.alpha).withColumns(
        {
            "n_rows": col("n_rows_old"),
            "promoted": col("decision") == "promote",
            "border": alert_threshold,
            "status": quality_status(col("auc_best"), alert_threshold),
        }
    )
    return ComparisonResult(*comparison.select(*ComparisonResult._fields).first())


def compare_saved_models(
    workspace: Workspace, run: Run, challenger_name: str, settings: Settings = DEFAULTS
) -> ComparisonResult:
    """Run `compare_and_promote` for a saved challenger on the holdout set and log the result."""
    challenger = workspace.saved_model(challenger_name)
    run = get_challenger_run(run, "compare", challenger)
    champion = workspace.champion(before=run).model
    validation = labelled(
        workspace.read_holdout([*champion.features, *challenger.features])
    )
    result = compare_and_promote(
        workspace, run, validation, champion, challenger, settings
    )
    workspace.run_log.record({run: result.log_values(settings.alpha)}, revise=True)
    return result
