"""Backfill the run log and artifacts of past runs from their saved validation scores.

Saved scores have `run_id`, `model`, `score` and `loss` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from riskloom.operators.bootstrap import NEW, OLD, bootstrap_auc
from riskloom.operators.curves import curve_area, curve_segments, downsample_curve
from riskloom.operators.histograms import replicate_histogram
from riskloom.operators.preparation import with_label
from riskloom.operators.roc import score_counts, score_edges
from riskloom.plans.contest import BOOTSTRAP_HISTOGRAMS, VALIDATION_ROC
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import RUN_AND_MODEL
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import run_log
from riskloom.sources.workspace import Workspace


def _roc_segments(scores: DataFrame) -> DataFrame:
    counts = score_counts(with_label(scores), RUN_AND_MODEL)
    return curve_segments(counts, RUN_AND_MODEL, score_edges(scores))


def _store_artifact(
    workspace: Workspace, name: str, artifact: DataFrame, scores: DataFrame
) -> None:
    """Overwrite the artifact for every run in `scores`."""
    run_ids = scores.select("run_id").distinct()
    workspace.store_by_run(
        name, artifact, lambda: [row.run_id for row in run_ids.collect()]
    )


def store_roc_curves(workspace: Workspace, scores: DataFrame) -> DataFrame:
    """Store a ROC curve per run and model, downsampled for plotting; return all stored curves."""
    curves = downsample_curve(_roc_segments(scores), RUN_AND_MODEL)
    _store_artifact(workspace, VALIDATION_ROC, curves, scores)
    return workspace.stored_by_run(VALIDATION_ROC, like=curves)


def store_bootstrap_histograms(
    workspace: Workspace, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store a histogram of bootstrapped AUCs per run and model; return all stored histograms."""
    counts = score_counts(with_label(scores), RUN_AND_MODEL)
    aucs = bootstrap_auc(counts, RUN_AND_MODEL, settings.replicates, settings.seed)
    histograms = replicate_histogram(aucs, RUN_AND_MODEL)
    _store_artifact(workspace, BOOTSTRAP_HISTOGRAMS, histograms, scores)
    return workspace.stored_by_run(BOOTSTRAP_HISTOGRAMS, like=histograms)


def _log_entries(aucs: DataFrame, schedule: DataFrame, alpha: float) -> DataFrame:
    entries = [
        struct(lit(run_log.ALPHA).alias("log_key"), lit(alpha).alias("log_value"))
    ]
    for model, key in ((OLD, run_log.OLD_AUC), (NEW, run_log.NEW_AUC)):
        entry = struct(lit(key).alias("log_key"), col("auc").alias("log_value"))
        entries.append(F.max(when(col("model") == model, entry)))
    return (
        aucs.groupBy("run_id")
        .agg(array_compact(array(*entries)).alias("entries"))
        .join(schedule, "run_id", "left")
        .select("run_id", "run_date", inline("entries"))
    )


def backfill(
    workspace: Workspace, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log missing alpha and AUC entries for past runs, store their curves, and return the log."""
    log = workspace.run_log
    schedule = workspace.read_schedule()
    segments = materialize(_roc_segments(scores))
    curves = downsample_curve(segments, RUN_AND_MODEL)
    aucs = curve_area(segments, RUN_AND_MODEL)
    run_concurrently(
        workspace.spark,
        lambda: _store_artifact(workspace, VALIDATION_ROC, curves, scores),
        lambda: log.append(_log_entries(aucs, schedule, settings.alpha)),
    )
    return log.read()
