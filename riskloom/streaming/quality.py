"""Monitor each run's AUC as its scores arrive."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.monitoring import with_quality_status
from riskloom.operators.preparation import with_label
from riskloom.operators.roc import (
    auc_from_bins,
    bin_counts,
    merge_bins,
    merge_counts,
    score_counts,
)
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import RUN_AND_MODEL, require_columns
from riskloom.sources.tables import KeyedTable, VersionedTable
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import batch_tag, foreach_batch_writer, start

_NAME = "live_quality"

logger = logging.getLogger(__name__)


def _append_merged_rows(
    table: VersionedTable, df: DataFrame, merge: Callable, tag: str
) -> None:
    """Append merged rows, sorted by `run_id` to enable data skipping when filtering by run."""

    def merge_and_sort(unmerged: DataFrame) -> DataFrame:
        return merge(unmerged, RUN_AND_MODEL).sortWithinPartitions("run_id")

    table.append(merge_and_sort(df), tag)
    table.compact(merge_and_sort)


def start_quality_monitor(
    workspace: Workspace, scores: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `quality_report` and warns when an AUC is below its threshold.

    The AUC is computed from a bounded-size histogram per run and model. Each micro-batch appends
    its bins, and only the affected runs are re-aggregated. Per-score counts are also stored, but
    read only for groups whose scores are too tightly clustered for the histogram to meet the error
    tolerance. The schedule is reloaded for each micro-batch, so threshold changes take effect.
    """
    columns = [*RUN_AND_MODEL, "score", "loss"]
    require_columns(scores, columns, "the score stream")
    counts, bins, status = (
        workspace.table(_NAME, name) for name in ("counts", "bins", "status")
    )
    aucs = KeyedTable(
        workspace.spark, workspace.path(_NAME, "aucs"), RUN_AND_MODEL, ["batch_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        new_counts = materialize(score_counts(with_label(batch_df), RUN_AND_MODEL))
        runs, *_ = run_concurrently(
            batch_df.sparkSession,
            new_counts.select("run_id").distinct().collect,
            lambda: _append_merged_rows(counts, new_counts, merge_counts, tag),
            lambda: _append_merged_rows(
                bins, bin_counts(new_counts, RUN_AND_MODEL), merge_bins, tag
            ),
        )
        run_filter = (
            col("run_id").isin([run_id for (run_id,) in runs]) | col("run_id").isNull()
        )
        run_bins = merge_bins(bins.read().filter(run_filter), RUN_AND_MODEL)
        new_aucs = auc_from_bins(
            run_bins, RUN_AND_MODEL, lambda: counts.read().filter(run_filter)
        )
        aucs.merge(new_aucs.withColumn("batch_id", lit(batch_id).cast("bigint")), tag)
        all_aucs = aucs.read().drop("batch_id")
        status.replace(
            with_quality_status(all_aucs, workspace.read_schedule(), "auc_approx"), tag
        )
        if n_alerts := status.read().filter(col("status") == "alert").count():
            logger.warning(
                "%d models are below their border, see %s", n_alerts, status.folder
            )

    return start(
        foreach_batch_writer(scores.select(columns), process_batch),
        workspace,
        _NAME,
        interval,
    )


def quality_report(workspace: Workspace) -> DataFrame:
    """Read `n_rows`, `n_defaults`, `auc_approx`, `border` and `status` per run and model."""
    return workspace.table(_NAME, "status").read().drop("run_date")
