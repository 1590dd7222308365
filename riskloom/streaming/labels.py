"""Match streaming loans with their loss reports, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.labels import latest_loss_report
from riskloom.operators.preparation import with_label
from riskloom.schema import require_columns
from riskloom.sources.tables import KeyedTable
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import foreach_batch_writer, start

_NAME = "live_labels"


def _labels_table(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace.spark, workspace.path(_NAME), ["id"], ["batch_id"])


def start_label_stream(
    workspace: Workspace,
    loans: DataFrame,
    reports: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `labelled_loans`.

    Reports can be arbitrarily late, so a stream-stream join would keep every row of both sides in
    state. Aggregating the union of the streams instead keeps one small row per loan, collapses
    duplicates before the shuffle, and emits only the loans updated in each micro-batch.
    """
    require_columns(loans, ["id", "batch_date"], "the loan stream")
    require_columns(reports, ["id", "reported_at", "loss"], "the report stream")
    known_losses = reports.select("id", "reported_at", "loss").filter(
        col("loss").isNotNull()
    )
    state = (
        loans.select("id", "batch_date")
        .unionByName(known_losses, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("batch_date").alias("first_batch_date"),
            latest_loss_report().alias("report"),
        )
        .filter(col("first_batch_date").isNotNull())
        .select("id", "first_batch_date", "report.*")
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        _labels_table(workspace).merge(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    return start(
        foreach_batch_writer(with_label(state), upsert, "update"),
        workspace,
        _NAME,
        interval,
    )


def labelled_loans(workspace: Workspace) -> DataFrame:
    """Read one row per delivered loan, with its `id` and `first_batch_date`.

    `reported_at`, `loss` and `label` are populated once a loss report has arrived.
    """
    return _labels_table(workspace).read().drop("batch_id")
