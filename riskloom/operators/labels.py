"""Apply late-arriving loss reports, which are delivered separately from loans and may be revised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from riskloom.functions.outcomes import default_label
from riskloom.operators.joins import salted_join
from riskloom.operators.preparation import with_label
from riskloom.operators.roc import exact_auc, score_edges


def latest_loss_report() -> Column:
    """Return an aggregate for the latest report with a non-null loss; ties go to the largest loss."""
    return F.max(when(col("loss").isNotNull(), struct("reported_at", "loss")))


def _with_reported_loss(df: DataFrame, reports: DataFrame) -> DataFrame:
    reports_with_loss = reports.filter(col("loss").isNotNull())
    latest_losses = reports_with_loss.groupBy("id").agg(
        latest_loss_report()["loss"].alias("reported_loss")
    )
    return salted_join(df, latest_losses, "id")


def attach_reports(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Replace each row's `loss` with the reported loss, if any, and add `label` and `label_source`."""
    label_source = (
        when(col("reported_loss").isNotNull(), "report")
        .when(col("loss").isNotNull(), "batch")
        .otherwise("none")
    )
    updated_loans = _with_reported_loss(loans, reports).withColumns(
        {"loss": coalesce("reported_loss", "loss"), "label_source": label_source}
    )
    return with_label(updated_loans.drop("reported_loss"))


def revised_auc(
    scores: DataFrame, reports: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `n_*` and `auc_*` per group for both the `logged` and the `revised` losses."""
    labelled_scores = _with_reported_loss(scores, reports).withColumns(
        {
            "label_logged": default_label(),
            "label_revised": default_label(coalesce("reported_loss", "loss")),
        }
    )
    return exact_auc(
        labelled_scores, group_cols, score_edges(scores), ["_logged", "_revised"]
    ).select(
        *group_cols,
        col("n_rows_logged").alias("n_logged"),
        "auc_logged",
        col("n_rows_revised").alias("n_revised"),
        "auc_revised",
    )
