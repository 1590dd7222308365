"""Business rules for default labels, predictions, model promotion and quality alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

DECISION_THRESHOLD = 0.5


def default_label(loss: str | Column = "loss") -> Column:
    """Return 1 if the loss is positive, 0 if it is not, or null if it is null or NaN."""
    amount = nanvl(loss, lit(None))
    return (amount > 0).cast("int")


def predicted_default(probability: Column) -> Column:
    """Check whether the probability of default exceeds the decision threshold."""
    return probability > DECISION_THRESHOLD


def promotion_decision(
    auc_old: Column, auc_new: Column, p_value: Column, alpha: float
) -> Column:
    """Return `promote`, `worse` or `not_significant`. An undefined p-value is not significant."""
    is_significant = coalesce(p_value < alpha, lit(False))
    return (
        when(~is_significant, "not_significant")
        .when(auc_new >= auc_old, "promote")
        .otherwise("worse")
    )


def quality_status(auc: Column, threshold: Column) -> Column:
    """Return `alert` if `auc < threshold`, else `good`; null inputs give `no_border` or `no_auc`."""
    return (
        when(threshold.isNull(), "no_border")
        .when(auc.isNull(), "no_auc")
        .when(auc < threshold, "alert")
        .otherwise("good")
    )
