"""Walk-forward backtest comparing daily retraining against the base model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lead, lit, size

from riskloom.functions.dates import utc_date
from riskloom.models.boosting import ClassCounts, Trial, training_data
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import scores_by_model
from riskloom.operators.joins import first_per_key, union_all
from riskloom.operators.labels import attach_reports, latest_loss_report
from riskloom.operators.retraining import prepare_examples
from riskloom.operators.roc import exact_auc
from riskloom.runtime import create_local_dataframe, materialize, scratch_table
from riskloom.schema import DELIVERY_TYPES, require_columns
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace

_REPORT_SCHEMA = (
    "batch_date date, n_fit bigint, n_fit_defaults bigint, n_test bigint, "
    "auc_base double, auc_refit double"
)


def _loss_validity_intervals(
    new_loans: DataFrame, reports: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return one row per new loan and `loss` version, valid for `days[first:beyond]`.

    The row count grows with the number of loss revisions, not the number of days.
    """
    known_from = date_add(utc_date("reported_at"), 1).alias("known_from")
    reported_losses = (
        reports.filter(col("loss").isNotNull())
        .groupBy("id", known_from)
        .agg(latest_loss_report()["loss"].alias("loss"))
    )
    # The loan's original loss has a null date, which sorts before every report.
    losses = reported_losses.unionByName(
        new_loans.select("id", "loss"), allowMissingColumns=True
    )
    valid_until = lead("known_from").over(
        Window.partitionBy("id").orderBy("known_from")
    )
    available_from = date_add(greatest("batch_date", utc_date("arrived_at")), 1)

    def count_days_before(cutoff: Column) -> Column:
        return size(
            F.filter(lit(list(days)), lambda day: cutoff.isNull() | (day < cutoff))
        )

    return (
        new_loans.drop("loss")
        .join(losses.withColumn("revised", valid_until), "id")
        .withColumn("first", count_days_before(greatest(available_from, "known_from")))
        .withColumn("beyond", count_days_before(col("revised")))
        .filter("first < beyond")
    )


def _fit_daily_models(
    train: DataFrame, loan_versions: DataFrame, days: Sequence[date], settings: Settings
) -> tuple[dict[date, ClassCounts], dict[date, TreeEnsemble]]:
    """Return training class counts per day, and a fitted model for each day with both classes."""
    # Rows with the same validity interval share a `part`. The training set is valid on all days.
    radix = len(days) + 1
    old = train.withColumn("part", lit(len(days)))
    new = loan_versions.withColumn("part", col("first") * radix + col("beyond"))
    examples = union_all(
        prepare_examples(df, settings.features, ["part"]) for df in (old, new)
    )
    with training_data(examples, settings.features) as data:
        trials = {
            day: Trial(
                frozenset(
                    part for part in data.parts if i in range(*divmod(part, radix))
                )
            )
            for i, day in enumerate(days)
        }
        class_counts = {day: data.sizes(trial.fitted) for day, trial in trials.items()}
        trial_groups = {
            day: [trial] for day, trial in trials.items() if min(class_counts[day])
        }
        results = data.boost(list(trial_groups.values()), settings)
    return class_counts, {
        day: result.fits[0].model for day, result in zip(trial_groups, results)
    }


def walk_forward(
    workspace: Workspace, reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each `batch_date`, train on data as of 00:00 UTC and test on that day's new loans.

    New loans are those absent from the training set, deduplicated to their first delivery. A
    loan's loss comes from its latest report, falling back to its original value. Training uses
    only the loans and `reports` received by the cutoff; testing uses all reports. Returns `n_fit`,
    `n_fit_defaults`, `n_test`, `auc_base` and `auc_refit`. AUCs are null where undefined.
    """
    require_columns(reports, ["id", "reported_at", "loss"], "the loss reports")
    spark = workspace.spark
    base_model = workspace.saved_model(workspace.base_model)
    features = settings.features_with(base_model.features)
    columns = ["id", *DELIVERY_TYPES, *features, "loss"]
    train = workspace.read_train(settings.features)
    batches = workspace.read_batches(columns)
    days = sorted(day for (day,) in batches.select("batch_date").distinct().collect())
    if not days:
        return create_local_dataframe(spark, [], _REPORT_SCHEMA)
    first_deliveries = first_per_key(
        batches.select(columns), ["id"], list(DELIVERY_TYPES)
    )
    new_loans = materialize(
        first_deliveries.join(train.select("id"), "id", "left_anti")
    )
    class_counts, daily_models = _fit_daily_models(
        train, _loss_validity_intervals(new_loans, reports, days), days, settings
    )

    def score_day(df: DataFrame, day: date) -> DataFrame:
        models = {"base": base_model} | (
            {"refit": daily_models[day]} if day in daily_models else {}
        )
        day_df = df.filter(col("batch_date") == day)
        return scores_by_model(day_df, models, ["batch_date", "label"])

    test_examples = prepare_examples(
        attach_reports(new_loans, reports), features, ["batch_date"]
    )
    with scratch_table(test_examples, ["batch_date"]) as partitioned_df:
        scores = materialize(union_all(score_day(partitioned_df, day) for day in days))
    metrics = exact_auc(scores, ["batch_date", "model"]).collect()
    aucs = {(row.batch_date, row.model): row.auc for row in metrics}
    n_test = {row.batch_date: row.n_rows for row in metrics}
    report = [
        (day, sum(counts), counts.defaults, n_test.get(day, 0))
        + (aucs.get((day, "base")), aucs.get((day, "refit")))
        for day, counts in class_counts.items()
    ]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)
