"""End-to-end tests for the daily jobs, covering persisted outputs and failure recovery."""

from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from riskloom.errors import JobError, MissingInputError, SchemaError
from riskloom.models.boosting import fit
from riskloom.operators.preparation import labelled
from riskloom.plans import retraining
from riskloom.plans.backfill import (
    backfill,
    store_bootstrap_histograms,
    store_roc_curves,
)
from riskloom.plans.contest import compare_saved_models
from riskloom.plans.daily import catch_up, run_day, run_history
from riskloom.plans.new_data import draw_batch
from riskloom.plans.retraining import retrain
from riskloom.plans.scoring import score_batches
from riskloom.plans.training_sets import export_training_set
from riskloom.runtime import create_local_dataframe
from riskloom.sources import run_log
from riskloom.sources.tables import VersionedTable
from tests import small_lender
from tests.small_lender import (
    DAYS,
    N_PER_DAY,
    N_TRAIN,
    FAST_SETTINGS,
    RUN_IDS,
    make_small_workspace,
)
from tests.support import (
    Stop,
    as_pandas,
    assert_same_rows,
    pairwise_auc,
    fail_before_commit,
    reference_margins,
)


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Return a workspace in which every daily run completed without interruption."""
    workspace = make_small_workspace(spark, tmp_path_factory.mktemp("caught_up"))
    catch_up(workspace, settings=FAST_SETTINGS)
    return workspace


def read_log_entries(workspace, run_id):
    entries = workspace.run_log.read().where(f"run_id = {run_id}")
    return dict(entries.select("log_key", "log_value").collect())


def read_artifact(workspace, name):
    return pd.read_parquet(workspace.path("artifacts", name))


def read_published_csv(workspace, day):
    partition_dir = Path(workspace.path("test_sample_inference", f"batch_date={day}"))
    return pd.concat(map(pd.read_csv, partition_dir.glob("*.csv")))


def expected_auc(model, loans):
    rows = as_pandas(labelled(loans))
    return pytest.approx(pairwise_auc(reference_margins(model, rows), rows.label))


def test_daily_run_writes_batch_predictions_log_and_artifacts(workspace):
    run = workspace.calendar().run_on(DAYS[0])
    result = run_day(workspace, run, FAST_SETTINGS)
    batch = replace(workspace, batches=None).read_batches()
    assert result.promoted and result.status == "good"
    assert workspace.champion().since == DAYS[0]
    assert read_log_entries(workspace, run.run_id) == {
        "test_sample ROC_AUC": expected_auc(workspace.saved_model("base"), batch),
        "val_old_model ROC_AUC": result.auc_old,
        "val_new_model ROC_AUC": result.auc_new,
        "alpha": 0.05,
        "pvalue": result.p_value,
        "best_model_changed flag": 1.0,
        "ROC_AUC_best": result.auc_new,
        "alert": 0.0,
    }
    assert list(read_published_csv(workspace, DAYS[0])) == ["f1", "f2", "prediction"]
    assert set(read_artifact(workspace, "batch_roc").run_id) == {run.run_id}
    assert set(read_artifact(workspace, "validation_roc").model) == {"old", "new"}
    histograms = (
        read_artifact(workspace, "bootstrap_histograms").groupby("model").n_replicates
    )
    assert dict(histograms.sum()) == {"old": 100, "new": 100}

    assert run_day(workspace, run, FAST_SETTINGS) == result
    assert workspace.training_set().count() - N_TRAIN == batch.count()
    assert len(read_published_csv(workspace, DAYS[0])) == batch.count()


def test_catch_up_propagates_champion_and_training_set_across_runs(caught_up):
    runs = run_history(caught_up).orderBy("run_date").collect()
    assert [run.n_train_after - N_TRAIN for run in runs] == [
        N_PER_DAY * n for n in (1, 2, 3)
    ]
    assert [run.status for run in runs] == ["good", "no_border", "alert"]
    assert [run.old_from for run in runs] == [
        None,
        DAYS[0],
        DAYS[int(runs[1].promoted)],
    ]
    first_promoted_model = caught_up.promoted.saved_by(
        caught_up.calendar().run_on(DAYS[0])
    )
    second_batch = caught_up.read_batches().where(f"batch_date = '{DAYS[1]}'")
    assert runs[1].auc_batch == expected_auc(first_promoted_model, second_batch)
    assert [read_log_entries(caught_up, run_id)["alert"] for run_id in RUN_IDS] == [
        0.0,
        None,
        1.0,
    ]

    train = caught_up.read_train()
    expected = train.union(caught_up.read_batches().select(train.columns))
    assert_same_rows(caught_up.training_set(), expected)


def test_late_rows_are_scored_and_appended_exactly_once(
    workspace, tmp_path, monkeypatch
):
    batches = workspace.read_batches().where(f"batch_date <= '{DAYS[1]}'")
    batches.where("id % 11 != 0").write.parquet(
        on_time_path := str(tmp_path / "punctual")
    )
    batches.union(batches.where("id % 13 = 0")).write.parquet(
        full_path := str(tmp_path / "grown")
    )
    history = catch_up(replace(workspace, batches=on_time_path), settings=FAST_SETTINGS)
    workspace = replace(workspace, batches=full_path)
    fail_before_commit(monkeypatch, "late_rows")
    with pytest.raises(Stop):
        catch_up(workspace, settings=FAST_SETTINGS)
    for _ in range(2):
        assert_same_rows(catch_up(workspace, settings=FAST_SETTINGS), history)

    train = workspace.read_train()
    batches = workspace.read_batches()
    assert_same_rows(
        workspace.training_set(), train.union(batches.select(train.columns))
    )
    for day, run_id, version in zip(DAYS, RUN_IDS, [None, 1]):
        batch = batches.where(f"batch_date = '{day}'")
        champion = workspace.past_champion(version)
        assert len(read_published_csv(workspace, day)) == batch.count()
        assert read_log_entries(workspace, run_id)[run_log.BATCH_AUC] == expected_auc(
            champion.model, batch
        )


@pytest.mark.parametrize("stopped", [False, True])
def test_late_rows_are_appended_before_next_training_run(
    workspace, tmp_path, monkeypatch, stopped
):
    workspace.read_batches().where("id % 11 != 0").write.parquet(
        str(tmp_path / "punctual")
    )
    on_time_workspace = replace(workspace, batches=str(tmp_path / "punctual"))
    if stopped:
        fail_before_commit(monkeypatch, "run_history")
    with pytest.raises(Stop) if stopped else nullcontext():
        catch_up(on_time_workspace, last_day=DAYS[0], settings=FAST_SETTINGS)
    history = catch_up(workspace, last_day=DAYS[1], settings=FAST_SETTINGS)

    train = workspace.read_train()
    batches = workspace.read_batches().where(f"batch_date <= '{DAYS[1]}'")
    assert_same_rows(
        workspace.training_set(), train.union(batches.select(train.columns))
    )
    assert (
        history.where(f"run_date = '{DAYS[1]}'").first().n_train_after
        == N_TRAIN + 2 * N_PER_DAY
    )


def test_catch_up_recovers_from_failure_at_each_commit(
    workspace, caught_up, monkeypatch
):
    for table in ("classifier_best", "train_sup", "run_log", "run_history"):
        fail_before_commit(monkeypatch, table)
        with pytest.raises(Stop):
            catch_up(workspace, last_day=DAYS[0], settings=FAST_SETTINGS)
        assert workspace.champion().model.iterations
    assert_same_rows(
        catch_up(workspace, settings=FAST_SETTINGS), run_history(caught_up)
    )
    assert_same_rows(workspace.training_set(), caught_up.training_set())
    log = caught_up.run_log.read()
    assert_same_rows(workspace.run_log.table.stored.read().select(log.columns), log)
    assert workspace.champion() == caught_up.champion()


def test_batch_schema_mismatch_prevents_promotion(workspace, tmp_path):
    workspace.read_batches().drop("f3").write.parquet(str(tmp_path / "narrow"))
    invalid_workspace = replace(workspace, batches=str(tmp_path / "narrow"))
    with pytest.raises(SchemaError, match="f3"):
        catch_up(invalid_workspace, settings=FAST_SETTINGS)
    with pytest.raises(SchemaError, match="f3"):
        retrain(invalid_workspace, invalid_workspace.calendar().latest(), FAST_SETTINGS)
    assert workspace.promoted.latest() is None


def test_unlabelled_batch_keeps_current_champion(workspace, tmp_path):
    unlabelled = str(tmp_path / "unlabelled.parquet")
    workspace.read_batches().where("loss IS NULL").write.parquet(unlabelled)
    run = catch_up(
        replace(workspace, batches=unlabelled), last_day=DAYS[0], settings=FAST_SETTINGS
    ).first()
    assert (run.auc_old, run.auc_new, run.p_value) == (None, None, None)
    assert (run.promoted, run.status, run.n_train_after) == (
        False,
        "no_auc",
        N_TRAIN + run.n_batch,
    )


@pytest.mark.parametrize("challenger, wins", [("candidate", True), ("inverted", False)])
def test_saved_model_is_promoted_only_if_it_outperforms_champion(
    workspace, challenger, wins
):
    run = workspace.calendar().latest()
    result = compare_saved_models(workspace, run, challenger, FAST_SETTINGS)
    expected_champion = workspace.saved_model(challenger if wins else "base")
    assert result.p_value < 0.05 and result.promoted == wins
    assert result.auc_new == expected_auc(
        workspace.saved_model(challenger), workspace.read_holdout()
    )
    assert result.auc_best == expected_auc(expected_champion, workspace.read_holdout())
    assert (result.border, result.status) == (0.999, "alert")
    assert workspace.champion().model == expected_champion
    assert read_log_entries(workspace, run.run_id) == result.log_values(0.05)


def test_retraining_from_csv_is_idempotent(workspace, tmp_path):
    path = str(tmp_path / "new.csv")
    small_lender.write_csv(small_lender.loans(400, 90_000).drop(["f1"]), path)
    csv_workspace = replace(
        workspace, batches=path, loan_types=dict(workspace.read_train().dtypes)
    )
    run = workspace.calendar().latest()
    with pytest.raises(SchemaError, match="f1"):
        retrain(csv_workspace, run, FAST_SETTINGS)

    small_lender.write_csv(small_lender.loans(400, 90_000), path)
    result, _ = retrain(csv_workspace, run, FAST_SETTINGS)
    assert result.promoted and retrain(csv_workspace, run, FAST_SETTINGS)[
        0
    ] == pytest.approx(result)
    assert workspace.training_set().count() == N_TRAIN + 400


def test_retraining_on_another_date_starts_from_original_training_set(
    workspace, monkeypatch
):
    fitted_ids = []

    def fit_spy(examples, *args):
        fitted_ids.append(sorted(as_pandas(examples).id))
        return fit(examples, *args)

    monkeypatch.setattr(retraining, "fit", fit_spy)
    for day in DAYS[:2]:
        _, split_df = retrain(
            workspace, workspace.calendar().run_on(day), FAST_SETTINGS
        )
    train_dfs = [labelled(workspace.read_train()), split_df.where("subset = 'train'")]
    assert (
        fitted_ids
        == [sorted(loan_id for df in train_dfs for loan_id in as_pandas(df).id)] * 2
    )
    exported = map(pd.read_csv, Path(export_training_set(workspace)).glob("*.csv"))
    assert sum(map(len, exported)) == N_TRAIN + len(DAYS) * N_PER_DAY


def test_jobs_and_challengers_on_same_date_are_tracked_separately(workspace):
    workspace, run = (
        replace(workspace, base_model="inverted"),
        workspace.calendar().latest(),
    )
    for name in ("base", "candidate"):
        result = compare_saved_models(workspace, run, name, FAST_SETTINGS)
        assert result.promoted and workspace.champion().model == workspace.saved_model(
            name
        )
        assert read_log_entries(workspace, run.run_id) == result.log_values(0.05)
    assert compare_saved_models(
        workspace, run, "candidate", FAST_SETTINGS
    ) == pytest.approx(result)
    assert workspace.champion().number == 2

    result = run_day(workspace, run, FAST_SETTINGS)
    assert result.auc_new != result.auc_old
    assert workspace.champion().number == 2 + result.promoted
    assert (
        result.log_values(0.05).items()
        <= read_log_entries(workspace, run.run_id).items()
    )


@pytest.mark.parametrize("store", [store_roc_curves, store_bootstrap_histograms])
def test_single_class_rerun_removes_stale_artifact(spark, workspace, store):
    rows = [
        (run, "old", score, loss)
        for run in (1, 2)
        for score, loss in ((0.2, 0), (0.9, 5))
    ]
    scores = create_local_dataframe(
        spark, rows * 9, "run_id bigint, model string, score double, loss int"
    )
    before = store(workspace, scores).where("run_id = 2").toArrow()
    assert len(before)
    assert_same_rows(store(workspace, scores.where("run_id = 1 AND loss = 0")), before)


def test_rescoring_a_date_overwrites_only_its_partition(workspace, tmp_path):
    score_batches(workspace, FAST_SETTINGS)
    before = {run_id: read_log_entries(workspace, run_id) for run_id in RUN_IDS}
    rerun_df = workspace.read_batches().where(f"batch_date = '{DAYS[1]}' AND f2 > 0")
    rerun_df.write.parquet(str(tmp_path / "again"))
    settings = replace(FAST_SETTINGS, publish_ids=True)
    score_batches(
        replace(workspace, batches=str(tmp_path / "again")), settings, "candidate"
    )

    assert [len(read_published_csv(workspace, day)) for day in DAYS] == [
        N_PER_DAY,
        rerun_df.count(),
        N_PER_DAY,
    ]
    assert list(read_published_csv(workspace, DAYS[1])) == [
        "f1",
        "f2",
        "prediction",
        "id",
        "probability",
    ]
    updated = {
        RUN_IDS[1]: {
            run_log.BATCH_AUC: expected_auc(
                workspace.saved_model("candidate"), rerun_df
            )
        }
    }
    assert {
        run_id: read_log_entries(workspace, run_id) for run_id in RUN_IDS
    } == before | updated
    assert set(read_artifact(workspace, "batch_roc").run_id) == set(RUN_IDS)


def test_scoring_raises_when_model_is_missing(workspace):
    with pytest.raises(MissingInputError, match="'absent'"):
        score_batches(workspace, FAST_SETTINGS, "absent")


def test_sampling_a_batch_overwrites_previous_sample(workspace):
    first = set(as_pandas(draw_batch(workspace, FAST_SETTINGS)).id)
    second = as_pandas(
        draw_batch(workspace, replace(FAST_SETTINGS, seed=1, batch_fraction=0.05))
    ).id
    assert second.is_unique and len(second) < len(first) / 4 and set(second) - first
    with pytest.raises(JobError, match="cannot replace"):
        draw_batch(
            replace(workspace, holdout=workspace.path("test_sample")), FAST_SETTINGS
        )


def test_backfill_inserts_only_missing_log_entries(spark, workspace):
    rows = [
        (run, "old", score, loss)
        for run in (11, 99)
        for score, loss in ((0.2, 0), (0.9, 5))
    ]
    scores = create_local_dataframe(
        spark, rows, "run_id bigint, model string, score double, loss int"
    )
    workspace.run_log.record(
        {workspace.calendar().run_on(DAYS[0]): {run_log.OLD_AUC: 0.625}}
    )
    backfill(workspace, scores.where("run_id = 11"))
    backfill(workspace, scores)
    stored = VersionedTable(spark, workspace.path("artifacts", "run_log")).read()
    assert_same_rows(
        stored.select("run_id", "run_date", "log_value"),
        [(11, DAYS[0], 0.625), (11, DAYS[0], 0.05), (99, None, 1.0), (99, None, 0.05)],
    )
    assert len(read_artifact(workspace, "validation_roc")) == 2 * 3
