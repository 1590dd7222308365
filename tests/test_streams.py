"""Streaming results match the batch SQL despite chunked, out-of-order input and restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.scoring import with_predictions
from riskloom.operators.preparation import missing_count
from riskloom.plans.daily import run_history
from riskloom.queries import evaluation_sql, monitoring_sql, streams, streams_sql
from riskloom.queries.tables import create_workspace
from riskloom.sources.inputs import read_delivery_stream, read_stream
from riskloom.sources.schedule import Run
from riskloom.streaming import arrivals, labels, quality, scoring, training
from riskloom.streaming.ingest import DeliveryIngestor
from tests import small_lender
from tests.small_lender import DAYS, N_PER_DAY, N_TRAIN, FAST_SETTINGS
from tests.support import as_pandas, assert_same_rows, fail_after_commit, write_files

N_CHUNKS = 3


@pytest.fixture
def live(spark, awkward):
    return create_workspace(spark, awkward.folder, scheduled=True)


@pytest.fixture
def landed(spark, awkward, tmp_path):
    """Return a function that writes a table's chunks (default: all) and reads them as a stream."""

    def stream_chunks(table_name, chunk_ids=range(N_CHUNKS)):
        table = awkward.arrow(table_name)
        landing_dir = tmp_path / table_name
        landing_dir.mkdir(exist_ok=True)
        for chunk_id in chunk_ids:
            if not (path := landing_dir / f"{chunk_id}.parquet").exists():
                pq.write_table(
                    table.take(np.arange(chunk_id, len(table), N_CHUNKS)), path
                )
        return read_stream(spark, str(landing_dir), files_per_trigger=1)

    return stream_chunks


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a function that fails a stream after a commit and restarts it to replay the write."""

    def run_with_restart(start_query, table_name):
        fail_after_commit(monkeypatch, table_name)
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_scoring_resumes_from_checkpoint(live, landed, awkward):
    model = live.saved_model("base")
    for chunk_ids in ([2], [], [0, 1]):
        scoring.start_scoring_stream(
            live, landed("loan_batches", chunk_ids), model
        ).awaitTermination()
    assert_same_rows(
        scoring.inference_table(live), awkward.sql(streams_sql.INFERENCE_TABLE)
    )


def test_lines_are_buffered_until_header_arrives(
    live, landed, awkward, run_with_a_stop
):
    ingestor = DeliveryIngestor(live)
    run_with_a_stop(lambda: ingestor.load(landed("batch_lines")), "waiting")
    assert_same_rows(ingestor.tally(), awkward.sql(streams_sql.FILE_ROW_COUNTS))


def test_buffered_lines_are_not_rewritten_before_header_arrives(
    spark, workspace, tmp_path
):
    ingestor = DeliveryIngestor(
        replace(workspace, loan_types={"id": "bigint", "loss": "int"})
    )
    buffer_table = workspace.table("live_deliveries", "waiting")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_line(file_name, line_no, line_text):
        line = pa.table(
            {"file_name": [file_name], "line_no": [line_no], "line_text": [line_text]}
        )
        pq.write_table(line, landing_dir / f"{file_name}{line_no}.parquet")
        ingestor.load(read_stream(spark, str(landing_dir))).awaitTermination()
        return buffer_table.content().parts

    assert ingest_line("a", 2, "1,0") == ingest_line("b", 2, "2,5")[:1]
    ingest_line("a", 1, "id,loss")
    assert_same_rows(ingestor.loans(), [("a", 2, 1, 0)])
    assert_same_rows(
        ingestor.quarantine().select("file_name", "reason"), [("b", "no_header")]
    )


def test_whole_csv_files_are_ingested_on_arrival(spark, workspace, tmp_path):
    ingestor = DeliveryIngestor(
        replace(workspace, loan_types={"id": "bigint", "loss": "int"})
    )
    # The malformed line is synthetic test data.
    for files in (
        {"day 1/a.csv": "id,loss\n1,0\nx,0\n2,5\n"},
        {"day 2/a.csv": "loss,id\nNA,3"},
    ):
        landing_dir = write_files(tmp_path / "landing", files)
        ingestor.load(read_delivery_stream(spark, landing_dir)).awaitTermination()
    expected = [
        ("day 1/a.csv", 2, 1, 0),
        ("day 1/a.csv", 4, 2, 5),
        ("day 2/a.csv", 2, 3, None),
    ]
    assert_same_rows(ingestor.loans(), expected)
    assert_same_rows(
        ingestor.quarantine(), [("day 1/a.csv", 3, "x,0", "bad_value", "id", 2)]
    )


def test_late_row_does_not_overwrite_newer_row(live, landed, awkward, run_with_a_stop):
    live.training_table.start_from(live.read_train())
    run_with_a_stop(
        lambda: training.start_loan_upsert_stream(live, landed("loan_batches")),
        "training_table",
    )
    merged_df = live.training_table.read(lambda df: {"n_missing": missing_count(df)})
    expected = awkward.sql(streams_sql.TRAINING_TABLE)
    assert_same_rows(merged_df.select(expected.column_names), expected)


def test_arrivals_are_counted_exactly_once(live, landed, awkward, run_with_a_stop):
    run_with_a_stop(
        lambda: arrivals.start_arrival_report_stream(live, landed("loan_batches")),
        "live_arrivals",
    )
    assert_same_rows(
        arrivals.arrival_report(live), awkward.sql(streams_sql.ARRIVAL_REPORT)
    )


def test_labels_join_to_loans_in_any_arrival_order(
    live, landed, awkward, run_with_a_stop
):
    def start_query(loan_chunk_ids, label_chunk_ids):
        loans_df = landed("loan_batches", loan_chunk_ids)
        labels_df = landed("loan_labels", label_chunk_ids)
        return labels.start_label_stream(live, loans_df, labels_df)

    run_with_a_stop(lambda: start_query([1], [2, 0]), "live_labels")
    start_query([0, 2], [1]).awaitTermination()
    assert_same_rows(
        labels.labelled_loans(live), awkward.sql(streams_sql.LABELLED_LOANS)
    )


def assert_quality_of_all_scores(report, tables):
    exact_aucs = tables.sql(evaluation_sql.AUC_BY_RUN_AND_MODEL).to_pandas()
    alerts = tables.sql(monitoring_sql.QUALITY_ALERTS).to_pandas().drop(columns="auc")
    joined = report.merge(exact_aucs).merge(alerts)
    assert len(joined) == len(report) == len(exact_aucs)
    np.testing.assert_allclose(joined.auc_approx, joined.auc, atol=0.001)


def test_quality_monitor_matches_batch_metrics(live, landed, awkward, run_with_a_stop):
    run_with_a_stop(
        lambda: quality.start_quality_monitor(live, landed("score_log")), "bins"
    )
    assert_quality_of_all_scores(as_pandas(quality.quality_report(live)), awkward)


def test_stream_quality_alerts(spark, sample):
    report = as_pandas(streams.stream_quality_alerts(spark, sample.folder))
    assert_quality_of_all_scores(report, sample)


def test_later_arrivals_are_scored_by_the_promoted_model(
    spark, workspace, run_with_a_stop
):
    deliveries = small_lender.make_deliveries()
    landing_dir = Path(workspace.base).with_name("landing")
    landing_dir.mkdir()
    column_types = dict(workspace.read_train().dtypes)

    def start_query():
        loans_df = read_stream(spark, str(landing_dir), csv_types=column_types)
        return training.retrain_on_arrival(workspace, loans_df, FAST_SETTINGS)

    is_first_day = pc.field("batch_date") == DAYS[0]
    small_lender.write_csv(deliveries.filter(is_first_day), landing_dir / "first.csv")
    run_with_a_stop(start_query, "classifier_best")
    small_lender.write_csv(deliveries.filter(~is_first_day), landing_dir / "rest.csv")
    start_query().awaitTermination()

    runs = run_history(workspace).orderBy("run_date").collect()
    assert [(run.run_date, run.n_batch) for run in runs] == [
        (d, N_PER_DAY) for d in DAYS
    ]
    assert runs[0].promoted and runs[1].old_from == DAYS[0]
    train_pdf = as_pandas(workspace.training_set())
    validation_pdf = as_pandas(
        training.validation_pool(workspace, FAST_SETTINGS).table.read()
    )
    assert (
        len(train_pdf)
        == runs[-1].n_train_after
        == N_TRAIN + len(deliveries) - len(validation_pdf)
    )
    assert set(train_pdf.id).isdisjoint(validation_pdf.id)
    cumulative_label_counts = validation_pdf.groupby("run_date").loss.count().cumsum()
    assert [run.n_rows for run in runs] == list(cumulative_label_counts)
    promoted_model = workspace.promoted.saved_by(Run(runs[0].run_id, DAYS[0]))
    for day, model in (
        (DAYS[0], workspace.saved_model("base")),
        (DAYS[1], promoted_model),
    ):
        predictions_df, expected_df = (
            df.where(f"batch_date = '{day}'").select("id", "probability")
            for df in (
                training.live_predictions(workspace),
                with_predictions(workspace.read_batches(), model),
            )
        )
        assert_same_rows(predictions_df, expected_df)
