"""Test the CLI contract that schedulers rely on: one line of JSON and an exit code."""

import json
from pathlib import Path

import pandas as pd
import pytest

from riskloom.cli import ALERT, FAILED, UNCHECKED, main
from riskloom.cli.commands import COMMANDS
from tests import small_lender
from tests.small_lender import DAYS, N_PER_DAY, N_TRAIN
from tests.support import write_files

SMALL_MODEL_ARGS = [
    "--features",
    "f1,f2",
    "--iterations",
    "3",
    "--most-iterations",
    "3",
]


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        status = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return status, json.loads(captured.out) if captured.out else captured.err

    return run_cli


@pytest.fixture
def inputs(workspace):
    names = ("base", "train", "holdout", "batches", "models", "schedule")
    return [f"--{name}={getattr(workspace, name)}" for name in names]


def test_end_to_end_from_csv_to_daily_run(call, tmp_path):
    source = tmp_path / "loans.csv"
    schema = tmp_path / "schema.json"
    base = tmp_path / "base"
    small_lender.write_csv(small_lender.loans(1500, 1).drop(["f50"]), source)
    schema.write_text(json.dumps(call("infer-schema", "--source", source)[1]))
    common_args = ["--base", base, "--schema", schema, *SMALL_MODEL_ARGS]

    rates = call("export-holdout", "--train", source, *common_args)[1]["default_rate"]
    assert rates["train"] == pytest.approx(rates["test"], abs=0.003)
    assert call("fit", *common_args) == (0, {"features": ["f1", "f2"], "iterations": 3})
    (base / "artifacts" / "border.txt").write_text("0.65\n")
    status, result = call(
        "daily-run", "--run-date", DAYS[0], "--batch-fraction", 0.5, *common_args
    )
    assert (status, result["status"], result["border"]) == (0, "good", 0.65)


@pytest.mark.parametrize("day, expected", list(zip(DAYS, [0, UNCHECKED, ALERT])))
def test_exit_code_reflects_auc_threshold_check(call, inputs, day, expected):
    assert (
        call("compare", "--challenger", "candidate", "--run-date", day, *inputs)[0]
        == expected
    )


def test_invalid_job_fails_with_error_message(call, inputs):
    status, message = call("fit", "--features", "f1,f9", *inputs)
    assert status == FAILED and "lacks the column(s) f9" in message
    assert (
        call("score")[0]
        == call("draw-batch", "--batch-fraction", 2, *inputs)[0]
        == FAILED
    )


@pytest.mark.parametrize(
    "command, status, figure, expected",
    [
        ("draw-batch", 0, "n_rows", pytest.approx(80, abs=40)),
        ("score", 0, "n_rows", len(DAYS) * N_PER_DAY),
        ("retrain", ALERT, "promoted", True),
        ("catch-up --last-day 2030-05-01", 0, "n_finished_runs", 1),
        ("baseline", 0, "auc", pytest.approx(0.85, abs=0.1)),
        ("select-features --shortlist 1 --keep 1", 0, "features", ["f1"]),
        ("release", 0, "test_auc", pytest.approx(0.85, abs=0.1)),
        ("fill", 0, "n_rows", N_TRAIN),
    ],
)
def test_commands_report_exit_code_and_result(
    call, inputs, command, status, figure, expected
):
    actual_status, result = call(*command.split(), *inputs, *SMALL_MODEL_ARGS)
    assert (actual_status, result[figure]) == (status, expected)


def test_load_files_reports_rejected_lines(call, tmp_path):
    # The malformed line is synthetic test data.
    source = write_files(tmp_path / "files", {"a.csv": "id,loss\n1,0\n2,none\n"})
    result = call("load-files", "--source", source, "--base", tmp_path / "base")
    assert result == (0, {"n_accepted": 1, "n_rejected": {"bad_value": 1}})


def test_stream_processes_available_files_and_terminates(call, inputs, workspace):
    result = call("stream-score", "--source", workspace.batches, *inputs)
    assert result == (0, {"last_micro_batch": 0})
    assert (
        len(pd.read_parquet(workspace.path("live_inference"))) == len(DAYS) * N_PER_DAY
    )


def test_query_result_is_written_as_parquet(call, awkward, tmp_path):
    output = Path(tmp_path, "result")
    call(
        "query",
        "--name",
        "first_loans",
        "--data-dir",
        awkward.folder,
        "--output",
        output,
    )
    assert sorted(pd.read_parquet(output).id) == [-9, -6, -3, 0, 3]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--base" in capsys.readouterr().out
