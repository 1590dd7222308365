"""Test scoring of raw CSV files without a predefined schema."""

import math
import re
from pathlib import Path

import pandas as pd
import pytest

from riskloom.errors import MissingInputError
from riskloom.plans.file_scoring import INFERRED_SCHEMA, UNSCORED_LINES, score_files
from riskloom.queries import deliveries
from riskloom.queries.tables import create_workspace
from riskloom.schema import PRODUCTION_FEATURES
from tests.small_lender import DAYS, FAST_SETTINGS
from tests.support import (
    NAN,
    assert_same_rows,
    pairwise_auc,
    reference_margins,
    write_files,
)


def parse_decimal(field):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field or ""
    )
    return float(field) if match and math.isfinite(float(field)) else None


def scorable_lines(lines):
    headers = {
        file_name: text.split(",") for file_name, line_no, text in lines if line_no == 1
    }
    for file_name, line_no, text in lines:
        header = headers.get(file_name, [])
        fields = text.split(",")
        record = dict(reversed([*zip(header, fields)]))
        raw_values = [record.get(feature) for feature in PRODUCTION_FEATURES]
        values = [
            0.0 if raw in ("", "NA") else parse_decimal(raw) for raw in raw_values
        ]
        if line_no != 1 and len(fields) == len(header) and None not in values:
            raw_id = record.get("id", "")
            loss = parse_decimal(record.get("loss"))
            is_valid_id = (
                re.fullmatch("[+-]?0*[0-9]{1,19}", raw_id)
                and -(2**63) <= int(raw_id) < 2**63
            )
            label = None if loss is None else int(loss > 0)
            yield (
                file_name,
                line_no,
                int(raw_id) if is_valid_id else None,
                label,
            ), values


def test_query_matches_python_reference(spark, tables):
    lines = tables.frame("batch_lines")[["file_name", "line_no", "line_text"]]
    rows = dict(scorable_lines(list(lines.itertuples(index=False))))
    model = create_workspace(spark, tables.folder).saved_model("base")
    margins = reference_margins(
        model, pd.DataFrame(rows.values(), columns=PRODUCTION_FEATURES)
    )
    auc = pairwise_auc(margins, [NAN if row[3] is None else row[3] for row in rows])
    expected = [
        (*row, 1 / (1 + math.exp(-m)), float(m > 0), auc)
        for row, m in zip(rows, margins)
    ]
    assert_same_rows(deliveries.score_unknown_csv(spark, tables.folder), expected)


def test_score_files_writes_predictions_log_and_reports(workspace, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "a.csv": "note,f2,f1,loss\nx,3,NA,5\ny,0.5,2,0\nz,word,1,0\n",
        "b.csv": "f1\n1\n",
    }
    source = write_files(tmp_path / "files", files)
    run = workspace.calendar().run_on(DAYS[0])
    with pytest.raises(MissingInputError, match="'absent'"):
        score_files(workspace, run, source, "absent", FAST_SETTINGS)
    auc, _ = score_files(workspace, run, source, "base", FAST_SETTINGS)

    partition_dir = Path(
        workspace.path("test_sample_inference", f"batch_date={DAYS[0]}")
    )
    published = pd.concat(map(pd.read_csv, partition_dir.glob("*.csv"))).sort_values(
        "f1"
    )
    assert published.to_dict("list") == {
        "f1": [0, 2],
        "f2": [3, 0.5],
        "prediction": [1, 0],
    }
    assert auc == workspace.run_log.read().first().log_value == 1.0
    unscored = [("a.csv", 4, "z,word,1,0"), ("b.csv", 2, "1")]
    assert_same_rows(workspace.report(UNSCORED_LINES), unscored)
    types = workspace.report(INFERRED_SCHEMA).select("column_name", "inferred_type")
    assert dict(types.collect()) == {
        "note": "string",
        "f2": "string",
        "f1": "int",
        "loss": "int",
    }
