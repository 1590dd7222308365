"""Test CSV file ingestion. All malformed lines here are synthetic test data."""

from dataclasses import replace

import pytest

from riskloom.operators.deliveries import parse_accepted_loans, validate_lines
from riskloom.plans.ingest import LoadedFiles, infer_types, load_files
from riskloom.queries.tables import table
from riskloom.runtime import create_local_dataframe
from riskloom.schema import LOAN_TYPES
from tests.support import Stop, assert_same_rows, fail_before_commit, write_files

TYPES = {"id": "bigint", "f50": "string", "f1": "double", "loss": "int"}


@pytest.fixture
def narrow(workspace):
    return replace(workspace, loan_types=TYPES)


def test_parsed_columns_match_source_fields(spark, sample):
    lines = sample.frame("batch_lines").set_index(["file_name", "line_no"]).line_text
    parsers = {"int": int, "bigint": int, "double": float, "string": str}
    loans = parse_accepted_loans(
        validate_lines(table(spark, sample.folder, "batch_lines"))
    )
    assert dict(loans.dtypes) == {
        "file_name": "string",
        "line_no": "bigint",
        **LOAN_TYPES,
    }
    for loan in loans.toArrow().to_pylist():
        file_name = loan.pop("file_name")
        line_no = loan.pop("line_no")
        pairs = zip(
            lines[file_name, 1].split(","), lines[file_name, line_no].split(",")
        )
        fields = dict(reversed(list(pairs)))
        assert loan == {
            name: (
                None
                if fields.get(name, "") in ("", "NA")
                else parsers[dtype](fields[name])
            )
            for name, dtype in LOAN_TYPES.items()
        }


def test_special_characters_do_not_corrupt_adjacent_fields(spark):
    texts = [
        '"',
        '"a',
        "\0",
        "\0a",
        "\\",
        "#",
        " NA ",
        "a\rb",
        "a\nb",
        chr(0xFFFF),
        "😀" * 70_000,
    ]
    lines = [
        "id,f50,f1,loss",
        *(f"{loan_id},{text},.5,+3" for loan_id, text in enumerate(texts)),
    ]
    rows = [("odd.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    df = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    loans = parse_accepted_loans(validate_lines(df, types=TYPES), TYPES).select(*TYPES)
    assert_same_rows(
        loans, [(loan_id, text, 0.5, 3) for loan_id, text in enumerate(texts)]
    )


def test_reloading_a_file_overwrites_its_rows(narrow, tmp_path):
    initial_files = {
        "in/a.csv": "id,f1,loss\n1,0.5,0\n2,half,0\n",
        "in/b.csv": "loss,id\r\n7,3\r\n",
        "c.csv": "id\n4\n\n",
    }
    load_files(narrow, write_files(tmp_path / "first", initial_files))
    updated_files = {"in/a.csv": "id,f1,loss\n2,0.25,0\n1\n", "c.csv": "id\n"}
    loaded = load_files(narrow, write_files(tmp_path / "second", updated_files))
    assert_same_rows(
        loaded.loans(),
        [("in/a.csv", 2, 2, None, 0.25, 0), ("in/b.csv", 2, 3, None, None, 7)],
    )
    assert_same_rows(
        loaded.quarantine(), [("in/a.csv", 3, "1", "field_count", None, 1)]
    )
    expected_counts = [("in/a.csv", 1, 1, 0), ("in/b.csv", 1, 0, 1), ("c.csv", 0, 0, 0)]
    assert_same_rows(loaded.tally(), expected_counts)


def test_uncommitted_load_is_never_visible(narrow, tmp_path, monkeypatch):
    load_files(narrow, write_files(tmp_path / "first", {"a.csv": "id\n1\n"}))
    fail_before_commit(monkeypatch, "files")
    with pytest.raises(Stop):
        load_files(
            narrow,
            write_files(tmp_path / "stopped", {"a.csv": "id\n2", "b.csv": "id\n3"}),
        )
    assert_same_rows(LoadedFiles(narrow).loans().select("id"), [(1,)])
    loaded = load_files(narrow, write_files(tmp_path / "last", {"b.csv": "id\n4\n"}))
    assert_same_rows(loaded.loans().select("id"), [(1,), (4,)])


def test_inferred_schema_accepts_every_line(spark, workspace, tmp_path):
    text = f"id,f1,f2,f3,f4\n1,NA,{2**40},1,x\n2,1.5,,{10**30},7\n"
    source_dir = write_files(tmp_path / "files", {"a.csv": text})
    types = infer_types(spark, source_dir)
    assert types == {
        "id": "int",
        "f1": "double",
        "f2": "bigint",
        "f3": "double",
        "f4": "string",
    }
    loaded = load_files(replace(workspace, loan_types=types), source_dir)
    assert loaded.quarantine().isEmpty()
    assert_same_rows(loaded.loans().select("id", "f3"), [(1, 1.0), (2, 1e30)])
