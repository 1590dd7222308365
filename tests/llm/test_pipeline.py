import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from riskloom.llm.pieces import decode_pieces
from riskloom.llm.vocabularies import PIECE_BPE, load_piece_model, vocabulary_path
from tests.llm.corpus import CLASHING_COLUMNS, edge_case_documents, random_text
from tests.llm.test_toxicity import TOXIC_WORD, labelled_texts
from tests.support import assert_same_rows

LABELLED_TEXTS = labelled_texts(400)
INJECTED_DOCUMENTS = [
    (1000, f"{random_text(1000, 30)} {TOXIC_WORD}"),
    (1001, f"{random_text(1001, 30)}\n{random_text(1002, 30)}"),
    (1002, f"{random_text(1002, 30)}\n{random_text(1003, 30)}"),
    (1003, random_text(1004, 3000)),
    (1004, random_text(1004, 3000) + " more"),
    (1005, f"{random_text(1005, 30)} {random_text(1006, 12)}"),
    (9999, random_text(1004, 3000)),
]
ROWS = (
    [(n, text) for n, text, _ in LABELLED_TEXTS]
    + INJECTED_DOCUMENTS
    + edge_case_documents()
)


def write_tables(output_dir, rows) -> str:
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([n for n, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array([None] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    labels = {
        "doc_id": [n for n, *_ in LABELLED_TEXTS],
        "toxic": [label for *_, label in LABELLED_TEXTS],
    }
    benchmark = {"item_id": [1], "text": [random_text(1006, 12)]}
    for name, table in {
        "documents": columns,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(pa.table(table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    captured = {}

    def capture_input(name, stage):
        return lambda spark, df, data_dir: stage(
            spark, captured.setdefault(name, df), data_dir
        )

    stages = [
        (name, capture_input(name, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured


def test_applies_every_stage(spark, tmp_path, inputs):
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, ROWS))
    assert all(df.dtypes == inputs["toxicity"].dtypes for df in inputs.values())
    stage_doc_ids = [
        {row.doc_id for row in df.collect()} for df in (*inputs.values(), encoded_df)
    ]
    toxic_ids = {n for n, _, label in LABELLED_TEXTS if label} | {1000}
    dropped_per_stage = [
        before - after for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    ]
    assert dropped_per_stage == [
        toxic_ids,
        set(),
        {1004, 9001, 9002, 9999},
        {1005},
        set(),
    ]
    assert inputs["sentencepiece"].filter("not n_chars <=> length(text)").isEmpty()

    dropped_ids = set().union(*dropped_per_stage)
    unchanged_rows = {
        (n, text or "") for n, text in ROWS if n not in dropped_ids | {1002}
    } - {(None, "")}
    model = load_piece_model(spark, vocabulary_path(PIECE_BPE))
    assert_same_rows(
        decode_pieces(encoded_df, model),
        [*unchanged_rows, (1002, random_text(1003, 30))],
    )


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, INJECTED_DOCUMENTS)
    stages_dir = str(tmp_path / "stages")

    def make_filter(condition):
        return lambda spark, df, data_dir: df.filter(condition)

    failing_stage = make_filter("raise_error('stopped for the test') is null")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter("doc_id > 1003")), ("b", failing_stage)],
    )
    with pytest.raises(PySparkException, match="stopped for the test"):
        corpus_pipeline.resume(spark, data_dir, stages_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", failing_stage), ("b", make_filter("doc_id < 9999"))],
    )
    resumed_df = corpus_pipeline.resume(spark, data_dir, stages_dir)
    assert_same_rows(resumed_df.select("doc_id"), [(1004,), (1005,)])


def test_stage_writes_parquet_without_overwriting_incomplete_attempt(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, INJECTED_DOCUMENTS)
    incomplete_dir = tmp_path / "stages" / "a" / "0"
    incomplete_dir.mkdir(parents=True)
    pq.write_table(pa.table({"doc_id": [-1]}), incomplete_dir / "part-0.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", lambda spark, df, data_dir: df)]
    )
    result = corpus_pipeline.resume(spark, data_dir, str(tmp_path / "stages"))
    assert_same_rows(result.select("doc_id", "text"), INJECTED_DOCUMENTS)
    new_dirs = set(incomplete_dir.parent.iterdir()) - {incomplete_dir}
    assert [(path / "_SUCCESS").exists() for path in new_dirs] == [True]
    assert (incomplete_dir / "part-0.parquet").exists()


def test_empty_input(spark, tmp_path):
    assert_same_rows(corpus_pipeline.run(spark, write_tables(tmp_path, [])), [])
